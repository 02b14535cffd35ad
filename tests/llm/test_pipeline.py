"""End-to-end tests of the four pipeline stages with injected test cases. All texts and insults are synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from larderlab.sources.literals import literal_table
from larderlab.sources.store import StoredTable
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    random_text,
)
from tests.llm.definitions import assert_contiguous_packing

PASSAGE = random_text(50, 60)
CLEAN = {i: f"{random_text(i, 80)}." for i in range(100, 200)}
TOXIC = {i: f"{random_text(i, 80)}. You grubnik!" for i in range(200, 230)}
INJECTED_DOCS = {
    300: CLEAN[100],
    301: replace_words(CLEAN[101], 1, 1),
    302: f"{random_text(302, 40)} {PASSAGE}",
    303: f"{PASSAGE}\n{random_text(303, 40)}",
    # Retained by deduplication because the toxicity filter removes its near-duplicate first.
    304: f"{random_text(200, 80)}.",
}


def write_data_dir(spark, data_dir, rows):
    documents_df = make_documents_df(spark, rows, clashing=True).withColumn(
        "n_chars", length("text")
    )
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(i, int(i in TOXIC)) for i in CLEAN | TOXIC]
    literal_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir), documents_df.dtypes


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("pipeline")
    data_dir, input_dtypes = write_data_dir(
        spark, base_dir, [*EDGE_CASE_ROWS, *(CLEAN | TOXIC | INJECTED_DOCS).items()]
    )
    corpus_pipeline.run_pipeline(spark, data_dir, f"{base_dir}/out")
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    stage_dfs = [
        StoredTable(spark, f"{base_dir}/out/{name}").read() for name in stage_names
    ]
    assert all(df.dtypes == input_dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def get_injected_texts(rows):
    return {row.doc_id: row.text for row in rows if row.doc_id in range(100, 400)}


def test_each_stage_removes_only_targeted_content(stages):
    expected = CLEAN | INJECTED_DOCS
    assert get_injected_texts(stages[0]) == expected and len(stages[0]) == len(
        expected
    ) + len(EDGE_CASE_ROWS)
    del expected[300], expected[301]
    assert get_injected_texts(stages[1]) == expected
    assert get_injected_texts(stages[2]) == expected | {
        303: random_text(303, 40)
    } and len(stages[2]) == len(stages[1])
    assert all(
        row.n_chars == len(row.text) for row in stages[2] if row.text is not None
    )


def test_packs_all_remaining_documents(stages):
    first_chunks = [chunk for chunk in stages[3] if chunk.start == 0]
    assert sorted(str(row.doc_id) for row in first_chunks) == sorted(
        str(row.doc_id) for row in stages[2]
    )
    assert sum(len(chunk.ids) for chunk in stages[3]) == 4 * sum(
        row.doc_tokens for row in first_chunks
    )
    assert assert_contiguous_packing(stages[3], 2048) < 0.03


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_data_dir(spark, tmp_path, [])[0]
    ).isEmpty()
