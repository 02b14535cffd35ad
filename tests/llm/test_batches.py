"""Test that tasks with large outputs consume all input before yielding. All texts are synthetic."""

from types import SimpleNamespace

import pyarrow as pa
import pytest

from larderlab.llm.batches import with_spooled_output
from larderlab.llm.corpus import BlockedCorpus
from tests.llm.corpora import make_documents_df


@pytest.mark.parametrize("parts", [[], [["a", None], [], ["b" * 100_000]]])
def test_spooled_output_preserves_batches(parts):
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in parts
    ]
    assert list(with_spooled_output(iter)(iter(batches))) == batches


def test_corpus_store_consumes_all_input_before_yielding(spark, monkeypatch):
    documents = make_documents_df(spark, [(1, "one two")])
    tasks = []
    original_map_in_arrow = type(documents).mapInArrow

    def capture_task(df, task, schema):
        tasks.append(task)
        return original_map_in_arrow(df, task, schema)

    monkeypatch.setattr(type(documents), "mapInArrow", capture_task)
    BlockedCorpus.store(documents)
    (task,) = tasks
    monkeypatch.setattr(
        "pyspark.TaskContext.get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    input_batches = iter([pa.record_batch({"text": ["one two"]})] * 3)
    results = task(input_batches)
    first_batch = next(results)
    assert not list(input_batches)
    assert [batch["address"].to_pylist() for batch in (first_batch, *results)] == [
        [0],
        [71],
        [142],
    ]
