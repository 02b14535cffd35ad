"""Turn raw documents into packed training sequences: filter, deduplicate and pack.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve their input columns, regardless of name. See each stage's operator for how it handles null
texts, missing ids, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from larderlab.llm import near_duplicates, packing, queries, repeats, toxicity
from larderlab.llm.byte_pairs import resolve_tokenizer_path
from larderlab.runtime import resolve_output_dir
from larderlab.sources.store import overwrite_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labelled data. Empty texts are kept."""
    training_tables = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, queries.fit_toxicity_model(*training_tables))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per group sharing 80% of 5-word shingles, and all empty texts."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans and update ``n_chars``. Emptied documents are kept."""
    deduped_df = repeats.remove_repeats(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    char_count = length("text").cast(deduped_df.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", coalesce(char_count, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, with one row per segment and its token ``ids``."""
    packed_df = packing.pack_documents(docs, resolve_tokenizer_path(queries.BYTE_PAIRS))
    return packed_df.select(*queries.PIECE_COLUMNS, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result for the next to read."""
    output_path = resolve_output_dir(spark, output_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), output_path, name)
    return docs
