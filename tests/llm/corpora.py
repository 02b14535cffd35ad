"""Builders for synthetic documents and embeddings."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from larderlab.sources.literals import literal_table
from tests.support import assert_same_rows

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "address",
        "block",
        "others",
        "rank",
        "score",
        "found",
        "kept",
        "length",
        "start",
        "ids",
    ),
    *(
        "n_shingles",
        "content_digest",
        "place",
        "paragraph",
        "shard",
        "width",
        "odd.name",
        "a b",
    ),
)


def random_text(seed, num_words, vocabulary=50_000):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.randrange(40)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-5, random_text(1, 30)),
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "ONE"),
    (6, random_text(2, 60)),
    (6, random_text(2, 60)),
    (7, random_text(3, 40_000) + "\n" + random_text(1, 30)),
    (8, "Ünï çödé ▁ 漢字 😀 <|endoftext|> </s> it's  two   spaces \0 ﬁn "),
    (9, "x" * 20_000),
    (10, "again " * 300),
    (11, ""),
    (2**62, random_text(4, 25)),
    (None, random_text(4, 25)),
    (None, None),
]


def make_documents_df(spark, rows, clashing=False):
    df = literal_table(spark, rows, "doc_id long, text string")
    return df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS if clashing)
    )


def make_embeddings_df(spark, rows, element_type="double"):
    df = literal_table(spark, rows, f"vec_id long, embedding array<{element_type}>")
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_matches_sql(df, data_dir, table_name, sql):
    """Assert that ``df`` matches the schema and rows of a DuckDB query on one Parquet file."""
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{Path(data_dir, table_name)}.parquet'"
        )
        expected = pa.table(connection.sql(sql))
        actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *([row.values() for row in t.to_pylist()] for t in (actual, expected))
    )
