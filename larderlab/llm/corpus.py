"""Column helpers for document tables, and a bucketed layout that avoids shuffling text.

Deduplication scans every text several times, each time with a little metadata from elsewhere in the
corpus. Joining that metadata by id would shuffle all texts on every pass. Instead, the corpus is
written once, bucketed by blocks of consecutive rows, and only the metadata is shuffled.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, make_valid_utf8, struct

from larderlab.llm.batches import (
    ROW_BYTES,
    counts_to_offsets,
    slice_batches,
    with_spooled_output,
    to_byte_buffer,
)
from larderlab.runtime import resolve_output_dir

# Bytes of text per block. Indexing a block takes roughly 30 times this much memory.
BLOCK_BYTES = 4 << 20

# Number of low-order address bits that hold the byte offset within a task's output.
_TASK_BITS = 40

_CORE_COLUMNS = ("doc_id", "text")


def sanitized_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def id_sort_key(column: str = "doc_id") -> Column:
    """Return a numeric sort key for an id column that orders nulls last."""
    return coalesce(col(column), lit(np.iinfo(np.int64).max))


def write_scratch(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as compressed Parquet in shared storage and read it back."""
    path = resolve_output_dir(df.sparkSession, None)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_bucketed(df: DataFrame, column: str) -> DataFrame:
    spark = df.sparkSession
    name = f"larderlab_{uuid.uuid4().hex}"
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = df.write.bucketBy(
        min(int(spark.conf.get(key)) for key in conf_keys), column
    )
    writer.saveAsTable(
        name, "parquet", path=resolve_output_dir(spark, None), compression="zstd"
    )
    bucketed_df = spark.table(name)
    # Bucketing requires a catalog table. Its files and DataFrame remain usable after it is dropped.
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


def _pack_extra_columns(names: Sequence[str]) -> Column:
    """Pack all columns except the id and text into one struct to avoid name collisions."""
    extra_columns = (
        col("`{}`".format(name.replace("`", "``"))).alias(f"c{index}")
        for index, name in enumerate(names)
        if name.lower() not in _CORE_COLUMNS
    )
    return struct(lit(True).alias("present"), *extra_columns).alias("others")


@dataclass(frozen=True)
class BlockedCorpus:
    """Bucketed documents, as ``rows`` of ``block``, ``address``, ``doc_id``, ``text``, ``others``.

    An address encodes the row's block and is unique even if ids are duplicated or null.
    """

    rows: DataFrame
    block_bytes: int
    input_columns: Sequence[str]

    @classmethod
    def store(
        cls,
        documents: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        derive_fn: Callable[[pa.Array], dict[str, pa.Array]] | None = None,
        derived_ddl: str = "",
    ) -> "BlockedCorpus":
        """Write documents in the order they are read, in blocks of about ``block_bytes``.

        ``derive_fn`` computes additional columns from the texts; ``derived_ddl`` is their schema.
        """

        def assign_addresses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offset = TaskContext.get().partitionId() << _TASK_BITS
            for batch in slice_batches(batches):
                addresses = offset + counts_to_offsets(
                    np.diff(to_byte_buffer(batch["text"])[1]) + ROW_BYTES
                )
                offset = addresses[-1]
                columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                columns |= {
                    "address": addresses[:-1],
                    "block": addresses[:-1] // block_bytes,
                }
                yield pa.record_batch(
                    columns | (derive_fn(batch["text"]) if derive_fn else {})
                )

        df = documents.select(
            col("doc_id").cast("long").alias("doc_id"),
            col("text").cast("string").alias("text"),
            _pack_extra_columns(documents.columns),
        )
        schema = f"{df.schema.toDDL()}, address long, block long, {derived_ddl}".rstrip(
            ", "
        )
        bucketed_df = _write_bucketed(
            df.mapInArrow(with_spooled_output(assign_addresses), schema), "block"
        )
        return cls(bucketed_df, block_bytes, documents.columns)

    def block_of(self, address: str) -> Column:
        """Return the id of the block that contains an address."""
        return expr(f"{address} div {self.block_bytes}").alias("block")

    def visit(
        self,
        columns: Sequence[str | Column],
        metadata_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup ``columns`` with ``metadata_df`` by block and apply ``func`` to each group."""
        blocks = self.rows.select("block", *columns).groupBy("block")
        cogrouped = blocks.cogroup(metadata_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, metadata: func(block, metadata), schema
        )

    def pick(
        self, addresses: DataFrame, columns: Sequence[str], listed: bool = True
    ) -> DataFrame:
        """Select columns via a semi-join on distinct addresses (anti-join if not ``listed``)."""

        def filter_block(block: pa.Table, lookup: pa.Table) -> pa.Table:
            is_match = pc.is_in(block["address"], lookup["address"].combine_chunks())
            return block.filter(pc.equal(is_match, listed)).drop_columns("block")

        lookup_df = addresses.select(
            self.block_of("address"), col("address").alias("address")
        )
        schema = self.rows.select("address", *columns).schema.toDDL()
        return self.visit(["address", *columns], lookup_df, filter_block, schema)

    def as_documents(self, df: DataFrame) -> DataFrame:
        """Restore the original input columns from ``doc_id``, ``text`` and ``others``."""
        columns = [
            col(name if name.lower() in _CORE_COLUMNS else f"others.c{index}").alias(
                name
            )
            for index, name in enumerate(self.input_columns)
        ]
        return df.select(columns)
