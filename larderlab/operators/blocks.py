"""Repeated block-wise sums over a numeric table: the distributed step of iterative model fitting."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from larderlab.runtime import cached

# Number of partial sums merged per task in the tree reduction, and the limit for the driver.
FAN_IN = 64

BlockMapper = Callable[[np.ndarray], np.ndarray]

_BLOCK_SCHEMA = "block binary"


def _serialize_block(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"block": [values.astype(float).tobytes()]})


def _sum_blocks(blocks: DataFrame, map_fn: BlockMapper) -> DataFrame:
    """Apply ``map_fn`` to each block and sum the results into one block per non-empty partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (
            map_fn(np.frombuffer(b.as_buffer()))
            for batch in batches
            for b in batch["block"]
        )
        first = next(terms, None)
        if first is not None:
            yield _serialize_block(sum(terms, first))

    return blocks.mapInArrow(sum_partition, _BLOCK_SCHEMA)


@contextmanager
def block_sums(
    frame: DataFrame, block_rows: int
) -> Iterator[Callable[[BlockMapper], np.ndarray]]:
    """Yield a function that maps each row block of a non-empty table to a vector and sums them.

    Rows are packed into matrices once and cached to avoid converting them on every pass. Checkpoint
    the input so that lost blocks are cheap to recompute. Partial sums are merged by tree reduction.
    """
    num_cols = len(frame.columns)
    num_partitions = frame.rdd.getNumPartitions()

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.column_stack([column.to_numpy() for column in batch.columns])
            for start in range(0, len(matrix), block_rows):
                yield _serialize_block(matrix[start : start + block_rows])

    with cached(frame.mapInArrow(pack_blocks, _BLOCK_SCHEMA)) as blocks:

        def tree_sum(map_fn: BlockMapper) -> np.ndarray:
            partial_sums = _sum_blocks(
                blocks, lambda block: map_fn(block.reshape(-1, num_cols))
            )
            num_partials = num_partitions
            while num_partials > FAN_IN:
                num_partials = math.ceil(num_partials / FAN_IN)
                keyed_sums = partial_sums.withColumn("origin", spark_partition_id())
                partial_sums = _sum_blocks(
                    keyed_sums.repartition(num_partials, "origin"), lambda block: block
                )
            return sum(np.frombuffer(row.block) for row in partial_sums.collect())

        yield tree_sum
