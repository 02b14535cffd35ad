"""Shared vector search helpers: validation, sharded search and top-k merging."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from larderlab.llm.batches import expand_runs, find_run_starts
from larderlab.runtime import materialize_with_count

# Target number of vectors per shard and of queries per block.
SHARD_ROWS, QUERY_ROWS = 4096, 8192

# Groups are few and expensive, so over-partition to make it unlikely that two share a partition.
_PARTITIONS_PER_GROUP = 3
_MOST_PARTITIONS = 100_000


def squared_norm(column: str = "embedding") -> Column:
    """Compute the squared L2 norm in double precision; null if any component is null."""
    return aggregate(
        col(column).cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )


def filter_valid_vectors(
    embeddings: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``width`` for finite vectors that match ``condition``.

    Drops null ids, null or empty vectors, and vectors with a null or non-finite component.
    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = (size("embedding") > 0) & (4 * squared_norm() < math.inf)
    return (
        embeddings.where(
            isnotnull("vec_id") & is_finite & (True if condition is None else condition)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("width", size("embedding"))
    )


def shard_vectors(
    vectors: DataFrame, rows_per_shard: int, shard_col: str
) -> tuple[DataFrame, int]:
    """Materialize vectors and shard them by id hash; return the vectors and the shard count."""
    materialized, row_count = materialize_with_count(vectors)
    shard_count = max(1, math.ceil(row_count / rows_per_shard))
    return (
        materialized.withColumn(
            shard_col, pmod(xxhash64("vec_id"), lit(shard_count)).cast("int")
        ),
        shard_count,
    )


def group_per_partition(df: DataFrame, group_count: int, *keys: str):
    """Group rows so each group usually gets its own task; size-based coalescing would merge them."""
    num_partitions = min(_PARTITIONS_PER_GROUP * group_count, _MOST_PARTITIONS)
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def top_k_indices(
    query_ids: np.ndarray, costs: np.ndarray, vec_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` lowest-cost hits, breaking ties by smallest id."""
    order = np.lexsort((vec_ids, costs, query_ids))
    _, rank = expand_runs(np.diff(find_run_starts(query_ids[order]), append=len(order)))
    return order[rank < k]


def search_shards(
    shards: DataFrame,
    shard_count: int,
    queries: DataFrame,
    search_fn: Callable[
        [pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]
    ],
    score_type: pa.DataType,
    order_by: Column,
    k: int,
) -> DataFrame:
    """Run every query block against every shard and return each query's top ``k`` hits, ranked.

    ``search_fn`` returns query ids, vector ids and scores, at most ``k`` per query. Queries are only
    compared with vectors of the same dimension.
    """
    hit_schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return hit_schema.empty_table()
        return pa.table(list(search_fn(shard, block)), schema=hit_schema)

    def replicate_and_group(df: DataFrame, key_col: str, count: int):
        replicated = df.withColumn(key_col, explode(sequence(lit(0), lit(count - 1))))
        return group_per_partition(
            replicated, shard_count * block_count, "shard", "block", "width"
        )

    blocks, block_count = shard_vectors(queries, QUERY_ROWS, "block")
    cogrouped = replicate_and_group(shards, "block", block_count).cogroup(
        replicate_and_group(blocks, "shard", shard_count)
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    return (
        cogrouped.applyInArrow(search_shard, from_arrow_schema(hit_schema))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
    )
