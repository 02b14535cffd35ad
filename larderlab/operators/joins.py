"""Join utilities for large tables and skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from larderlab.runtime import materialize_with_count

# Maximum number of narrow rows to broadcast.
BROADCAST_ROWS = 100_000

# Target maximum number of rows per join key in a single task.
ROWS_PER_SHARD = 200_000

# Maximum size of a key set's Bloom filter, in 64-bit words.
BLOOM_FILTER_WORDS = 1 << 20

SHARD = "_shard"
_SHARDS, _ROW_SHARD = "_shards", "_row_shard"


def broadcast_if_small(lookup_df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a small, narrow table; larger tables use a shuffle join.

    Pass ``row_count`` if it is already known. A wide row should count as several rows.
    """
    is_small = (
        lookup_df.offset(BROADCAST_ROWS).isEmpty()
        if row_count is None
        else row_count <= BROADCAST_ROWS
    )
    return broadcast(lookup_df) if is_small else lookup_df


class KeySet:
    """A materialized set of ``key_count`` keys, used to filter a much larger table.

    Small key sets are broadcast. For larger ones, a bounded-size Bloom filter is broadcast instead,
    and only the rows that pass it are shuffled for the join. The result is exact in both cases.
    """

    def __init__(self, keys_df: DataFrame, key_count: int):
        self._names = keys_df.columns
        self._count = key_count
        self._keys = broadcast_if_small(keys_df, key_count)

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return (
            self.likely(df)
            .join(self._keys, self._names, "left_semi")
            .select(*df.columns)
        )

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        unmatched_df = (
            self.likely(df)
            .join(self._keys, self._names, "left_anti")
            .select(*df.columns)
        )
        return (
            unmatched_df.union(self._sift(df, "left_anti"))
            if self._sifts(df)
            else unmatched_df
        )

    def likely(self, df: DataFrame) -> DataFrame:
        """Prefilter rows without shuffling them, keeping all matches and possibly false positives."""
        return self._sift(df, "left_semi") if self._sifts(df) else df

    def _sifts(self, df: DataFrame) -> bool:
        # The Bloom filter needs matching key types: equal values of different types hash differently.
        return (
            self._count > BROADCAST_ROWS
            and df.select(self._names).dtypes == self._keys.dtypes
        )

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        """Join against the Bloom filter. Each key's hash selects one word and three bits in it."""
        key_hash = xxhash64(*self._names)
        one = lit(1).cast("long")
        word_index = pmod(
            shiftright(key_hash, 18), lit(min(self._count // 4 + 1, BLOOM_FILTER_WORDS))
        )
        bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63) for shift in (0, 6, 12)
        )
        bits = (
            call_function("shiftleft", one, position.cast("int"))
            for position in bit_positions
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        bloom_df = self._keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(broadcast(bloom_df), might_contain, how)


def shard_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    row_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SHARD`` salt to both sides, limiting each key and shard to about ``ROWS_PER_SHARD`` rows.

    Hot-key rows in ``skewed_df`` are salted by hashing ``salt_cols``, and matching rows in
    ``other_df`` are replicated to each shard. All other keys use shard 0. Detecting hot keys takes
    one pass over ``skewed_df``, unless its ``row_count`` is small enough to rule them out.
    """
    unsharded = skewed_df.withColumn(SHARD, lit(0)), other_df.withColumn(SHARD, lit(0))
    if row_count is not None and row_count <= ROWS_PER_SHARD:
        return unsharded
    shard_counts_df = skewed_df.groupBy(*join_keys).agg(
        ceil(count("*") / ROWS_PER_SHARD).alias(_SHARDS)
    )
    hot_keys_df, hot_key_count = materialize_with_count(
        shard_counts_df.filter(col(_SHARDS) > 1)
    )
    if not hot_key_count:
        return unsharded
    num_shards = coalesce(_SHARDS, lit(1))

    def add_shard_column(df: DataFrame, shard: Column) -> DataFrame:
        joined_df = df.join(
            broadcast_if_small(hot_keys_df, hot_key_count), list(join_keys), "left"
        )
        return joined_df.withColumn(SHARD, shard).drop(_SHARDS)

    return (
        add_shard_column(skewed_df, pmod(xxhash64(*salt_cols), num_shards)),
        add_shard_column(other_df, explode(sequence(lit(0), num_shards - 1))),
    )


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    bulk: int = 1,
) -> DataFrame:
    """Inner join a potentially skewed ``df`` to a lookup table with one row per key.

    A small lookup is broadcast; otherwise hot keys are salted. ``bulk`` is the size of one lookup
    row, measured in narrow rows. Both sides are read twice, so they should be checkpointed.
    """
    if lookup_df.count() * bulk <= BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(join_keys))
    # A leading hash column lets the join sort numerically, even if the join keys are arrays.
    df, lookup_df = (
        side_df.withColumn(SHARD, xxhash64(SHARD, *join_keys))
        for side_df in shard_hot_keys(df, lookup_df, join_keys, salt_cols)
    )
    return df.join(lookup_df, [SHARD, *join_keys]).drop(SHARD)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    how: str,
    row_id_cols: Sequence[str],
) -> DataFrame:
    """Perform an inner or left join where the join key may be skewed on both sides.

    Hot keys are salted on both sides, forming a grid of shards. ``row_id_cols`` identify the rows
    on each side; the result keeps the left side's values. Both sides are read several times.
    """
    left_count = left.count()
    right_count = right.count()
    left, right = (
        side_df.withColumnRenamed(SHARD, _ROW_SHARD)
        for side_df in shard_hot_keys(left, right, [join_key], row_id_cols, left_count)
    )
    right, left = shard_hot_keys(
        right, left, [join_key, _ROW_SHARD], row_id_cols, right_count
    )
    return left.join(right.drop(*row_id_cols), [join_key, _ROW_SHARD, SHARD], how).drop(
        _ROW_SHARD, SHARD
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_tagged(dfs: dict[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, recording each source name in a leading ``tag_col`` column."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )
