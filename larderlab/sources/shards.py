"""Stored tables sharded by id, so that selective lookups read only a few files."""

import math
import re
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from larderlab.sources.folders import Folder
from larderlab.sources.store import Key, StoredTable

ROWS_PER_SHARD = 2_000_000

# Shard counts are powers of two up to this limit, so an id's shard at any count can be derived
# from its shard at MAX_SHARDS (its virtual shard).
MAX_SHARDS = 1 << 16

# Ids that arrive together are often close in value, so each range of this size shares a shard.
NEIGHBOURING_IDS = 1024


class ShardedTable(StoredTable):
    """A table whose writes are hash-partitioned on the integer column ``by``.

    The shard count is derived from the row count of ``like``. It is encoded in the partition
    names, so it can vary between writes.
    """

    def __init__(
        self, path: str, schema: StructType, by: str, like: DataFrame, key: Key = None
    ):
        super().__init__(like.sparkSession, path, key)
        self._schema = schema
        self._by = by
        self._like = like

    def read(self) -> DataFrame:
        """Read the current rows from all shards."""
        return self._rows_in(partial(self._shards_in, set(range(MAX_SHARDS))))

    def around(self, ids_df: DataFrame) -> DataFrame:
        """Read the current rows from the shards that contain any id in ``ids_df``."""
        virtual_shards = {
            shard
            for (shard,) in ids_df.select(self._shard(MAX_SHARDS)).distinct().collect()
        }
        return self._rows_in(partial(self._shards_in, virtual_shards))

    def _shard(self, num_shards: int) -> Column:
        return pmod(
            xxhash64(expr(f"{self._by} div {NEIGHBOURING_IDS}")), lit(num_shards)
        )

    @cached_property
    def _count(self) -> int:
        min_shards = max(1, math.ceil(self._like.count() / ROWS_PER_SHARD))
        return min(1 << (min_shards - 1).bit_length(), MAX_SHARDS)

    def _writer(self, df: DataFrame) -> Callable[[str], None]:
        shard_name = concat(
            self._shard(self._count).cast("string"), lit(f"of{self._count}")
        )
        # Rebalancing sends each shard to one task, but splits shards skewed by a hot key.
        sharded_df = df.withColumn("shard", shard_name).hint("rebalance", "shard")
        return sharded_df.write.partitionBy("shard").parquet

    def _shards_in(self, virtual_shards: set[int], directory: str) -> list[str]:
        matches = (
            re.fullmatch(r"shard=(\d+)of(\d+)", n)
            for n in Folder(self.spark, directory).names()
        )
        shards = list(filter(None, matches))
        target_shards = (
            {shard_id % int(shards[0][2]) for shard_id in virtual_shards}
            if shards
            else ()
        )
        return [
            f"{directory}/{shard[0]}"
            for shard in shards
            if int(shard[1]) in target_shards
        ]
