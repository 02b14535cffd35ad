"""Partition points into spatial cells of bounded size, so each cell can be processed locally.

The cells are the leaves of a k-d tree that is built a few levels at a time. Spark counts the rows
per cell and splits each oversized cell using a bounded sample of its points, repeating until none
is oversized. The tree is a list of DataFrames traversed by joins; it is never collected.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from larderlab.functions.matrices import to_matrix
from larderlab.functions.numbers import seeded_uniform
from larderlab.operators.joins import SHARD, broadcast_if_small, shard_hot_keys
from larderlab.runtime import (
    materialize,
    materialize_with_count,
    repartition_for_parallelism,
    choose_num_partitions,
)

POINT, CELL = "point", "cell"

# Each step splits a cell into at most 2^8 child cells, sampling at most this many points per child.
LEVELS_PER_STEP = 8
SAMPLE_PER_CELL = 128

# Target fill factor. The headroom means that sampling error rarely leaves a cell oversized.
_TARGET_FILL = 0.625

# Size of one cell's subtree and of its bounding box, in narrow rows, for broadcast estimates.
_TREE_BULK, _BOX_BULK = 32, 4


def _build_kd_tree(
    sample: np.ndarray, leaf_size: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split axis and threshold. Node ``n`` has children ``2n`` and ``2n+1``.

    Splits separate distinct values, as near the median as ties allow. Of the reasonably balanced
    axes, the one with the highest variance is chosen. An infinite threshold sends all points left.
    """
    axes = np.zeros(2**LEVELS_PER_STEP, np.int32)
    thresholds = np.full(2**LEVELS_PER_STEP, np.inf)
    stack, last_node = [(1, sample)], 1
    while stack:
        node, points = stack.pop()
        if node >= len(thresholds) or len(points) <= max(leaf_size, 1):
            continue
        sorted_values = np.sort(points, axis=0)
        left_counts = np.arange(1, len(points))
        balance = np.minimum(left_counts, len(points) - left_counts)[:, None] * (
            sorted_values[1:] > sorted_values[:-1]
        )
        if not balance.any():
            continue
        axis = np.where(
            2 * balance.max(axis=0) >= balance.max(), sorted_values.std(axis=0), -1
        ).argmax()
        axes[node], thresholds[node] = (
            axis,
            sorted_values[balance[:, axis].argmax(), axis],
        )
        goes_right = points[:, axis] > thresholds[node]
        stack += [(2 * node, points[~goes_right]), (2 * node + 1, points[goes_right])]
        last_node = max(last_node, node)
    used_size = 2 ** last_node.bit_length()
    return axes[:used_size], thresholds[:used_size]


def _descend(df: DataFrame, trees_df: DataFrame, radius: Column | None) -> DataFrame:
    """Assign each row to the child cell containing it, or to all child cells within ``radius``."""
    node = col("node")
    offset = get(POINT, get("axes", node)) - get("cuts", node)
    # There is no threshold below a leaf, so the row keeps its current node.
    next_node = coalesce(2 * node + (offset > 0).cast("int"), node)
    if radius is not None:
        both_children = when(
            (-radius < offset) & (offset <= radius), array(2 * node, 2 * node + 1)
        )
        next_node = explode(both_children.otherwise(array(next_node)))
    routed_df = df.join(trees_df, CELL, "left").withColumn("node", lit(1))
    for _ in range(LEVELS_PER_STEP):
        routed_df = routed_df.withColumn("node", next_node)
    child_cell = when(node == 1, col(CELL)).otherwise(xxhash64(CELL, node))
    return routed_df.withColumn(CELL, child_cell).select(*df.columns)


@dataclass(frozen=True)
class CellIndex:
    """A spatial index of points assigned to cells, with the k-d tree splits of each build step."""

    members: DataFrame
    member_count: int
    steps: tuple[DataFrame, ...]

    def locate(self, queries_df: DataFrame, radius: Column | None = None) -> DataFrame:
        """Map each query from its initial cell to its leaf, or to every leaf within ``radius``."""
        for trees_df in self.steps:
            queries_df = _descend(queries_df, trees_df, radius)
        return queries_df

    def near_boxes(self, located_df: DataFrame, squared_radius: Column) -> DataFrame:
        """Keep the located queries within the radius of the bounding box of their cell's members.

        ``locate`` tests one split at a time, so it can return false positives near cell corners.
        """
        value = col("value")
        bounds = struct("axis", F.min(value).alias("low"), F.max(value).alias("high"))
        boxes_df, box_count = materialize_with_count(
            self.members.select(CELL, posexplode(POINT).alias("axis", "value"))
            .groupBy(CELL, "axis")
            .agg(bounds.alias("side"))
            .groupBy(CELL)
            .agg(sort_array(collect_list("side")).alias("box"))
        )
        axis_distances = zip_with(
            POINT, "box", lambda x, s: greatest(s.low - x, x - s.high, lit(0.0))
        )
        squared_distance = aggregate(
            axis_distances, lit(0.0), lambda acc, x: acc + x * x
        )
        joined_df = located_df.join(
            broadcast_if_small(boxes_df, box_count * _BOX_BULK), CELL
        )
        return joined_df.filter(squared_distance <= squared_radius).drop("box")

    def visit(
        self,
        located_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func(queries, members)`` per cell, sharding cells with very many queries."""
        located_df, query_count = materialize_with_count(located_df)
        num_partitions = choose_num_partitions(
            located_df.sparkSession, max(query_count, self.member_count), 1000
        )
        # Both sides often share lineage; re-aliasing avoids ambiguous column references.
        grouped_queries, grouped_members = (
            df.toDF(*df.columns)
            .repartition(num_partitions, CELL, SHARD)
            .groupBy(CELL, SHARD)
            for df in shard_hot_keys(
                located_df, self.members, [CELL], [POINT], query_count
            )
        )
        return grouped_queries.cogroup(grouped_members).applyInArrow(func, schema)


def build_cells(points_df: DataFrame, most_rows: int, seed: int) -> CellIndex:
    """Split each initial ``CELL`` of the points until no cell has more than ``most_rows`` rows.

    Duplicate points cannot be separated, so the caller must cap their number beforehand.
    """
    sample_rate = min(1.0, SAMPLE_PER_CELL / most_rows)

    def build_subtree(sample: pa.Table) -> pa.Table:
        axes, thresholds = _build_kd_tree(
            to_matrix(sample[POINT]), _TARGET_FILL * sample_rate * most_rows
        )
        return pa.table({CELL: sample[CELL][:1], "axes": [axes], "cuts": [thresholds]})

    assigned_df, row_count = materialize_with_count(points_df)
    steps = []
    while row_count > most_rows:
        has_distinct_points = (F.min(xxhash64(POINT)) < F.max(xxhash64(POINT))).alias(
            "has_spread"
        )
        sizes_df = assigned_df.groupBy(CELL).agg(
            count("*").alias("size"), has_distinct_points
        )
        oversized_df, oversized_count = materialize_with_count(
            sizes_df.filter(f"size > {most_rows} AND has_spread")
        )
        if not oversized_count:
            break
        fraction = least(
            lit(sample_rate), SAMPLE_PER_CELL * 2**LEVELS_PER_STEP / col("size")
        )
        random_value = seeded_uniform(seed, lit(len(steps)), *assigned_df.columns)
        sample_df = assigned_df.join(
            broadcast_if_small(oversized_df, oversized_count), CELL
        ).filter(random_value < fraction)
        trees_df = (
            sample_df.select(CELL, POINT)
            .groupBy(CELL)
            .applyInArrow(
                build_subtree, f"{CELL} long, axes array<int>, cuts array<double>"
            )
        )
        steps.append(
            broadcast_if_small(materialize(trees_df), oversized_count * _TREE_BULK)
        )
        assigned_df = materialize(
            _descend(
                repartition_for_parallelism(assigned_df, row_count), steps[-1], None
            )
        )
    return CellIndex(assigned_df, row_count, tuple(steps))
