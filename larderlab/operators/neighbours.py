"""Exact k-nearest-neighbour search and classification without an all-pairs comparison.

Duplicate query points are searched once. Among duplicate candidates, only the k smallest ids can
be neighbours, so the rest are pruned first. Candidates are partitioned into cells of bounded size.
A query's own cell gives an upper bound on the distance to its k-th neighbour. Only cells within
that distance are searched, and Spark merges the per-cell results into the top k.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_get,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    xxhash64,
)

from larderlab.functions.matrices import to_matrix
from larderlab.operators.cells import CELL, POINT, build_cells
from larderlab.operators.joins import broadcast_if_small, join_skewed
from larderlab.operators.ranking import encode_labels
from larderlab.operators.reshape import explode_variants
from larderlab.operators.task import (
    QUERY_COLUMNS,
    QUERY_SCHEMA,
    BinaryClassificationTask,
)
from larderlab.runtime import (
    materialize,
    materialize_with_count,
    repartition_for_parallelism,
)

CELL_ROWS = 1024

# Compare squared distances at eight decimals so that floating-point noise does not break ties.
_DISTANCE_SCALE = 1e8
_TOLERANCE = 2 / _DISTANCE_SCALE

_QUERY_BATCH_SIZE = 64
_NEIGHBOUR_TYPE = (
    "struct<squared_distance: double, neighbour_id: long, positive: boolean>"
)


def _iter_distance_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield query batches with squared distances to a cell's candidates; NaN for same-fold pairs."""
    if not queries.num_rows or not candidates.num_rows:
        return
    query_points = to_matrix(queries[POINT])
    query_folds = queries["fold"].to_numpy()
    axes = to_matrix(candidates[POINT]).T.copy()
    candidate_folds = candidates["fold"].to_numpy()
    for start in range(0, len(query_points), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        distances = np.where(query_folds[batch, None] == candidate_folds, np.nan, 0.0)
        for dim, axis in enumerate(axes):
            diff = query_points[batch, dim, None] - axis
            distances += np.square(diff, out=diff)
        yield batch, distances


def _bound_radius(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Compute each query's squared distance to its k-th nearest candidate; infinite if fewer than k."""
    bounds = np.full(queries.num_rows, np.inf)
    if candidates.num_rows >= k:
        for batch, distances in _iter_distance_batches(queries, candidates):
            bounds[batch] = np.partition(np.fmin(distances, np.inf), k - 1, axis=1)[
                :, k - 1
            ]
    return queries.select(QUERY_COLUMNS).append_column("bound", pa.array(bounds))


def _closest_within_bound(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's k nearest candidates within its bound, sorted; omit queries with none."""
    candidates = candidates.sort_by("neighbour_id")
    bounds = queries["bound"].to_numpy() + _TOLERANCE
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for batch, distances in _iter_distance_batches(queries, candidates):
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(distances <= bounds[batch, None]), candidates.num_rows
        )
        rounded = (
            np.floor(distances[query_idx, candidate_idx] * _DISTANCE_SCALE + 0.5)
            / _DISTANCE_SCALE
        )
        # The sort is stable, so equal distances stay in id order.
        order = np.lexsort((rounded, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        matches.append(
            (batch.start + query_idx[top_k], candidate_idx[top_k], rounded[top_k])
        )
    query_idx, candidate_idx, rounded = map(np.concatenate, zip(*matches, strict=True))
    matched_query_idx, offsets = np.unique(query_idx, return_index=True)
    neighbours = candidates.select(["neighbour_id", "positive"]).take(candidate_idx)
    entries = neighbours.add_column(0, "squared_distance", [rounded]).to_struct_array()
    neighbour_lists = pa.ListArray.from_arrays(
        np.append(offsets, len(query_idx)), entries.combine_chunks()
    )
    return (
        queries.select(QUERY_COLUMNS)
        .take(matched_query_idx)
        .append_column("nearest", neighbour_lists)
    )


def _search(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    key: str,
    k: int,
    effort: float,
    bounded_only: bool = False,
) -> DataFrame:
    """Find the k ``nearest`` rows from other folds for each distinct query, as a sorted array.

    ``bounded_only`` skips queries whose own cell has fewer than k such rows; the caller handles them.
    """
    root_cell = col("features").cast("long").alias(CELL)
    pruned_df = _top_k_per_query(_with_digest(candidates_df), col(key), k).select(
        root_cell,
        POINT,
        "fold",
        "positive",
        col(key).cast("long").alias("neighbour_id"),
    )
    cells = build_cells(pruned_df, max(CELL_ROWS, 16 * k), seed=0)
    distinct_df, query_count = materialize_with_count(
        queries_df.select(root_cell, *QUERY_COLUMNS).distinct()
    )
    bounds_df = cells.visit(
        cells.locate(repartition_for_parallelism(distinct_df, query_count)),
        lambda queries, candidates: _bound_radius(queries, candidates, k),
        f"{QUERY_SCHEMA}, bound double",
    )
    if bounded_only:
        bounds_df = bounds_df.filter(col("bound") < np.inf)
    squared_radius = col("bound") * (1 + 1e-12) + _TOLERANCE
    radius_df = bounds_df.select(
        "*", root_cell, (effort * sqrt(squared_radius)).alias("reach")
    )
    located_df = cells.locate(radius_df, col("reach"))
    matches_df = cells.visit(
        cells.near_boxes(located_df, squared_radius) if cells.steps else located_df,
        lambda queries, candidates: _closest_within_bound(queries, candidates, k),
        f"{QUERY_SCHEMA}, nearest array<{_NEIGHBOUR_TYPE}>",
    )
    # Only the k lists with the nearest first entries can contribute, which bounds collect_list.
    merged = sort_array(flatten(collect_list("nearest")))
    return (
        _top_k_per_query(
            _with_digest(matches_df).repartition("digest"), col("nearest")[0], k
        )
        .groupBy("digest", *QUERY_COLUMNS)
        .agg(F.slice(merged, 1, k).alias("nearest"))
        .drop("digest")
    )


def _with_digest(df: DataFrame) -> DataFrame:
    """Add a hash of ``QUERY_COLUMNS``, which is a much cheaper sort key than the point array."""
    return df.withColumn("digest", xxhash64(*QUERY_COLUMNS))


def _top_k_per_query(df: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Keep the top k rows per query. Spark also applies the limit before a shuffle."""
    rank = row_number().over(
        Window.partitionBy("digest", *QUERY_COLUMNS).orderBy(order_by)
    )
    return df.withColumn("place", rank).filter(col("place") <= k).drop("place")


def nearest_neighbours(
    df: DataFrame, key: str, features: Sequence[str], k: int, effort: float = 1.0
) -> DataFrame:
    """Find each row's k nearest other rows: ``neighbour_no``, ``neighbour_id``, ``squared_distance``.

    Ties go to the smaller key, which must be a unique integer. The result is exact when ``effort``
    is 1. Lower values skip cells beyond that fraction of the search radius; a missed neighbour
    is then at least ``effort`` times as far away as the last one returned. ``df`` is read
    several times, so it should be stored or checkpointed.
    """
    points = df.select(key, array(*features).cast("array<double>").alias(POINT))
    queries_df = points.withColumns(
        {"features": lit(0), "fold": lit(0), "positive": lit(True)}
    )
    # Duplicate points share one search, so fetch k + 1 neighbours and drop each row's self-match.
    matches_df = _search(
        queries_df, queries_df.withColumn("fold", lit(1)), key, k + 1, effort
    )
    neighbours = F.filter(
        "nearest", lambda neighbour: neighbour["neighbour_id"] != col(key)
    )
    return (
        join_skewed(
            points,
            materialize(matches_df.select(POINT, "nearest")),
            [POINT],
            [key],
            bulk=k,
        )
        .select(key, posexplode(F.slice(neighbours, 1, k)))
        .withColumn("neighbour_no", col("pos") + 1)
        .select(key, "neighbour_no", "col.neighbour_id", "col.squared_distance")
    )


def _search_by_fold_bisection(
    queries_df: DataFrame, candidates_df: DataFrame, key: str
) -> DataFrame:
    """Find the ``neighbour_id`` of each query's nearest row in another fold, at any distance.

    Filtering out same-fold rows during the search is quadratic where one fold dominates a region.
    Instead, query folds are label-encoded and all other folds share one extra code. Distinct codes
    differ in some bit, so for each bit, points with a 1 are searched against those with a 0 and vice versa.
    """
    folds_df, fold_count = materialize_with_count(
        encode_labels(queries_df.select("fold").distinct(), "fold", "n")
    )
    bit = explode(lit([*range(fold_count.bit_length())]))
    own_group = 2 * col("bit") + bit_get(coalesce("n", lit(fold_count)), "bit")

    def replicate_per_bit(df: DataFrame, group: Column, search_fold: int) -> DataFrame:
        encoded_df = df.join(broadcast_if_small(folds_df, fold_count), "fold", "left")
        columns = {"features": group, "own_fold": col("fold"), "fold": lit(search_fold)}
        return encoded_df.withColumn("bit", bit).withColumns(columns)

    bit_queries_df = replicate_per_bit(queries_df, own_group.bitwiseXOR(1), 0)
    matches_df = materialize(
        _search(
            bit_queries_df,
            replicate_per_bit(candidates_df, own_group, 1),
            key,
            k=1,
            effort=1.0,
        )
    )
    nearest_id = F.min(col("nearest")[0])["neighbour_id"].alias("neighbour_id")
    joined_df = join_skewed(bit_queries_df, matches_df, QUERY_COLUMNS, [key])
    return joined_df.groupBy(POINT, col("own_fold").alias("fold")).agg(nearest_id)


def nearest_unlike_neighbours(
    df: DataFrame, key: str, features: Sequence[str], label_col: str
) -> DataFrame:
    """Return each row with the ``neighbour_id`` of its nearest row with a different label, if any.

    Ties go to the smaller key. Treating labels as folds, one search resolves all points that have
    another label in their own cell. Only the rest need the more expensive fold bisection. ``df`` is
    read several times, so it should be stored or checkpointed.
    """
    point = array(*features).cast("array<double>")
    encoded_df = materialize(
        encode_labels(df, label_col, "_code").withColumn(POINT, point)
    )
    distinct_df, point_count = materialize_with_count(
        encoded_df.filter(isnotnull("_code"))
        .groupBy(POINT, col("_code").alias("fold"))
        .agg(F.min(key).alias("id"))
        .withColumns({"features": lit(0), "positive": lit(True)})
    )
    # Two labels per point suffice: the first matches all other labels, the second matches the first.
    rank = row_number().over(Window.partitionBy(xxhash64(POINT), POINT).orderBy("id"))
    candidates_df = (
        distinct_df.withColumn("place", rank).filter(col("place") <= 2).drop("place")
    )
    matches_df = _search(
        distinct_df, candidates_df, "id", k=1, effort=1.0, bounded_only=True
    )
    nearest_id = col("nearest")[0]["neighbour_id"].alias("neighbour_id")
    nearest_df, matched_count = materialize_with_count(
        matches_df.select(POINT, "fold", nearest_id)
    )
    if matched_count < point_count:
        unmatched_df = materialize(
            distinct_df.join(nearest_df, [POINT, "fold"], "left_anti")
        )
        nearest_df = nearest_df.unionByName(
            materialize(_search_by_fold_bisection(unmatched_df, candidates_df, "id"))
        )
    nearest_df = nearest_df.withColumnRenamed("fold", "_code")
    return join_skewed(encoded_df, nearest_df, [POINT, "_code"], [key]).drop(
        POINT, "_code"
    )


def knn_predictions(
    task: BinaryClassificationTask, k_values: Sequence[int]
) -> DataFrame:
    """Classify held-out rows by majority vote of exactly k neighbours, using one search for all k.

    Returns the key, ``features``, ``fold``, ``actual``, ``k``, ``positive_votes`` and
    ``predicted``.
    """
    points = task.points()
    labelled_df = points.filter(isnotnull("positive"))
    matches_df = _search(
        points.filter(task.is_held_out()),
        labelled_df,
        task.key,
        max(k_values),
        effort=1.0,
    )
    positive_counts = [
        size(array_remove(F.slice("nearest.positive", 1, k), False)) for k in k_values
    ]
    neighbour_count = size("nearest").alias("voters")
    votes_df = matches_df.select(
        *QUERY_COLUMNS, neighbour_count, array(*positive_counts).alias("votes")
    )

    def build_prediction(index: int, k: int) -> dict:
        positive_votes = col("votes")[index]
        is_positive = 2 * positive_votes >= least("voters", lit(k))
        return dict(
            k=k, positive_votes=positive_votes, predicted=task.class_of(is_positive)
        )

    keep_cols = [task.key, "features", "fold", "actual"]
    return explode_variants(
        task.attach(votes_df),
        keep_cols,
        [build_prediction(i, k) for i, k in enumerate(k_values)],
    )
