"""Exact silhouette scores (Rousseeuw, 1987) without computing pairwise distances.

The input has one row per distinct point: its features, its ``weight`` and ``clusters``, an array
with its cluster id in each run. It is read several times, so it should be cheap to scan.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    nanvl,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from larderlab.functions.numbers import (
    NAN,
    sum_columns,
    nested_literal,
    squared_distances_to,
)
from larderlab.operators.joins import join_skewed
from larderlab.operators.ranking import running_totals
from larderlab.runtime import materialize, run_concurrently

SQUARED, MANHATTAN = "squared", "manhattan"


def _explode_runs(points: DataFrame) -> DataFrame:
    return points.select("*", posexplode("clusters").alias("run", "cluster"))


def cluster_summaries(points: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Summarize each run with one row per cluster: size, mean squared distance to centre, and centre."""
    weight = col("weight")
    size = F.sum(weight)
    means, variances = [], []
    for value in map(col, features):
        # Use a constant feature's exact value, or rounding error would determine a 0 / 0 score.
        varies = F.min(value) < F.max(value)
        mean = F.sum(weight * value) / size
        means.append(when(varies, mean).otherwise(F.min(value)))
        variance = greatest(
            F.sum(weight * value * value) / size - mean * mean, lit(0.0)
        )
        variances.append(when(varies, variance).otherwise(0.0))
    by_cluster = _explode_runs(points).groupBy("run", "cluster")
    summary_rows = by_cluster.agg(size, sum_columns(variances), *means).collect()
    cluster_counts = {run: cluster + 1 for run, cluster, *_ in sorted(summary_rows)}
    summaries = [
        np.zeros((count, 2 + len(features))) for count in cluster_counts.values()
    ]
    for run, cluster, *summary in summary_rows:
        summaries[run][cluster] = summary
    return summaries


def _sum_feature_distances(
    points: DataFrame, lengths: Sequence[int], feature: str
) -> DataFrame:
    """Compute the total distance from each distinct feature value to every cluster in every run.

    If m of a cluster's n values are at most x and sum to S, and all n sum to T, their total
    distance from x is x (2m - n) + T - 2S, so running totals give it for every x at once.
    """
    value = col(feature)
    cluster_ids = range(max(lengths))
    weights = [
        F.sum(when(col("cluster") == c, col("weight")).otherwise(0))
        for c in cluster_ids
    ]
    counts_df = (
        _explode_runs(points)
        .groupBy("run", value)
        .agg(*(weights[c].alias(f"n{c}") for c in cluster_ids))
    )
    value_exprs = {f"n{c}": col(f"n{c}") for c in cluster_ids}
    value_exprs |= {f"s{c}": col(f"n{c}") * value for c in cluster_ids}
    total_distances = [
        value * (2 * col(f"n{c}_through") - col(f"n{c}_total"))
        + (col(f"s{c}_total") - 2 * col(f"s{c}_through"))
        for c in cluster_ids
    ]
    run_totals = F.slice(
        array(*total_distances), 1, lit(list(lengths))[col("run")]
    ).alias("totals")
    sorted_by_run = sort_array(collect_list(struct("run", run_totals)))
    return materialize(
        running_totals(counts_df, ["run"], [feature], value_exprs)
        .groupBy(feature)
        .agg(sorted_by_run["totals"].alias(f"_along_{feature}"))
    )


def _silhouette_scores(total_distances: Column, cluster_sizes: Column) -> Column:
    """Compute a point's silhouette score in each run from its total distance to each cluster."""

    def compute_mean_distances(run_totals: Column, run: Column) -> Column:
        own_cluster = col("clusters")[run]
        sizes = cluster_sizes[run]
        inter_cluster = transform(
            run_totals,
            lambda total, c: when(c != own_cluster, try_divide(total, sizes[c])),
        )
        intra_cluster = try_divide(run_totals[own_cluster], sizes[own_cluster] - 1)
        return struct(intra_cluster.alias("a"), array_min(inter_cluster).alias("b"))

    def compute_score(means: Column) -> Column:
        score = try_divide(means.b - means.a, greatest(means.a, means.b, lit(0.0)))
        return when(means.b.isNull(), NAN).otherwise(coalesce(score, lit(0.0)))

    return transform(transform(total_distances, compute_mean_distances), compute_score)


def _zip_per_cluster(
    left: Column, right: Column, combine: Callable[..., Column]
) -> Column:
    return zip_with(
        left, right, lambda left_run, right_run: zip_with(left_run, right_run, combine)
    )


def with_silhouettes(
    points: DataFrame,
    features: Sequence[str],
    summaries: Sequence[np.ndarray],
    metrics: Mapping[str, str],
) -> DataFrame:
    """Add each point's silhouette scores, one per run, using ``SQUARED`` or ``MANHATTAN`` distance.

    ``metrics`` maps output columns to distance metrics. A point scores 0 if it is in a singleton
    cluster or at zero distance from two clusters, and NaN in a run that has only one cluster.
    """
    if unknown := set(metrics.values()) - {SQUARED, MANHATTAN}:
        raise ValueError(f"Unknown distances: {sorted(unknown)}")
    if not summaries:
        return points.withColumns(dict.fromkeys(metrics, array().cast("array<double>")))
    joined_df = points
    if MANHATTAN in metrics.values():
        cluster_counts = [len(run) for run in summaries]
        distance_dfs = run_concurrently(
            points.sparkSession,
            partial(_sum_feature_distances, points, cluster_counts),
            features,
        )
        for name, distance_df in zip(features, distance_dfs, strict=True):
            joined_df = join_skewed(
                joined_df,
                distance_df,
                [name],
                features,
                bulk=1 + sum(cluster_counts) // 16,
            )

    # Mean squared distance to a cluster is the squared distance to its centre plus its variance.
    centre_distances = array(
        *(squared_distances_to(features, run[:, 2:]) for run in summaries)
    )
    moments = nested_literal(
        [run[:, :2].tolist() for run in summaries], "array<array<array<double>>>"
    )
    add_per_cluster = partial(_zip_per_cluster, combine=lambda x, y: x + y)
    totals = {
        SQUARED: _zip_per_cluster(
            centre_distances,
            moments,
            lambda distance, stats: stats[0] * (distance + stats[1]),
        ),
        MANHATTAN: reduce(
            add_per_cluster, (col(f"_along_{name}") for name in features)
        ),
    }
    cluster_sizes = nested_literal(
        [run[:, 0].tolist() for run in summaries], "array<array<double>>"
    )
    scores = (
        _silhouette_scores(totals[metric], cluster_sizes).alias(name)
        for name, metric in metrics.items()
    )
    return joined_df.select(*points.columns, *scores)


def mean_silhouette(name: str, run: int = 0) -> Column:
    """A run's mean score over all rows that the points stand for; null with a single cluster."""
    return nanvl(F.sum(col(name)[run] * col("weight")) / F.sum("weight"), lit(None))
