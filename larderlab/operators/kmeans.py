"""k-means on deduplicated, weighted points, with multiple runs sharing each pass over the data."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    lit,
    transform,
    xxhash64,
)

from larderlab.functions.numbers import squared_distances_to
from larderlab.operators.blocks import block_sums
from larderlab.operators.statistics import count_by
from larderlab.runtime import (
    materialize_deterministic,
    materialize_with_count,
    choose_num_partitions,
)
from larderlab.sources.literals import literal_table

MAX_ITERATIONS = 25

# The centres of each run, one row per cluster. Runs and clusters are numbered from 0.
Runs = list[np.ndarray]


def distinct_points(df: DataFrame, columns: Sequence[str], runs: int = 1) -> DataFrame:
    """Deduplicate points, storing each point's occurrence count in ``weight``.

    The result is checkpointed with deterministic partitioning, sized for the number of ``runs``,
    so that the summation order is reproducible.
    """
    points, point_count = materialize_with_count(count_by(df, columns, "weight"))
    return materialize_deterministic(
        points,
        columns,
        choose_num_partitions(df.sparkSession, point_count * runs, 30_000),
    )


def init_centres(
    points: DataFrame, features: Sequence[str], k_values: Sequence[int], seed: int
) -> Runs:
    """Pick the first k distinct points by seeded hash for each k; return no runs for empty input."""
    seeded_hash = xxhash64(lit(seed), *features)
    sampled_rows = (
        points.select(*features).orderBy(seeded_hash, *features).take(max(k_values))
    )
    return [np.array(sampled_rows[:k], float) for k in k_values] if sampled_rows else []


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute the squared distance from each point in a batch to each centre."""
    axes = np.ascontiguousarray(points.T)
    return sum(
        np.square(axis - centres[:, dim, None]) for dim, axis in enumerate(axes)
    ).T


def _cluster_sums(runs: Runs, block: np.ndarray) -> np.ndarray:
    """Sum weighted coordinates and weights per cluster over a block of (features, weight) rows."""
    points, weights = block[:, :-1], block[:, -1]
    terms, sums = [*(points.T * weights), weights], []
    for centres in runs:
        assignments = _squared_distances(points, centres).argmin(axis=1)
        sums.append(
            np.column_stack(
                [np.bincount(assignments, term, len(centres)) for term in terms]
            )
        )
    return np.vstack(sums)


def fit_kmeans(
    points: DataFrame,
    features: Sequence[str],
    initial_centres: Runs,
    max_iterations: int = MAX_ITERATIONS,
) -> Runs:
    """Fit each run with Lloyd's algorithm until it converges or reaches ``max_iterations``.

    Ties go to the first centre, and empty clusters keep their previous centre.
    """
    runs, active_runs = list(initial_centres), list(range(len(initial_centres)))
    if not runs:
        return runs
    with block_sums(points.select(*features, "weight"), block_rows=4096) as sum_blocks:
        for _ in range(max_iterations):
            prev_centres = {run: runs[run] for run in active_runs}
            block_fn = partial(_cluster_sums, list(prev_centres.values()))
            sums = sum_blocks(block_fn).reshape(-1, len(features) + 1)
            for run, centres in prev_centres.items():
                run_sums, sums = np.split(sums, [len(centres)])
                weights = run_sums[:, -1:]
                runs[run] = np.divide(
                    run_sums[:, :-1], weights, out=centres.copy(), where=weights > 0
                )
            active_runs = [
                run
                for run in active_runs
                if not np.allclose(runs[run], prev_centres[run], 1e-13, 0)
            ]
            if not active_runs:
                break
    return runs


def nearest_clusters(features: Sequence[str], runs: Runs) -> Column:
    """Return an array of the row's nearest cluster in each run. Ties go to the lowest index."""
    distances = array(*(squared_distances_to(features, centres) for centres in runs))
    return transform(
        distances.cast("array<array<double>>"),
        lambda run_distances: (
            array_position(run_distances, array_min(run_distances)) - 1
        ).cast("int"),
    )


def centre_table(spark: SparkSession, features: Sequence[str], runs: Runs) -> DataFrame:
    """Return one row per ``run`` and ``cluster``, with a ``centre_<feature>`` column per coordinate."""
    rows = [
        (run, cluster, *centre)
        for run, centres in enumerate(runs)
        for cluster, centre in enumerate(centres.tolist())
    ]
    centre_schema = ", ".join(f"centre_{name} double" for name in features)
    return literal_table(spark, rows, f"run int, cluster int, {centre_schema}")
