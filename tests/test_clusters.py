"""Tests for k-means and silhouette scores against brute-force reference implementations."""

from collections import Counter

import numpy as np
import pytest

from larderlab.nutrition import FOOD_GROUPS, MACROS, SUGARS_AND_FIBER
from larderlab.operators import kmeans
from larderlab.operators.blocks import block_sums
from larderlab.operators.silhouette import (
    MANHATTAN,
    SQUARED,
    cluster_summaries,
    mean_silhouette,
    with_silhouettes,
)
from larderlab.plans import clusters
from larderlab.plans.curation_sql import MODEL_PRODUCTS
from larderlab.sources.literals import literal_table
from tests.support import assert_same_rows, run_sql

DISTANCE_EXPONENTS = {"silhouette": 2, "manhattan_silhouette": 1}


def squared_distances(points, centres):
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def update_centres(points, centres):
    labels = squared_distances(points, centres).argmin(axis=1)
    cluster_points = (
        points[labels == cluster_id] for cluster_id in range(len(centres))
    )
    return np.array(
        [
            pts.mean(axis=0) if len(pts) else centre
            for pts, centre in zip(cluster_points, centres)
        ]
    )


def brute_force_silhouette(points, labels, exponent):
    distances = (np.abs(points[:, None] - points) ** exponent).sum(axis=2)
    scores = []
    for row, label in zip(distances, labels, strict=True):
        num_other_members = (labels == label).sum() - 1
        a = row[labels == label].sum() / max(num_other_members, 1)
        b = min(
            row[labels == other_label].mean() for other_label in set(labels) - {label}
        )
        scores.append((b - a) / max(a, b) if num_other_members and max(a, b) else 0.0)
    return np.mean(scores)


@pytest.fixture(params=["small_dir", "odd_dir"])
def catalogue(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_sql(data_dir, f"{MODEL_PRODUCTS} ORDER BY fdc_id").to_pandas()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [(0, 0, 0, 1), (0, 0, 2, 1), (2, 10, 0, 1), (2, 10, 2, 1)],
            (0.960784, 0.818182),
        ),
        ([(1, 0, 0, 1), (1, 5, 5, 3)], (None, None)),
        ([(0, 0, 0, 1), (1, 5, 5, 3)], (0.75, 0.75)),
        ([(0, 0.1, 0.7, 3), (1, 0.1, 0.7, 7)], (0, 0)),
    ],
    ids=["apart", "single cluster", "a point alone", "coinciding clusters"],
)
def test_silhouette_edge_cases(spark, rows, expected):
    df = literal_table(spark, rows, "label int, x double, y double, weight long")
    points_df = df.selectExpr("*", "array(label) AS clusters")
    feature_cols = ["x", "y"]
    summaries = cluster_summaries(points_df, feature_cols)
    scored_df = with_silhouettes(
        points_df, feature_cols, summaries, {"s": SQUARED, "m": MANHATTAN}
    )
    assert scored_df.agg(*map(mean_silhouette, "sm")).first() == pytest.approx(
        expected, abs=1e-6
    )
    with pytest.raises(ValueError, match="cosine"):
        with_silhouettes(points_df, feature_cols, summaries, {"s": "cosine"})


def test_block_sums_tree_reduce_before_and_after_cache_eviction(spark, as_if_large):
    df = spark.range(0, 1000, 1, 7).where("id >= 200").selectExpr("id", "1 AS one")
    with block_sums(df, block_rows=64) as sum_blocks:
        for _ in range(2):
            assert sum_blocks(lambda block: block.sum(axis=0)).tolist() == [
                sum(range(200, 1000)),
                800,
            ]
            spark.catalog.clearCache()


def test_kmeans_assigns_ties_to_first_centre_and_keeps_empty_cluster_centre(spark):
    points_df = literal_table(spark, [(0, 3), (4, 1), (8, 1)], "x double, weight long")
    (centres,) = kmeans.fit_kmeans(points_df, ["x"], [np.array([[2.0], [6.0], [99.0]])])
    assert centres.tolist() == [[1.0], [8.0], [99.0]]


@pytest.mark.parametrize(
    ("job", "features", "ks"),
    [
        (clusters.sweep_sugar_fiber_clusters, SUGARS_AND_FIBER, range(2, 6)),
        (clusters.sweep_macro_clusters, MACROS, range(2, 12)),
    ],
)
def test_sweep_converges_and_metrics_match_reference(
    spark, catalogue, job, features, ks
):
    data_dir, products = catalogue
    points = products[list(features)].to_numpy()
    result = job(spark, data_dir).orderBy("k", "cluster_id").toPandas()
    assert list(zip(result["k"], result["cluster_id"])) == [
        (k, c) for k in ks for c in range(k)
    ]
    for k, run in result.groupby("k"):
        centres = run[[f"centre_{name}" for name in features]].to_numpy()
        distances = squared_distances(points, centres)
        labels = distances.argmin(axis=1)
        assert list(run["products"]) == list(np.bincount(labels, minlength=k))
        updated_inertia = (
            (points - update_centres(points, centres)[labels]) ** 2
        ).sum()
        assert updated_inertia >= 0.99 * distances.min(axis=1).sum()
        for name in DISTANCE_EXPONENTS.keys() & set(result.columns):
            assert np.allclose(
                run[name],
                brute_force_silhouette(points, labels, DISTANCE_EXPONENTS[name]),
            )


def test_silhouette_curves_match_sweeps_and_flag_best_k(spark, small_dir):
    macro = clusters.sweep_macro_clusters(spark, small_dir).collect()
    sugar_fiber = clusters.sweep_sugar_fiber_clusters(spark, small_dir).collect()
    curves = {
        "sugar_fiber_squared": {row.k: row.silhouette for row in sugar_fiber},
        "macro_squared": {row.k: row.silhouette for row in macro},
        "macro_manhattan": {row.k: row.manhattan_silhouette for row in macro},
    }
    assert_same_rows(
        clusters.silhouette_curves(spark, small_dir).collect(),
        [
            (name, k, scores[k], k == max(scores, key=scores.get))
            for name, scores in curves.items()
            for k in scores
        ],
    )


def test_identical_points_give_one_cluster_with_null_silhouette(spark, identical_dir):
    result = clusters.sweep_sugar_fiber_clusters(spark, identical_dir).collect()
    assert sorted(result) == [(k, 0, 9, 2, 12, None) for k in range(2, 6)]


def test_cluster_assignments_and_profiles_are_consistent(spark, catalogue):
    data_dir, products = catalogue
    profiles = sorted(clusters.cluster_profiles(spark, data_dir).collect())
    assert [row.cluster_id for row in profiles] == list(range(7))
    centres = np.array([row[1:4] for row in profiles])
    distances = squared_distances(products[list(MACROS)].to_numpy(), centres)
    labels = distances.argmin(axis=1)
    assert_same_rows(
        clusters.cluster_products(spark, data_dir).collect(),
        zip(products["fdc_id"], labels, *centres[labels].T, distances.min(axis=1)),
    )
    for row in profiles:
        members = products[labels == row.cluster_id]
        top_group = members["category_groups_num"].mode()[0]
        is_high = members["calories_category"] == "HIGH"
        in_top_group = members["category_groups_num"] == top_group
        summary = (
            len(members),
            members["calories"].mean(),
            is_high.mean(),
            FOOD_GROUPS[top_group],
        )
        assert row[4:] == pytest.approx((*summary, in_top_group.mean()))


def test_regrouping_matches_reference_kmeans_initialised_from_group_means(
    spark, catalogue
):
    data_dir, products = catalogue
    means = products.groupby("category_groups_num")[list(MACROS)].mean()
    points, centres = products[list(MACROS)].to_numpy(), means.to_numpy()
    for _ in range(25):
        centres = update_centres(points, centres)
    labels = squared_distances(points, centres).argmin(axis=1)
    crosstab = Counter(zip(labels, products["category_groups_num"], strict=True))
    assert_same_rows(
        clusters.regroup_from_group_means(spark, data_dir).collect(),
        [
            (means.index[label], group, count, *centres[label])
            for (label, group), count in crosstab.items()
        ],
    )
