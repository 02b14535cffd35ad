"""Test cell partitioning and nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from larderlab.operators.cells import CELL, POINT, build_cells
from larderlab.operators.neighbours import (
    knn_predictions,
    nearest_neighbours,
    nearest_unlike_neighbours,
)
from larderlab.operators.task import BinaryClassificationTask, train_test_task
from larderlab.plans import similarity
from larderlab.plans.curation_sql import CURATE_CATALOGUE
from larderlab.sources.literals import literal_table
from tests.support import assert_same_rows, run_sql

AXES = ["x", "y", "z"]


def edge_case_points():
    """Generate duplicates, a grid with tied distances, a dense cluster, a line and outliers."""
    rng = np.random.default_rng(3)
    parts = [
        np.full((500, 3), 2.0),
        rng.integers(0, 5, (400, 3)) * 0.7,
        rng.normal(1, 1e-4, (200, 3)),
        np.column_stack([np.zeros((200, 2)), rng.exponential(5, 200)]),
        rng.normal(0, 30, (195, 3)),
        rng.normal(0, 1e4, (5, 3)),
    ]
    return rng.permutation(np.vstack(parts))


def make_points_df(spark, points):
    rows = [(index, *point) for index, point in enumerate(points.tolist())]
    return literal_table(spark, rows, "id long, x double, y double, z double")


def distances_from(points, index):
    squared = sum(
        (points[:, axis] - points[index, axis]) ** 2 for axis in range(points.shape[1])
    )
    return np.floor(squared * 1e8 + 0.5) / 1e8


def brute_force_knn(distances, candidate_mask, k):
    order = np.argsort(distances, kind="stable")
    return order[candidate_mask[order]][:k].tolist()


def test_cell_sizes_are_bounded_and_locate_matches_membership(spark, as_if_large):
    unique_df = make_points_df(spark, np.unique(edge_case_points(), axis=0))
    points = unique_df.select(
        "id", lit(0).cast("long").alias(CELL), array(*AXES).alias(POINT)
    )
    cells = build_cells(points, most_rows=40, seed=1)
    sizes = [row["count"] for row in cells.members.groupBy(CELL).count().collect()]
    assert len(cells.steps) > 1 and max(sizes) <= 40 and sum(sizes) == unique_df.count()
    assert_same_rows(cells.locate(points).collect(), cells.members.collect())


@pytest.mark.parametrize("large", [False, True])
def test_nearest_neighbours_match_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    points, expected = edge_case_points(), []
    for index in range(len(points)):
        distances = distances_from(points, index)
        neighbours = brute_force_knn(distances, np.arange(len(points)) != index, 4)
        expected += [
            (index, rank, j, distances[j]) for rank, j in enumerate(neighbours, 1)
        ]
    result_df = nearest_neighbours(make_points_df(spark, points), "id", AXES, 4)
    assert_same_rows(result_df.collect(), expected)


def test_returns_all_other_rows_when_k_exceeds_row_count(spark):
    pair_df = make_points_df(spark, np.array([[0.0, 0, 0], [0, 3, 4]]))
    result_df = nearest_neighbours(pair_df, "id", AXES, 5)
    assert sorted(result_df.collect()) == [(0, 1, 1, 25.0), (1, 1, 0, 25.0)]
    assert nearest_neighbours(
        make_points_df(spark, np.zeros((1, 3))), "id", AXES, 5
    ).isEmpty()


@pytest.mark.parametrize("fold_rule", ["id % 3", "if(z > 2, 1, 0)"])
def test_knn_predictions_use_neighbours_from_other_folds(spark, as_if_large, fold_rule):
    points = edge_case_points()
    df = make_points_df(spark, points).selectExpr(
        "*", f"int({fold_rule}) AS fold", "if(id % 7 < 3, 'HIGH', 'LOW') AS kind"
    )
    folds = np.array([row.fold for row in df.collect()])
    task = BinaryClassificationTask(
        df, "id", "kind", ("HIGH", "LOW"), {2: AXES[:2], 3: AXES}, [0, 1, 2]
    )
    expected = []
    for index in range(len(points)):
        for dims in (2, 3):
            neighbours = brute_force_knn(
                distances_from(points[:, :dims], index), folds != folds[index], 6
            )
            for k in (1, 6):
                high_votes = sum(neighbour % 7 < 3 for neighbour in neighbours[:k])
                expected.append(
                    (
                        index,
                        dims,
                        k,
                        high_votes,
                        "HIGH" if 2 * high_votes >= k else "LOW",
                    )
                )
    result_df = knn_predictions(task, [1, 6]).drop("fold", "actual")
    assert_same_rows(result_df.collect(), expected)


def test_larger_k_can_change_prediction(spark):
    train_rows = [
        (1, 0, "LOW"),
        (2, 1, "LOW"),
        (3, 2, "LOW"),
        (4, 10, "HIGH"),
        (5, 11, "HIGH"),
    ]
    train_df = literal_table(spark, train_rows, "id long, x double, kind string")
    test_df = literal_table(spark, [(6, 9)], "id long, x double")
    task = train_test_task(train_df, test_df, "id", "kind", ("HIGH", "LOW"), ["x"])
    result_df = knn_predictions(task, [3, 4, 5, 9]).select("k", "predicted")
    assert dict(result_df.collect()) == {3: "HIGH", 4: "HIGH", 5: "LOW", 9: "LOW"}


def test_approximate_neighbours_have_correct_distances_and_high_recall(
    spark, medium_dir
):
    curated = run_sql(medium_dir, f"{CURATE_CATALOGUE} ORDER BY fdc_id").to_pandas()
    points = curated[["protein", "fats", "carbohydrates", "sugars", "fiber"]].to_numpy()
    actual = similarity.approx_nearest_products(spark, medium_dir).toArrow().to_pandas()
    assert len(actual) == 25 * len(curated)
    hits = 0
    for index, (_, rows) in enumerate(actual.groupby("fdc_id")):
        rows = rows.sort_values(["squared_distance", "neighbour_id"])
        distances = distances_from(points, index)
        neighbours = np.searchsorted(curated["fdc_id"], rows["neighbour_id"])
        assert (
            list(rows["neighbour_no"]) == list(range(1, 26))
            and len({index, *neighbours}) == 26
        )
        assert np.allclose(
            rows["squared_distance"], distances[neighbours], rtol=0, atol=2e-8
        )
        hits += (distances[neighbours] <= np.partition(distances, 25)[25]).sum()
    assert hits / len(actual) >= 0.97


def assert_cross_category_neighbours(spark, points, category_expr):
    df = make_points_df(spark, points).selectExpr("*", f"{category_expr} AS kind")
    categories = np.array([row.kind for row in df.collect()])
    expected = [
        (
            index,
            *brute_force_knn(distances_from(points, index), categories != category, 1),
        )
        for index, category in enumerate(categories)
    ]
    result_df = nearest_unlike_neighbours(df, "id", AXES, "kind").select(
        "id", "neighbour_id"
    )
    assert_same_rows(result_df.collect(), expected)


def test_index_is_built_once_for_many_overlapping_categories(spark, monkeypatch):
    indexed_counts = []

    def build_cells_spy(points, most_rows, seed):
        indexed_counts.append(points.count())
        return build_cells(points, most_rows, seed)

    monkeypatch.setattr("larderlab.operators.neighbours.build_cells", build_cells_spy)
    assert_cross_category_neighbours(
        spark, np.random.default_rng(4).normal(size=(200, 3)), "id % 50"
    )
    assert indexed_counts == [200]


def test_finds_cross_category_neighbours_from_single_category_regions(
    spark, monkeypatch
):
    monkeypatch.setattr("larderlab.operators.neighbours.CELL_ROWS", 32)
    category_expr = "CASE WHEN z > 3 THEN -1 WHEN x < 0 THEN -2 ELSE id % 7 END"
    assert_cross_category_neighbours(spark, edge_case_points(), category_expr)
