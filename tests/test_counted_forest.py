"""Tests for random forests trained on binned counts, against a recursive reference and MLlib."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from larderlab.functions import splits
from larderlab.operators import counted_forest, forest
from larderlab.operators.forest import forest_predictions
from larderlab.plans.calorie_models import forest_calorie_predictions
from larderlab.plans.samples_sql import ASSIGN_FOLDS
from tests.support import assert_same_rows, run_sql
from tests.test_calorie_models import NOISY_DIAGONAL, accuracy_by_setting, make_2d_task


@pytest.fixture
def from_counts(monkeypatch):
    """Force the count-based forest implementation regardless of input size."""
    monkeypatch.setattr(forest, "MLLIB_TREE_ROWS", 0)


def test_large_forests_train_on_all_rows_without_tree_batches(spark, monkeypatch):
    original_votes, calls = counted_forest._votes, []

    def votes_spy(cells, roots, *args):
        num_trees = roots.select("key").distinct().count()
        calls.append((cells.agg(F.sum("rows")).first()[0], num_trees))
        return original_votes(cells, roots, *args)

    monkeypatch.setattr(counted_forest, "_votes", votes_spy)
    monkeypatch.delattr(forest, "tree_batch")
    result = forest_predictions(
        make_2d_task(spark, "x > y", rows=21_000), [100, 500], 1, None
    )
    assert calls == [(3 * 14_000, 3 * 500)] and result.count() == 2 * 21_000
    assert min(accuracy_by_setting(result, "trees").values()) > 0.97


@pytest.mark.parametrize("rows", [0, 1, 7, 3000])
def test_bootstrap_weights_follow_poisson_distribution(rows):
    sampler = splits.make_bootstrap_sampler(np.arange(100_000), np.full(100_000, rows))
    first, second = sampler(-5), sampler(2**62)
    moments = [first.mean(), first.var(), (first - second).var() / 2]
    assert moments == pytest.approx([rows] * 3, rel=0.03)
    assert np.mean(first == 0) == pytest.approx(math.exp(-rows), abs=0.005)


@pytest.mark.parametrize(("tried", "depth"), [(1, 30), (2, 30), (2, 3)])
def test_leaf_probabilities_match_recursive_gini_reference(tried, depth):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, splits.BINS, (300, 3))
    labels = (bins.sum(axis=1) + rng.normal(0, 10, 300) > 45).astype(int)
    weights = np.r_[np.zeros(100), rng.poisson(2, 200)]
    expected = np.zeros(300)

    def impurity(rows):
        total = weights[rows].sum()
        positives = weights[rows] @ labels[rows]
        return positives * (total - positives) / max(total, 1)

    def grow_subtree(node, rows):
        expected[rows] = np.average(labels[rows], weights=weights[rows])
        features = (
            splits.sample_feature_shifts(9, np.array([node]), 3, tried)[0]
            // splits.BIN_BITS
        )
        left_masks = (
            bins[rows, feature] <= threshold
            for feature in features
            for threshold in range(splits.BINS)
        )
        candidate_splits = [(rows[mask], rows[~mask]) for mask in left_masks]
        best_split = min(
            candidate_splits, key=lambda split: round(sum(map(impurity, split)), 9)
        )
        if node < 2 ** depth and sum(map(impurity, best_split)) < impurity(rows) - 1e-9:
            grow_subtree(2 * node, best_split[0])
            grow_subtree(2 * node + 1, best_split[1])

    grow_subtree(1, np.arange(300))
    cells = bins @ splits.BINS ** np.arange(3)
    root = dict(node=1, key=9, width=3, tried=tried)
    result = splits.predict_leaf_probabilities(cells, labels, weights, 100, root, depth)
    assert list(result) == list(expected[:100])


def test_count_based_forest_agrees_with_mllib(spark, monkeypatch):
    task = replace(make_2d_task(spark, NOISY_DIAGONAL), held_out=[0])
    expected = set(forest_predictions(task, [100], seed=1).collect())
    monkeypatch.setattr(forest, "MLLIB_TREE_ROWS", 0)
    result = set(forest_predictions(task, [100], seed=1).collect())
    assert len(result) == 500 and len(result & expected) >= 480


@pytest.mark.parametrize("is_high", [NOISY_DIAGONAL, "x > 1 AND y > 1"])
def test_partitioning_oversized_nodes_preserves_predictions(
    spark, from_counts, monkeypatch, is_high
):
    task = make_2d_task(spark, is_high)
    task = replace(
        task, feature_sets={2: ["x", "y"], 4: ["x", "y", "id", "flat"]}, held_out=[0]
    )
    expected = forest_predictions(task, [1, 6], seed=1).collect()
    original_meet = counted_forest._meet
    group_sizes = []

    def meet_spy(cells, nodes):
        group_sizes.extend(
            row[-1] for row in cells.groupBy(counted_forest._GROUP).count().collect()
        )
        return original_meet(cells, nodes)

    monkeypatch.setattr(counted_forest, "_meet", meet_spy)
    monkeypatch.setattr(counted_forest, "CELLS_PER_GROUP", 500)
    monkeypatch.setattr(counted_forest, "CELLS_PER_PART", 400)
    monkeypatch.setattr(counted_forest, "NODES_PER_GROUP", 2)
    repartitioned_task = replace(task, rows=task.rows.repartition(3))
    assert_same_rows(
        forest_predictions(repartitioned_task, [1, 6], seed=1).collect(), expected
    )
    assert len(expected) == 2000 and max(group_sizes) < 600


def test_smaller_forest_is_prefix_of_larger_forest(spark, from_counts):
    task = replace(make_2d_task(spark, NOISY_DIAGONAL), held_out=[0])
    standalone_df, combined_df = (
        forest_predictions(task, sizes, seed=1) for sizes in ([3], [3, 20])
    )
    assert_same_rows(combined_df.filter("trees = 3").collect(), standalone_df.collect())


def test_held_out_rows_and_labels_do_not_leak_into_bins_or_trees(spark, from_counts):
    task = replace(make_2d_task(spark, NOISY_DIAGONAL), held_out=[0])
    perturbed_df = make_2d_task(spark, f"({NOISY_DIAGONAL}) = (fold > 0)").rows.filter(
        "fold > 0 OR x > 0"
    )
    prediction_dfs = (
        forest_predictions(t, [5], seed=1)
        for t in (task, replace(task, rows=perturbed_df))
    )
    full, subset = (set(df.drop("actual").collect()) for df in prediction_dfs)
    assert len(full) == 500 and len(subset) > 200 and subset < full


def test_constant_features_predict_majority_class_of_labelled_rows(spark, from_counts):
    task = make_2d_task(spark, "id < 80", rows=300)
    df = task.rows.withColumn("kind", expr("if(id < 100, kind, NULL)"))
    result = forest_predictions(
        replace(task, rows=df, feature_sets={1: ["flat"]}), [9], seed=1
    )
    assert [row.predicted for row in result.collect()] == ["HIGH"] * 300


def test_edge_case_catalogue_predictions_are_complete_and_deterministic(
    spark, from_counts, odd_dir
):
    folds = [
        list(row.values())[:3] for row in run_sql(odd_dir, ASSIGN_FOLDS).to_pylist()
    ]
    result, rerun = (
        forest_calorie_predictions(spark, odd_dir).collect() for _ in range(2)
    )
    assert_same_rows(result, rerun)
    assert_same_rows([(row.fdc_id, row.fold, row.actual) for row in result], folds * 6)
