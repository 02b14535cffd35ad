"""Tests for order statistics, bin edges, histograms, running totals, sketches and least squares."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from larderlab.nutrition import MACROS, NUTRIENTS
from larderlab.operators.histograms import histograms, nice_breaks
from larderlab.operators.joins import (
    SHARD,
    join_many_to_many,
    join_skewed,
    shard_hot_keys,
)
from larderlab.operators.ranking import distinct_in_order, encode_labels, running_totals
from larderlab.operators.regression import fit_least_squares
from larderlab.operators.statistics import box_stats, exact_median
from larderlab.plans import calorie_models, curation, profile, quality
from larderlab.plans.curation_sql import CALORIE_CLASSES, CURATE_CATALOGUE
from larderlab.plans.profile_sql import MEASURE_VALUES
from larderlab.plans.quality_sql import REPORTED_NUTRIENTS
from larderlab.sources.literals import literal_table
from tests.support import assert_same_rows, run_sql


def make_values_df(spark, values):
    return literal_table(spark, [(value,) for value in values], "x double")


@pytest.mark.parametrize(
    ("values", "median"),
    [
        ([1, 2, 3, 4], 2.5),
        ([5, 1, None, 3], 3),
        ([7, 7, 7, 1], 7),
        ([None], None),
        ([], None),
    ],
)
def test_exact_median(spark, values, median):
    assert exact_median(make_values_df(spark, values), "x") == median


def test_box_stats_uses_hinges_instead_of_interpolated_quartiles(spark):
    (stats,) = (
        box_stats(make_values_df(spark, [1, 2, 3, 4, 5, 100]), [], ["x"])
        .drop("mean")
        .collect()
    )
    assert stats == ("x", 6, 1, 2, 3.5, 5, 5, 1)


@pytest.mark.parametrize(
    ("values", "edges"),
    [
        ([0, 100], range(0, 101, 10)),
        ([-1.75, 98], range(-10, 101, 10)),
        ([0, 14], range(15)),
        ([0, 14.1], range(0, 17, 2)),
        ([0, 70], range(0, 71, 5)),
        ([0.3, 1.2], [tenths / 10 for tenths in range(3, 13)]),
        ([4, 4], [4, 5]),
        ([-4.5], [-5, -4]),
        ([], []),
    ],
)
def test_nice_breaks_cover_range_with_round_step_sizes(spark, values, edges):
    actual = sorted(nice_breaks(make_values_df(spark, values), ["x"]).collect())
    assert actual == [("x", index, edge) for index, edge in enumerate(edges)]


def test_histogram_bins_are_right_closed_and_count_all_positive_values(spark):
    df = make_values_df(spark, [-3, 0, 4, 5, 10, 10.5, 30, 31, None])
    assert_same_rows(
        histograms(df, ["x"], [5.0, 10.0, 20.0, 25.0, 30.0])
        .select("bin", "rows")
        .collect(),
        enumerate([1, 2, 1, 0, 1, 1]),
    )


@pytest.mark.parametrize("sliced", [False, True])
def test_running_totals_are_computed_per_key(spark, request, sliced):
    if sliced:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", None]), pos, rng.randint(-5, 9))
        for pos in range(400)
    ]
    df = literal_table(spark, rows, "key string, at int, x int")
    totals_df = running_totals(df, ["key"], ["at"], {"x": col("x")})

    def expected_total(key, max_pos):
        return sum(x for row_key, pos, x in rows if row_key == key and pos <= max_pos)

    assert_same_rows(
        totals_df.select("at", "x_through", "x_total").collect(),
        [
            (pos, expected_total(key, pos), expected_total(key, len(rows)))
            for key, pos, _ in rows
        ],
    )


def test_labels_are_indexed_by_first_occurrence_or_alphabetically(spark):
    df = literal_table(
        spark, enumerate(["b", None, "b", "", "a"]), "id int, name string"
    )
    positions_df = distinct_in_order(df, "name", "id").select("name", "position")
    assert dict(positions_df.collect()) == {"b": 1, None: 2, "": 3, "a": 4}
    encoded_df = encode_labels(df, "name", "code").select("name", "code")
    assert dict(encoded_df.collect()) == {"": 0, "a": 1, "b": 2, None: None}


def test_skewed_join_salts_hot_key_and_preserves_all_matches(spark, as_if_large):
    skewed_df = spark.range(900).withColumn("key", expr("if(id % 3 = 0, -1, id % 100)"))
    lookup_df = spark.range(-1, 100).selectExpr("id AS key", "id * 2 AS doubled")
    salted_df, _ = shard_hot_keys(skewed_df, lookup_df, ["key"], ["id"])
    assert (
        max(row["count"] for row in salted_df.groupBy("key", SHARD).count().collect())
        < 60
    )
    joined_df = join_skewed(skewed_df, lookup_df, ["key"], ["id"]).select(
        "id", "doubled"
    )
    assert_same_rows(
        joined_df.collect(), [(row.id, 2 * row.key) for row in skewed_df.collect()]
    )


def test_many_to_many_join_emits_each_pair_once_with_skew_on_either_side(
    spark, as_if_large
):
    key_counts = {
        "left": (150, 1),
        "right": (2, 150),
        "both": (90, 90),
        "alone": (90, 0),
        "": (0, 90),
    }
    left_rows, right_rows = (
        [(key, i) for key, counts in key_counts.items() for i in range(counts[side])]
        for side in (0, 1)
    )
    dfs = [
        literal_table(spark, rows, "key string, copy int")
        for rows in (left_rows, right_rows)
    ]
    right_df = dfs[1].withColumn("other", col("copy"))
    joined_df = join_many_to_many(dfs[0], right_df, "key", "left", ["copy"])
    expected = [
        (key, i, j) for key, i in left_rows for j in range(key_counts[key][1]) or [None]
    ]
    assert_same_rows(joined_df.collect(), expected)


def is_within_rank_error(value, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = quantile * len(sorted_values)
    tolerance = 0.001 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    series = defaultdict(list)
    for row in run_sql(data_dir, f"{MEASURE_VALUES} ORDER BY v").to_pylist():
        for group in (row["category_groups"], "ALL"):
            series[group, row["measure"]].append(row["v"])
    actual = profile.approx_nutrient_quartiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(v)) for key, v in series.items()
    )
    for row in actual:
        assert all(
            is_within_rank_error(row[f"q{q}"], series[row[:2]], q / 4)
            for q in (1, 2, 3)
        )


def test_approx_median_is_within_rank_error(spark, data_dir):
    exact = run_sql(
        data_dir, f"SELECT fdc_id, calories FROM ({CALORIE_CLASSES})"
    ).to_pydict()
    actual = curation.approx_calorie_classes(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in actual], zip(*exact.values(), strict=True))
    (threshold,) = {row.cut_calories for row in actual}
    assert is_within_rank_error(threshold, sorted(exact["calories"]), 0.5)
    assert all(
        (row.calories_category == "LOW") == (row.calories <= threshold)
        for row in actual
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(data_dir, f"{REPORTED_NUTRIENTS} ORDER BY nutrient_id").to_pylist()
    actual = sorted(quality.approx_nutrient_coverage(spark, data_dir).collect())
    for row, expected in zip(actual, exact, strict=True):
        assert row[:2] == (expected["nutrient_id"], expected["readings"])
        assert row[2:] == pytest.approx(
            (expected["products"], expected["brand_owners"]), rel=0.05, abs=2
        )


def test_calorie_formula_fit_matches_numpy_least_squares(spark, data_dir):
    curated_pdf = run_sql(data_dir, CURATE_CATALOGUE).to_pandas()
    expected = []
    for features in (MACROS, NUTRIENTS):
        design_matrix = np.column_stack(
            [np.ones(len(curated_pdf)), curated_pdf[list(features)]]
        )
        coefs, (rss,), *_ = np.linalg.lstsq(design_matrix, curated_pdf["calories"])
        padded_coefs = [*coefs.tolist(), None, None][:6]
        expected.append(
            (
                len(features),
                len(curated_pdf),
                *padded_coefs,
                (rss / len(curated_pdf)) ** 0.5,
            )
        )
    assert_same_rows(
        calorie_models.calorie_formula_fit(spark, data_dir).collect(), expected
    )


def test_least_squares_fit_is_null_without_unique_solution(spark):
    df = spark.range(20).selectExpr(
        "id * 0.1D AS a", "id * id * 1D AS b", "id * 0.3D - 2 AS twin", "0.1D AS flat"
    )
    feature_sets = {1: ["a", "b"], 2: ["a", "twin"], 3: ["a", "flat"]}
    fits_df = fit_least_squares(
        df.withColumn("y", expr("7 + 4 * a - b")), "y", feature_sets
    )
    exact, collinear, constant = sorted(fits_df.collect())
    assert exact[2:5] == pytest.approx((7, 4, -1)) and exact.rmse < 1e-10
    assert set(collinear[2:]) == set(constant[2:]) == {None}
