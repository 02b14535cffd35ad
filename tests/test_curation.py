"""Tests for the curation rules on a small, hand-checkable catalogue, and for their query plans."""

import re

from larderlab.plans import curation, profile, quality
from larderlab.sources.store import StoredTable
from tests.support import assert_same_rows, get_physical_plan


def test_curation_applies_each_rule_and_is_idempotent(spark, ten_dir, tmp_path):
    for _ in range(2):
        curation.curate_catalogue(spark, ten_dir, str(tmp_path))
    catalogue_df = StoredTable(spark, f"{tmp_path}/catalogue").read()
    assert len(catalogue_df.columns) == 31
    assert_same_rows(
        catalogue_df.select(
            "fdc_id", "description", *catalogue_df.columns[-9:]
        ).collect(),
        [
            (1, "Food 1", 1, "Dairy", 400.0, "HIGH", 25.0, 2.0, 0.0, 0.0, 0.0),
            (2, "Food 2", 7, "Drinks", 40.0, "LOW", 0.0, 10.0, 0.0, 10.0, 0.0),
            (
                3,
                "Food 3",
                5,
                "Cereals and Legumes",
                380.0,
                "LOW",
                0.0,
                70.0,
                0.0,
                0.0,
                9.0,
            ),
            (
                7,
                None,
                4,
                "Sugars and Sweets",
                1000.0,
                "HIGH",
                0.0,
                100.0,
                0.0,
                100.0,
                0.0,
            ),
            (
                10,
                "Food 10",
                5,
                "Cereals and Legumes",
                500.0,
                "HIGH",
                0.0,
                12.0,
                -4.0,
                2.0,
                12.0,
            ),
        ],
    )


def test_rejected_products_are_quarantined_with_first_failure_reason(
    spark, ten_dir, tmp_path
):
    quality.rejected_products(spark, ten_dir, str(tmp_path))
    rejected_df = StoredTable(spark, f"{tmp_path}/rejected_products").read()
    reasons = {
        4: "calories",
        5: "no_calories",
        6: "no_group",
        8: "protein",
        9: "no_calories",
    }
    assert dict(rejected_df.select("fdc_id", "reason").collect()) == reasons


def test_funnel_reports_row_counts_per_step(spark, ten_dir):
    funnel = sorted(quality.curation_funnel(spark, ten_dir).collect())
    assert [row[2:] for row in funnel] == [(10, 0), (8, 2), (7, 1), (5, 2), (4, 1)]


def test_model_table_preserves_blank_dates_and_is_queryable_by_name(spark, ten_dir):
    curation.export_model_table(spark, ten_dir)
    rows = spark.sql("SELECT calories, discontinued_date FROM model_table").collect()
    assert sorted(rows) == [(40, ""), (380, ""), (400, ""), (500, "")]


def test_calorie_box_stats_returns_summary_and_saves_outliers(spark, ten_dir, tmp_path):
    box_stats = profile.calorie_box_stats(spark, ten_dir, str(tmp_path)).collect()
    assert box_stats == [(5, 380, 380, 400, 500, 500, 2)]
    outliers_df = StoredTable(spark, f"{tmp_path}/calorie_outliers").read()
    assert sorted(outliers_df.collect()) == [(2, 40), (7, 1000)]


def test_category_code_count_mismatch_is_logged(spark, ten_dir, caplog):
    curation.assign_category_codes(spark, ten_dir)
    assert "8 codes, but the products have 5 categories" in caplog.text


def test_nutrient_means_use_single_scan_with_column_pruning_and_pushdown(
    spark, small_dir, without_automatic_broadcasts
):
    plan = get_physical_plan(curation.product_nutrients(spark, small_dir))
    assert sorted(re.findall(r"ReadSchema: (\S+)", plan)) == [
        "struct<fdc_id:bigint,nutrient_id:bigint,amount:double>",
        "struct<fdc_id:bigint>",
    ]
    assert "PushedFilters: [In(nutrient_id" in plan
    assert "partial_avg" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan
