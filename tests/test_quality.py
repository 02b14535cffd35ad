"""Test data quality reports against hand-computed values for eleven synthetic products."""

import re
from itertools import combinations

import numpy as np
import pytest

from larderlab.nutrition import MEASURES
from larderlab.plans import curation, profile, quality
from tests import catalogues
from tests.catalogues import (
    CARBOHYDRATE,
    ENERGY,
    FAT,
    FIBER,
    KILOJOULES,
    PROTEIN,
    SUGARS,
)
from tests.support import assert_same_rows, get_physical_plan, write_tables


@pytest.fixture(scope="module")
def eleven_dir(tmp_path_factory):
    """Write the ten base products, one with no food row or measurements, and orphaned rows."""
    tables = catalogues.ten_products()
    tables["branded_food"].append(catalogues.make_product(11, "Tea"))
    tables["food"].append({"fdc_id": 12, "data_type": "branded_food"})
    extras = [(13, ENERGY, 5), (13, ENERGY, 5), (1, 77, 1), (4, FAT, 50)]
    columns = ("id", "fdc_id", "nutrient_id", "amount")
    tables["food_nutrient"] += [
        dict(zip(columns, (n, *row))) for n, row in enumerate(extras, 100)
    ]
    return write_tables(tmp_path_factory.mktemp("eleven"), tables)


def test_counts_referential_integrity_violations(spark, eleven_dir):
    assert dict(quality.release_integrity(spark, eleven_dir).collect()) == {
        "product_without_food": 1,
        "product_of_other_type": 1,
        "food_without_product": 1,
        "product_without_measurement": 1,
        "measurement_without_food": 2,
        "measurement_without_nutrient": 1,
        "repeated_pair": 4,
        "repeated_nutrient_name": 2,
    }


def test_duplicates_conflict_only_if_amounts_differ_or_are_partly_missing(
    spark, eleven_dir
):
    expected = [
        (1, ENERGY, 2, 0, 390, 410),
        (3, PROTEIN, 2, 1, 10, 10),
        (9, ENERGY, 2, 1, 300, 300),
    ]
    assert (
        sorted(quality.conflicting_measurements(spark, eleven_dir).collect())
        == expected
    )


def test_flags_energy_that_matches_macros_when_read_as_kilojoules(spark, eleven_dir):
    actual = quality.energy_unit_suspects(spark, eleven_dir).collect()
    assert_same_rows(actual, [(4, 2000.0, 2000 / 4.184, 450.0, True)])


def test_blank_and_unknown_categories_are_unmapped(spark, eleven_dir):
    actual = quality.unmapped_categories(spark, eleven_dir).collect()
    assert sorted(actual) == [("", 0, 1, 6), ("Tea", None, 1, 11)]


def test_coverage_counts_usable_measurements_of_known_products(spark, eleven_dir):
    reported = {ENERGY: (10, 9), CARBOHYDRATE: (5, 5), PROTEIN: (3, 3), SUGARS: (3, 3)}
    reported |= dict.fromkeys((FAT, FIBER, KILOJOULES), (2, 2))
    counts = ((row, reported.get(row["id"], (0, 0))) for row in catalogues.NUTRIENTS)
    expected = [(row["id"], row["name"], *n, 100 * n[1] / 11) for row, n in counts]
    assert_same_rows(quality.nutrient_coverage(spark, eleven_dir).collect(), expected)


def test_category_codes_are_assigned_in_order_of_appearance(spark, eleven_dir):
    # Cheese, Soda, Cereal, Candy and the blank category are assigned codes 0 to 4.
    curated_df = curation.curate_by_list_position(spark, eleven_dir)
    codes = dict(curated_df.select("fdc_id", "category_groups_num").collect())
    assert codes == {2: 1, 3: 2, 10: 2, 7: 3, 6: 4}


def test_nutrient_correlations_match_numpy(spark, eleven_dir):
    curated = {
        "calories": [400, 40, 380, 1000, 500],
        "protein": [25, 0, 0, 0, 0],
        "carbohydrates": [2, 10, 70, 100, 12],
        "fats": [0, 0, 0, 0, -4],
        "sugars": [0, 10, 0, 100, 2],
        "fiber": [0, 0, 9, 0, 12],
    }
    overall = (
        profile.nutrient_correlations(spark, eleven_dir)
        .filter("products = 5")
        .collect()
    )
    expected = {
        frozenset(pair): np.corrcoef([curated[name] for name in pair])[0, 1]
        for pair in combinations(MEASURES, 2)
    }
    assert {frozenset(row[1:3]): row.correlation for row in overall} == pytest.approx(
        expected
    )


def assert_grouped_in_bounded_tasks(job, spark, data_dir, monkeypatch):
    """Assert ROWS_PER_TASK=1 gives both fdc_id shuffles a partition per row and the same result."""
    expected = job(spark, data_dir).collect()
    monkeypatch.setattr("larderlab.runtime.ROWS_PER_TASK", 1)
    df = job(spark, data_dir)
    partition_counts = re.findall(
        r"hashpartitioning\(fdc_id[^)]*, (\d+)\)", get_physical_plan(df)
    )
    measurement_count = spark.read.parquet(f"{data_dir}/food_nutrient.parquet").count()
    assert (
        len(partition_counts) >= 2
        and min(map(int, partition_counts)) >= measurement_count
    )
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize(
    "job", [quality.nutrient_coverage, quality.approx_nutrient_coverage]
)
def test_coverage_partitions_scale_with_measurement_count(
    spark, eleven_dir, monkeypatch, job
):
    assert_grouped_in_bounded_tasks(job, spark, eleven_dir, monkeypatch)


def test_integrity_check_partitions_scale_with_measurement_count(
    spark, eleven_dir, monkeypatch
):
    assert_grouped_in_bounded_tasks(
        quality.release_integrity, spark, eleven_dir, monkeypatch
    )
