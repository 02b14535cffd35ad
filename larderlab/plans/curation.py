"""Jobs that build the curated catalogue from the raw tables, end to end or as individual steps."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from larderlab.functions.numbers import strict_mean
from larderlab.nutrition import FOOD_GROUPS, NO_GROUP
from larderlab.operators.cleaning import fill_missing
from larderlab.operators.joins import broadcast_if_small
from larderlab.operators.ranking import distinct_in_order
from larderlab.operators.statistics import approx_quantiles, exact_median
from larderlab.plans import catalogue
from larderlab.plans.catalogue import CATEGORY, GROUP
from larderlab.runtime import materialize, materialize_with_count, resolve_output_dir
from larderlab.schemas import MODEL_TABLE
from larderlab.sources.csv_files import export_csv, read_export
from larderlab.sources.inputs import Inputs
from larderlab.sources.store import overwrite_table

MODEL_TABLE_NAME = "model_table"

# Maximum rank error of the approximate median, as a fraction of the product count.
MEDIAN_RANK_ERROR = 0.001

_log = logging.getLogger(__name__)


def curate_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one cleaned row per product, with six measures, a calorie class and a food group."""
    curated = catalogue.curate(Inputs(spark, data_dir))
    return overwrite_table(curated, resolve_output_dir(spark, output_dir), "catalogue")


def export_model_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the 14 modelling columns as CSV, and read them back as the view ``model_table``."""
    products = catalogue.model_products(Inputs(spark, data_dir), classified=True)
    path = f"{resolve_output_dir(spark, output_dir)}/{MODEL_TABLE_NAME}"
    export_csv(catalogue.model_table(products), path)
    return read_export(spark, path, MODEL_TABLE, view=MODEL_TABLE_NAME)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing product fields and strip label headings from ingredient lists."""
    return catalogue.clean_labels(Inputs(spark, data_dir)["branded_food"])


def clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements of the six analysed nutrients in long format."""
    inputs = Inputs(spark, data_dir)
    tagged = catalogue.tag_measures(inputs["food_nutrient"], inputs["nutrient"])
    measurements = tagged.select("id", "fdc_id", "measure", "amount", "derivation_id")
    return fill_missing(measurements, numbers=["derivation_id"])


def describe_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each product to its description and publication date."""
    inputs = Inputs(spark, data_dir)
    products = inputs["branded_food"].select("fdc_id", "brand_owner")
    return catalogue.with_descriptions(products, inputs["food"])


def mean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the measurements per food and nutrient; the mean is null if any amount is missing."""
    grouped = Inputs(spark, data_dir)["food_nutrient"].groupBy("fdc_id", "nutrient_id")
    mean = strict_mean(col("amount"))
    return grouped.agg(count("*").alias("readings"), mean.alias("mean_amount"))


def product_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six mean measures for each product, without imputation or correction."""
    return catalogue.measured_products(Inputs(spark, data_dir))


def _classify_by_threshold(
    calories: DataFrame, threshold_col: str, threshold: float | None
) -> DataFrame:
    with_threshold = calories.withColumn(threshold_col, lit(threshold).cast("double"))
    return catalogue.with_calorie_class(with_threshold, threshold)


def calorie_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label products with non-null calories as LOW or HIGH relative to the exact median."""
    calories = materialize(catalogue.product_calories(Inputs(spark, data_dir)))
    return _classify_by_threshold(
        calories, "median_calories", exact_median(calories, "calories")
    )


def approx_calorie_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label products as LOW or HIGH relative to an approximate median, which avoids a sort."""
    calories = materialize(catalogue.product_calories(Inputs(spark, data_dir)))
    threshold = calories.agg(
        approx_quantiles("calories", 0.5, MEDIAN_RANK_ERROR)
    ).first()[0]
    return _classify_by_threshold(calories, "cut_calories", threshold)


def assign_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each category's group code both by position (order of first appearance) and by name.

    Matching by position is only valid for the release that the category map was written for, so a
    warning is logged when its row count differs from the number of distinct categories.
    """
    inputs = Inputs(spark, data_dir)
    category_map = inputs["category_map"]
    products = catalogue.product_calories(inputs, CATEGORY)
    categories, category_count = materialize_with_count(
        distinct_in_order(products, CATEGORY, "fdc_id")
    )
    code_count = category_map.count()
    if category_count != code_count:
        _log.warning(
            "The list has %d codes, but the products have %d categories",
            code_count,
            category_count,
        )
    codes_by_position = category_map.groupBy(
        col("list_position").alias("position")
    ).agg(F.min(GROUP).alias("code_by_position"))
    joined = categories.join(
        broadcast_if_small(codes_by_position, code_count), "position", "left"
    )
    return catalogue.with_food_groups(joined, category_map).select(
        col("position").alias("list_position"),
        CATEGORY,
        col("first").alias("first_fdc_id"),
        "code_by_position",
        col(GROUP).alias("code_by_name"),
    )


def curate_by_list_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Curate the catalogue, mapping the n-th category to appear to the n-th listed code.

    This supports a code list written for one release without category names. The null category
    occupies a list position, but its products are not assigned a group.
    """
    codes_by_position = assign_category_codes(spark, data_dir).select(
        col(CATEGORY).alias("categories"), col("code_by_position").alias(GROUP)
    )
    curated = catalogue.curate(
        Inputs(spark, data_dir, category_map=materialize(codes_by_position))
    )
    return overwrite_table(curated, resolve_output_dir(spark, output_dir), "catalogue")


def assign_food_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode each mapped product's raw category to a food group; code 0 has a null group name."""
    inputs = Inputs(spark, data_dir)
    return (
        catalogue.with_food_groups(inputs["branded_food"], inputs["category_map"])
        .filter(col(GROUP).isin(NO_GROUP, *FOOD_GROUPS))
        .select("fdc_id", CATEGORY, GROUP, "category_groups")
    )
