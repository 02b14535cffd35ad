"""Curation rules, implemented as DataFrame transformations shared by batch and streaming jobs.

Rule order matters. The median used as the calorie class threshold is computed over all products
with non-null calories, before those with no food group or with out-of-range values are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from larderlab.functions.labels import recode, threshold_label
from larderlab.functions.numbers import clamp_to_max_part
from larderlab.functions.text import strip_markers
from larderlab.nutrition import (
    BRANDED_TYPE,
    FOOD_GROUPS,
    GRAM_MEASURES,
    HIGH,
    INGREDIENT_MARKERS,
    LIMITS,
    LOW,
    MEASURES,
    NUTRIENT_NAMES,
    SUGARS_AND_FIBER,
)
from larderlab.operators.cleaning import fill_missing, filter_within_limits
from larderlab.operators.joins import broadcast_if_small
from larderlab.operators.reshape import tag_by_name, pivot_means
from larderlab.operators.statistics import exact_median
from larderlab.runtime import materialize
from larderlab.schemas import BRANDED_FOOD, CATALOGUE_COLUMNS, MODEL_TABLE
from larderlab.sources.inputs import Inputs

CATEGORY = "branded_food_category"
GROUP = "category_groups_num"

# Product columns that must be non-null for a product to be included in the model table.
MODEL_DETAILS = tuple(name for name in MODEL_TABLE.names if name in BRANDED_FOOD.names)


def clean_labels(products: DataFrame) -> DataFrame:
    """Fill missing brands, ingredients and serving sizes, and strip ingredient headings."""
    filled_df = fill_missing(
        products,
        text=["brand_name", "subbrand_name", "ingredients"],
        numbers=["serving_size"],
    )
    # Every heading ends in ": ", so check for that substring before running the far costlier regex.
    text = col("ingredients")
    stripped = when(
        text.contains(": "), strip_markers(text, INGREDIENT_MARKERS)
    ).otherwise(text)
    return filled_df.withColumn("ingredients", stripped)


def select_descriptions(food: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the id, description, publication date and any extra columns of branded foods."""
    branded_df = food.filter(col("data_type") == BRANDED_TYPE)
    return branded_df.select("fdc_id", "description", "publication_date", *extra_cols)


def with_descriptions(products: DataFrame, food: DataFrame) -> DataFrame:
    """Add description and publication date; both are null if no branded food row matches."""
    return products.join(select_descriptions(food), "fdc_id", "left")


def tag_measures(
    rows: DataFrame, nutrient: DataFrame, keep_others: bool = False
) -> DataFrame:
    """Return the measurements of the six analysed nutrients, tagged with their ``measure``.

    Energy is listed in kilocalories first and in other units later, so only its first id is used.
    """
    return tag_by_name(
        rows, "nutrient_id", nutrient, NUTRIENT_NAMES, ["calories"], keep_others
    )


def food_means(
    measurements: DataFrame, nutrient: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Pivot to one row per measured food with six means; a mean is null if any amount in it is."""
    return pivot_means(
        tag_measures(measurements, nutrient), "fdc_id", "amount", MEASURES, *extra_aggs
    )


def with_food_groups(products: DataFrame, category_map: DataFrame) -> DataFrame:
    """Add each product's food group code and name; both are null for unmapped categories."""
    lookup_df = category_map.select(col("categories").alias(CATEGORY), GROUP)
    joined_df = products.join(broadcast_if_small(lookup_df), CATEGORY, "left")
    return joined_df.withColumn("category_groups", recode(col(GROUP), FOOD_GROUPS))


def has_food_group() -> Column:
    """Return a predicate matching ``with_food_groups`` rows in one of the seven food groups."""
    group_code = col(GROUP)
    return group_code.isNotNull() & group_code.isin(*FOOD_GROUPS)


def repair_measures(df: DataFrame) -> DataFrame:
    """Fill missing gram measures with zero and clamp carbohydrates to at least sugars and fiber."""
    filled_df = fill_missing(df, numbers=GRAM_MEASURES)
    return filled_df.withColumn(
        "carbohydrates", clamp_to_max_part("carbohydrates", SUGARS_AND_FIBER)
    )


def filter_plausible(df: DataFrame) -> DataFrame:
    """Drop rows with null calories or out-of-range values, then repair the remaining measures."""
    return repair_measures(
        filter_within_limits(df.filter(col("calories").isNotNull()), LIMITS)
    )


def apply_product_rules(df: DataFrame, category_map: DataFrame) -> DataFrame:
    """Apply the row-level curation rules, i.e. every rule except calorie classification."""
    return with_food_groups(filter_plausible(df), category_map).filter(has_food_group())


def with_calorie_class(df: DataFrame, threshold: float | None) -> DataFrame:
    """Add ``calories_category``: LOW at or below the threshold, HIGH above it."""
    label = threshold_label(col("calories"), threshold, LOW, HIGH)
    return df.withColumn("calories_category", label)


def with_median_calorie_class(df: DataFrame) -> DataFrame:
    """Add the calorie class using the exact median as the threshold. Triggers a scan of ``df``."""
    return with_calorie_class(df, exact_median(df, "calories"))


def measured_products(inputs: Inputs, *details: str) -> DataFrame:
    """Return every product's id, ``details`` columns and six uncleaned nutrient means."""
    means_df = food_means(inputs["food_nutrient"], inputs["nutrient"])
    return (
        inputs["branded_food"]
        .select("fdc_id", *details)
        .join(means_df, "fdc_id", "left")
    )


def product_calories(inputs: Inputs, *details: str) -> DataFrame:
    """Return the products included in the median, with their calories. Scans only energy rows."""
    energy_df = inputs["nutrient"].filter(col("name") == NUTRIENT_NAMES["calories"])
    calories_df = (
        food_means(inputs["food_nutrient"], energy_df)
        .select("fdc_id", "calories")
        .dropna()
    )
    return inputs["branded_food"].select("fdc_id", *details).join(calories_df, "fdc_id")


def curated_measures(inputs: Inputs, *details: str) -> DataFrame:
    """Return the curated products' food groups and measures. Lazy, since no median is needed."""
    return apply_product_rules(
        measured_products(inputs, CATEGORY, *details), inputs["category_map"]
    )


def classified_measures(inputs: Inputs, *details: str) -> DataFrame:
    """Return ``curated_measures`` plus the calorie class, scanning the measurements only once."""
    measured_df = measured_products(inputs, CATEGORY, *details).filter(
        isnotnull("calories")
    )
    return apply_product_rules(
        with_median_calorie_class(materialize(measured_df)), inputs["category_map"]
    )


def select_catalogue_columns(products: DataFrame, category_map: DataFrame) -> DataFrame:
    """Apply the row-level rules, clean the labels and select the 31 catalogue columns.

    ``products`` must already include the nutrient means, calorie class and description.
    """
    return clean_labels(apply_product_rules(products, category_map)).select(
        *CATALOGUE_COLUMNS
    )


def median_calories(inputs: Inputs, means_df: DataFrame) -> float | None:
    """Compute the branded products' median calories (the class threshold) from per-food means."""
    return exact_median(inputs["branded_food"].join(means_df, "fdc_id"), "calories")


def curate_with_threshold(
    inputs: Inputs, means_df: DataFrame, threshold: float | None
) -> DataFrame:
    """Curate any subset of the products using a precomputed global calorie ``threshold``."""
    classified_df = with_calorie_class(
        inputs["branded_food"].join(means_df, "fdc_id"), threshold
    )
    return select_catalogue_columns(
        with_descriptions(classified_df, inputs["food"]), inputs["category_map"]
    )


def curate(inputs: Inputs, means_df: DataFrame | None = None) -> DataFrame:
    """Build the curated catalogue from raw measurements or precomputed per-food means.

    Computing the median reads only join keys and calories, so the label text is read once.
    """
    if means_df is None:
        means_df = materialize(food_means(inputs["food_nutrient"], inputs["nutrient"]))
    return curate_with_threshold(inputs, means_df, median_calories(inputs, means_df))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any modelling column present. Blank strings are not missing."""
    return df.dropna(subset=[name for name in MODEL_TABLE.names if name in df.columns])


def model_table(curated_df: DataFrame) -> DataFrame:
    """Select the 14 modelling columns and drop incomplete rows."""
    return drop_incomplete_rows(curated_df.select(*MODEL_TABLE.names))


def filter_model_rows(df: DataFrame, food: DataFrame) -> DataFrame:
    """Add descriptions and keep the complete rows that have a food group.

    ``df`` must already have passed through ``filter_plausible`` and ``with_food_groups``.
    """
    return drop_incomplete_rows(with_descriptions(df.filter(has_food_group()), food))


def model_products(inputs: Inputs, classified: bool = False) -> DataFrame:
    """Return the model table's products with their ids, and calorie class if ``classified``."""
    curated_df = (classified_measures if classified else curated_measures)(
        inputs, *MODEL_DETAILS
    )
    return filter_model_rows(curated_df, inputs["food"])
