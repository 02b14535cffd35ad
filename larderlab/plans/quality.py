"""Jobs that report a release's data quality issues and the records curation drops or changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from larderlab.functions.labels import all_of
from larderlab.functions.numbers import sum_columns, finite_or_null, is_finite
from larderlab.nutrition import (
    BRANDED_TYPE,
    KILOCALORIES_PER_GRAM,
    KILOJOULES_PER_KILOCALORIE,
    LIMITS,
    MEASURES,
)
from larderlab.operators.cleaning import count_missing, first_limit_violation
from larderlab.operators.joins import broadcast_if_small, union_all, union_tagged
from larderlab.operators.reshape import explode_variants
from larderlab.operators.statistics import count_by
from larderlab.plans import catalogue
from larderlab.plans.catalogue import CATEGORY, GROUP, MODEL_DETAILS
from larderlab.runtime import repartition_by_keys, resolve_output_dir
from larderlab.schemas import RELEASE_TABLES
from larderlab.sources.inputs import Inputs
from larderlab.sources.store import overwrite_table

# HyperLogLog sketches use 2^14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14

_PAIR = ("fdc_id", "nutrient_id")


def column_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and blank values in every column of the five raw tables."""
    inputs = Inputs(spark, data_dir)
    return union_tagged(
        {name: count_missing(inputs[name]) for name in RELEASE_TABLES}, "table_name"
    )


def _count_readings_per_pair(measurements: DataFrame, rows: int) -> DataFrame:
    """Count ``readings`` per food and nutrient; ``rows`` is an upper bound on the input row count.

    Most pairs are unique, so map-side aggregation would hold a whole file split in memory.
    """
    return count_by(repartition_by_keys(measurements, _PAIR, rows), _PAIR, "readings")


def release_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the referential integrity violations and duplicate keys that would distort curation.

    Measurements are scanned once and pre-aggregated by food and nutrient before any join or union.
    """
    inputs = Inputs(spark, data_dir)
    nutrients = inputs["nutrient"].select(col("id").alias("nutrient_id"), "name")
    readings = col("readings")
    row_count = sum(
        inputs[name].count() for name in ("food_nutrient", "branded_food", "food")
    )
    pair_counts = _count_readings_per_pair(inputs["food_nutrient"], row_count)
    products = inputs["branded_food"].select("fdc_id", lit(True).alias("listed"))
    branded_flag = col("data_type").eqNullSafe(BRANDED_TYPE).alias("branded")
    # A union followed by groupBy combines the three tables in one shuffle, with no sort.
    unioned = (
        pair_counts.join(broadcast_if_small(nutrients), "nutrient_id", "left")
        .unionByName(products, allowMissingColumns=True)
        .unionByName(
            inputs["food"].select("fdc_id", branded_flag), allowMissingColumns=True
        )
    )
    per_food = (
        repartition_by_keys(unioned, ["fdc_id"], row_count)
        .groupBy("fdc_id")
        .agg(
            F.sum(readings).alias("readings"),
            F.sum(when(isnull("name"), readings)).alias("unnamed"),
            count_if(readings > 1).alias("repeated"),
            F.max("listed").alias("listed"),
            F.max("branded").alias("branded"),
        )
    )
    has_product = isnotnull("listed")
    is_branded = col("branded")
    violation_counts = per_food.agg(
        count_if(has_product & is_branded.isNull()).alias("product_without_food"),
        count_if(has_product & ~is_branded).alias("product_of_other_type"),
        count_if(~has_product & is_branded).alias("food_without_product"),
        count_if(has_product & readings.isNull()).alias("product_without_measurement"),
        F.sum(when(~has_product & is_branded.isNull(), readings)).alias(
            "measurement_without_food"
        ),
        F.sum("unnamed").alias("measurement_without_nutrient"),
        F.sum("repeated").alias("repeated_pair"),
    )
    duplicate_names = count_by(nutrients, ["name"], "ids").agg(
        count_if(col("ids") > 1).alias("repeated_nutrient_name")
    )
    checks = (
        df.unpivot([], df.columns, "check_name", "offenders")
        for df in (violation_counts, duplicate_names)
    )
    return union_all(checks).fillna({"offenders": 0})


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that each curation step keeps and drops, all in one pass."""
    inputs = Inputs(spark, data_dir)
    measured = catalogue.measured_products(inputs, CATEGORY, *MODEL_DETAILS)
    enriched = catalogue.with_descriptions(measured, inputs["food"])
    products = catalogue.with_food_groups(enriched, inputs["category_map"])
    stages = {
        "products": lit(True),
        "with_calories": isnotnull("calories"),
        "with_group": catalogue.has_food_group(),
        "within_limits": first_limit_violation(LIMITS).isNull(),
        "complete": all_of(map(isnotnull, ("publication_date", *MODEL_DETAILS))),
    }
    rules = list(stages.values())
    counts = array(*(count_if(all_of(rules[: i + 1])) for i in range(len(rules))))
    remaining = col("left")
    stage_rows = [
        dict(
            stage_no=i + 1,
            stage=name,
            products=remaining[i],
            dropped=remaining[max(i - 1, 0)] - remaining[i],
        )
        for i, name in enumerate(stages)
    ]
    return explode_variants(products.agg(counts.alias("left")), [], stage_rows)


def rejected_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every product that curation drops, with the first rule that it violates."""
    inputs = Inputs(spark, data_dir)
    measured = catalogue.measured_products(inputs, CATEGORY)
    reason = (
        when(isnull("calories"), "no_calories")
        .when(~catalogue.has_food_group(), "no_group")
        .otherwise(first_limit_violation(LIMITS))
    )
    rejected = (
        catalogue.with_food_groups(measured, inputs["category_map"])
        .select("fdc_id", CATEGORY, reason.alias("reason"), *MEASURES)
        .filter(isnotnull("reason"))
    )
    return overwrite_table(
        rejected, resolve_output_dir(spark, output_dir), "rejected_products"
    )


def carbohydrate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the curated products whose carbohydrates were raised to match their sugars or fiber."""
    inputs = Inputs(spark, data_dir)
    measured = catalogue.measured_products(inputs, CATEGORY)
    reported = measured.withColumn("reported", coalesce("carbohydrates", lit(0.0)))
    raised_by = when(col("sugars") >= col("fiber"), "sugars").otherwise("fiber")
    return (
        catalogue.apply_product_rules(reported, inputs["category_map"])
        .withColumnRenamed("carbohydrates", "repaired")
        .filter(col("repaired") > col("reported"))
        .select(
            "fdc_id",
            "reported",
            "sugars",
            "fiber",
            "repaired",
            raised_by.alias("raised_by"),
        )
    )


def conflicting_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find food-nutrient pairs whose duplicate measurements conflict or are partly missing."""
    amount = finite_or_null(col("amount"))
    grouped = Inputs(spark, data_dir)["food_nutrient"].groupBy("fdc_id", "nutrient_id")
    is_partly_missing = (col("missing_readings") > 0) & isnotnull("lowest")
    return grouped.agg(
        count("*").alias("readings"),
        count_if(amount.isNull()).alias("missing_readings"),
        F.min(amount).alias("lowest"),
        F.max(amount).alias("highest"),
    ).filter((col("lowest") < col("highest")) | is_partly_missing)


def energy_unit_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether over-limit calories fit a product's nutrients better when read as kilojoules."""
    calories = col("calories")
    limit = LIMITS["calories"]
    converted = calories / KILOJOULES_PER_KILOCALORIE
    estimated = sum_columns(
        factor * coalesce(name, lit(0.0))
        for name, factor in KILOCALORIES_PER_GRAM.items()
    )
    is_closer_to_estimate = F.abs(converted - estimated) < F.abs(calories - estimated)
    return (
        catalogue.measured_products(Inputs(spark, data_dir))
        .filter(calories > limit)
        .select(
            "fdc_id",
            "calories",
            converted.alias("converted"),
            estimated.alias("estimated"),
            ((converted <= limit) & is_closer_to_estimate).alias("likely_kilojoules"),
        )
    )


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw categories not mapped to a food group, so the category map can be extended."""
    inputs = Inputs(spark, data_dir)
    categories = (
        inputs["branded_food"]
        .groupBy(CATEGORY)
        .agg(count("*").alias("products"), F.min("fdc_id").alias("first_fdc_id"))
    )
    return (
        catalogue.with_food_groups(categories, inputs["category_map"])
        .filter(~catalogue.has_food_group())
        .select(CATEGORY, GROUP, "products", "first_fdc_id")
    )


def _count_valid_readings(inputs: Inputs) -> DataFrame:
    """Count valid ``readings`` per product and nutrient, pre-aggregating to avoid join skew."""
    measurements = inputs["food_nutrient"]
    products = inputs["branded_food"].select("fdc_id", "brand_owner")
    row_count = measurements.count() + products.count()
    pair_counts = _count_readings_per_pair(
        measurements.filter(is_finite(col("amount"))), row_count
    )
    return repartition_by_keys(pair_counts, ["fdc_id"], row_count).join(
        repartition_by_keys(products, ["fdc_id"], row_count), "fdc_id"
    )


def nutrient_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that report each nutrient, to help select nutrients for analysis."""
    inputs = Inputs(spark, data_dir)
    nutrient_counts = (
        _count_valid_readings(inputs)
        .groupBy("nutrient_id")
        .agg(F.sum("readings").alias("readings"), count("*").alias("products"))
    )
    total_products = max(inputs["branded_food"].count(), 1)
    return (
        inputs["nutrient"]
        .select(col("id").alias("nutrient_id"), col("name").alias("nutrient_name"))
        .join(nutrient_counts, "nutrient_id", "left")
        .fillna({"readings": 0, "products": 0})
        .withColumn("share_percent", 100.0 * col("products") / total_products)
    )


def approx_nutrient_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products and brand owners per nutrient, using mergeable HLL sketches."""
    distinct_cols = {
        "products": col("fdc_id"),
        "brand_owners": nullif("brand_owner", lit("")),
    }
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS)).alias(name)
        for name, column in distinct_cols.items()
    ]
    pair_counts = _count_valid_readings(Inputs(spark, data_dir))
    return pair_counts.groupBy("nutrient_id").agg(
        F.sum("readings").alias("readings"), *estimates
    )
