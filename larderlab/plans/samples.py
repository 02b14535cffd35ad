"""Jobs that build reproducible samples and cross-validation folds from the curated catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from larderlab.nutrition import DEFAULT_SEED, FOLDS, MEASURES, NUTRIENTS
from larderlab.operators.cleaning import filter_nonzero
from larderlab.operators.ranking import encode_labels
from larderlab.operators.sampling import (
    replicate_per_fold,
    sample_exact,
    sample_top_rows,
    with_folds,
)
from larderlab.plans.catalogue import CATEGORY, classified_measures
from larderlab.sources.inputs import Inputs


def sample_one_percent(curated_df: DataFrame, seed: int) -> DataFrame:
    """Sample exactly 1% of the curated products, rounding the row count down."""
    return sample_exact(curated_df, 0.01, "fdc_id", seed)


def assign_calorie_folds(curated_df: DataFrame, seed: int) -> DataFrame:
    """Assign folds to the calorie models' dataset: products whose nutrients are all nonzero."""
    folds_df = with_folds(filter_nonzero(curated_df, NUTRIENTS), FOLDS, "fdc_id", seed)
    return folds_df.select("fdc_id", "fold", "calories_category", *NUTRIENTS)


def sample_products(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return an exact-size 1% sample that is deterministic for a given seed."""
    sample_df = sample_one_percent(classified_measures(Inputs(spark, data_dir)), seed)
    return sample_df.select("fdc_id", "category_groups", "calories_category", *MEASURES)


def sample_first_half(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sort the products with no zero nutrient by category and sample 2% of the first half.

    Later categories are excluded, so the sample is not representative of the catalogue.
    """
    products_df = filter_nonzero(
        classified_measures(Inputs(spark, data_dir)), NUTRIENTS
    )
    projected_df = products_df.select(
        "fdc_id", CATEGORY, "calories_category", *NUTRIENTS
    )
    sample_df = sample_top_rows(
        projected_df, 0.5, 0.02, [CATEGORY, "fdc_id"], "fdc_id", seed
    )
    return sample_df.select(
        "fdc_id", "row_no", CATEGORY, "calories_category", *NUTRIENTS
    )


def assign_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the calorie models' dataset into five reproducible, exact-size folds."""
    return assign_calorie_folds(classified_measures(Inputs(spark, data_dir)), seed)


def train_test_sets(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build the five train/test splits for the calorie models, with an encoded label."""
    labelled_df = encode_labels(
        assign_folds(spark, data_dir, seed), "calories_category", "label"
    )
    set_name = when(col("fold") == col("round_no"), "test").otherwise("train")
    return replicate_per_fold(labelled_df, range(1, FOLDS + 1), "round_no").select(
        "round_no", "fdc_id", set_name.alias("set_name"), "calories_category", "label"
    )
