"""Jobs that find the products with the most similar nutrients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from larderlab.nutrition import NUTRIENTS
from larderlab.operators.neighbours import nearest_neighbours, nearest_unlike_neighbours
from larderlab.operators.statistics import count_by
from larderlab.plans.catalogue import CATEGORY, GROUP, curated_measures
from larderlab.runtime import materialize
from larderlab.sources.inputs import Inputs


def _load_nutrient_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        curated_measures(Inputs(spark, data_dir)).select("fdc_id", *NUTRIENTS)
    )


def nearest_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each product's exact ``k`` nearest neighbours by nutrient values."""
    return nearest_neighbours(
        _load_nutrient_points(spark, data_dir), "fdc_id", NUTRIENTS, k
    )


def approx_nearest_products(
    spark: SparkSession, data_dir: str, k: int = 25, effort: float = 0.5
) -> DataFrame:
    """Find each product's approximate ``k`` nearest neighbours, trading recall for speed.

    By default, cells reached only by the outer half of the search radius are pruned, as they
    contain few true neighbours. Expected recall is at least 90%.
    """
    return nearest_neighbours(
        _load_nutrient_points(spark, data_dir), "fdc_id", NUTRIENTS, k, effort
    )


def audit_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag categories whose products mostly resemble those of another food group.

    Each product votes for the group of its nearest neighbour in another category. A category's
    mapping is ``suspect`` if more than half of its products vote for the same competing group.
    """
    curated_df = curated_measures(Inputs(spark, data_dir))
    products_df = materialize(curated_df.select("fdc_id", CATEGORY, GROUP, *NUTRIENTS))
    neighbours_df = nearest_unlike_neighbours(
        products_df, "fdc_id", NUTRIENTS, CATEGORY
    )
    groups_df = products_df.select(
        col("fdc_id").alias("neighbour_id"), col(GROUP).alias("code")
    )
    votes = col("votes")
    is_other_group = col("code") != col(GROUP)
    rank_key = when(is_other_group, struct(votes, -col("code")))
    vote_counts_df = (
        count_by(neighbours_df, [CATEGORY, GROUP, "neighbour_id"], "votes")
        .join(groups_df, "neighbour_id")
        .groupBy(CATEGORY, GROUP, "code")
        .agg(F.sum(votes).alias("votes"))
        .groupBy(CATEGORY)
        .agg(
            F.sum(when(~is_other_group, votes)).alias("own_votes"),
            max_by("code", rank_key).alias("rival_code"),
            F.max(when(is_other_group, votes)).alias("rival_votes"),
        )
    )
    return (
        count_by(products_df, [CATEGORY, GROUP], "products")
        .join(vote_counts_df, CATEGORY, "left")
        .fillna(0, ["own_votes", "rival_votes"])
        .withColumn("suspect", 2 * col("rival_votes") > col("products"))
    )
