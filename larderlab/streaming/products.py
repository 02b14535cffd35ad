"""Streaming jobs for newly listed products.

Measurements are pre-aggregated into a stored table with one row per food, which is rebuilt only
when the source files change. Each micro-batch reads only the shards that contain its products.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from larderlab.nutrition import MACROS, MEASURES
from larderlab.operators.bayes import predict_naive_bayes
from larderlab.operators.statistics import with_shares
from larderlab.plans import catalogue
from larderlab.plans.catalogue import GROUP
from larderlab.plans.group_models import fit_group_bayes, has_non_negative_macros
from larderlab.runtime import resolve_output_dir
from larderlab.sources.inputs import Inputs
from larderlab.sources.shards import ShardedTable
from larderlab.sources.store import StoredTable
from larderlab.streaming.sinks import write_batches


def _refresh_plausible_foods(
    inputs: Inputs, base_dir: str, described: bool = False
) -> ShardedTable:
    """Return the stored means of foods with calories and no impossible values, rebuilt if stale."""
    measurements = inputs["food_nutrient"]
    sources = ["food_nutrient", "nutrient"]
    foods = catalogue.filter_plausible(
        catalogue.food_means(measurements, inputs["nutrient"])
    )
    if described:
        foods = catalogue.with_descriptions(foods, inputs["food"])
        sources = [*sources, "food"]
    table_name = "described_foods" if described else "plausible_foods"
    table = ShardedTable(
        f"{base_dir}/{table_name}", foods.schema, "fdc_id", like=measurements
    )
    if not table.has_tag(fingerprint := inputs.fingerprint(sources)):
        table.replace(foods, fingerprint)
    return table


def _enrich_products(
    products: DataFrame, foods: ShardedTable, inputs: Inputs
) -> DataFrame:
    """Inner join products to ``foods`` and add their mapped food group."""
    joined = products.join(foods.around(products), "fdc_id")
    return catalogue.with_food_groups(joined, inputs["category_map"])


def stream_curate_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Curate incoming products, omitting only the calorie class, which needs the full dataset."""
    inputs = Inputs(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    product_stream = inputs.stream("branded_food", base_dir, files_per_batch)
    foods = _refresh_plausible_foods(inputs, base_dir, described=True)

    def curate_batch(products: DataFrame) -> DataFrame:
        return (
            catalogue.clean_labels(_enrich_products(products, foods, inputs))
            .filter(catalogue.has_food_group())
            .select(
                "fdc_id",
                "description",
                "ingredients",
                GROUP,
                "category_groups",
                *MEASURES,
            )
        )

    return write_batches(product_stream, base_dir, "curated_products", curate_batch)


def stream_group_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each food group's product count, share and mean calories."""
    inputs = Inputs(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    product_stream = inputs.stream("branded_food", base_dir, files_per_batch)
    foods = _refresh_plausible_foods(inputs, base_dir)

    def sum_by_group(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("products", "calories"))
        return df.groupBy("category_groups").agg(*sums)

    def aggregate_batch(products: DataFrame) -> DataFrame:
        enriched = _enrich_products(products, foods, inputs).filter(
            catalogue.has_food_group()
        )
        return sum_by_group(enriched.withColumn("products", lit(1)))

    totals = write_batches(
        product_stream, base_dir, "group_totals", aggregate_batch, merge=sum_by_group
    )
    mean_calories = (col("calories") / col("products")).alias("mean_calories")
    shares = with_shares(totals, "category_groups", "products")
    return shares.select("category_groups", "products", "share_percent", mean_calories)


def stream_score_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Predict each incoming product's food group and return it alongside the mapped group.

    The first run fits and saves a naive Bayes model, and every run scores with the saved model.
    """
    inputs = Inputs(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    product_stream = inputs.stream("branded_food", base_dir, files_per_batch)
    foods = _refresh_plausible_foods(inputs, base_dir)
    model_table = StoredTable(spark, f"{base_dir}/models/streaming_bayes")
    if not model_table.exists():
        enriched = _enrich_products(inputs["branded_food"], foods, inputs)
        model_table.replace(
            fit_group_bayes(catalogue.filter_model_rows(enriched, inputs["food"]))
        )
    parameters = model_table.read().collect()

    def score_batch(products: DataFrame) -> DataFrame:
        scored = predict_naive_bayes(
            _enrich_products(products, foods, inputs), parameters, MACROS, GROUP
        )
        predicted = when(has_non_negative_macros(), col("predicted")).alias("predicted")
        return scored.select("fdc_id", col(GROUP).alias("mapped"), predicted)

    return write_batches(product_stream, base_dir, "group_predictions", score_batch)
