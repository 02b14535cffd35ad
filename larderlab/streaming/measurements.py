"""Streaming jobs for nutrient measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from larderlab.operators.cleaning import fill_missing
from larderlab.plans.catalogue import food_means
from larderlab.runtime import resolve_output_dir
from larderlab.sources import release
from larderlab.sources.inputs import Inputs
from larderlab.sources.store import StoredTable
from larderlab.streaming.sinks import append_stream, apply_batches

_LOADED_COLUMNS = ("file_id", "id", "fdc_id", "nutrient_id", "amount", "derivation_id")


def stream_csv_measurements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load measurement CSV files into a typed table as they arrive.

    Invalid files and rejected records go to the table's ``outcome=quarantined`` partition, so a
    single parse and commit cover both loaded and quarantined records.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    files = Inputs(spark, data_dir).stream("release_files", base_dir, files_per_batch)
    typed = release.parse_table(files, "food_nutrient").select("*", "food_nutrient.*")
    parsed = fill_missing(typed, numbers=["derivation_id"])
    outcome = (
        when(isnull("problem"), "loaded").otherwise("quarantined").alias("outcome")
    )
    records = parsed.select(*_LOADED_COLUMNS, "record_no", "problem", "record", outcome)
    table = append_stream(records, base_dir, "csv_measurements", ["outcome"])
    return table.filter(col("outcome") == "loaded").select(*_LOADED_COLUMNS)


def stream_product_nutrients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each food's six nutrient means as measurements arrive.

    The state is a sum and a count per food and measure. There is no watermark because late data
    must always be included. Each micro-batch upserts only the foods it changed.
    """
    inputs = Inputs(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    measurement_stream = inputs.stream("food_nutrient", base_dir, files_per_batch)
    means = food_means(
        measurement_stream, inputs["nutrient"], count("*").alias("readings")
    )
    table = StoredTable(spark, f"{base_dir}/food_nutrients", key="fdc_id")
    apply_batches(means, base_dir, "food_nutrients", "update", table.upsert)
    return table.read_or_empty(means.schema)
