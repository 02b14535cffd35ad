"""Streaming jobs for measurement revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    unix_micros,
    unix_seconds,
)

from larderlab.functions.labels import recode
from larderlab.functions.numbers import finite_or_null
from larderlab.nutrition import LIMITS
from larderlab.plans.catalogue import tag_measures
from larderlab.plans.revisions import IncrementalNutrientMeans
from larderlab.runtime import materialize, resolve_output_dir
from larderlab.sources.folders import Folder
from larderlab.sources.inputs import Inputs
from larderlab.sources.store import StoredTable
from larderlab.streaming.sinks import apply_batches

SECONDS_PER_DAY = 86_400

# A revision is late if it is received more than this long after its event time.
LATE_AFTER_MICROS = SECONDS_PER_DAY * 1_000_000


def _flag_revisions(revisions: DataFrame, nutrient: DataFrame) -> DataFrame:
    """Return each revision's UTC date (regardless of session time zone) and the flags to count."""
    epoch_day = floor(unix_seconds("revised_at") / SECONDS_PER_DAY).cast("int")
    delay_micros = unix_micros("received_at") - unix_micros("revised_at")
    exceeds_limit = finite_or_null(col("amount")) > recode(col("measure"), LIMITS)
    return tag_measures(revisions, nutrient, keep_others=True).select(
        "revision_id",
        date_from_unix_date(epoch_day).alias("revised_day"),
        col("withdrawn").alias("withdrawals"),
        (delay_micros > LATE_AFTER_MICROS).alias("late"),
        (exceeds_limit & ~col("withdrawn")).alias("impossible"),
    )


def _daily_counts(flagged: DataFrame) -> DataFrame:
    flag_counts = (
        count_if(name).alias(name) for name in ("withdrawals", "late", "impossible")
    )
    return flagged.groupBy("revised_day").agg(
        count("*").alias("revisions"), *flag_counts
    )


def stream_daily_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily counts of revisions, withdrawals, late arrivals and impossible amounts.

    A revision can be redelivered at any time, so a watermark could never safely evict its ID. IDs
    are therefore stored in a table partitioned by day instead of in executor state. Each batch
    reads and recounts only the affected partitions and appends only new IDs, so it is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    seen_path = f"{base_dir}/seen_revisions"
    daily_table = StoredTable(spark, f"{base_dir}/daily_revisions", key="revised_day")

    def update_daily_counts(batch_df: DataFrame) -> None:
        deduplicated = materialize(batch_df.distinct())
        dates = (
            deduplicated.select(col("revised_day").cast("string")).distinct().collect()
        )
        partitions = [f"revised_day={date}" for (date,) in dates]

        def read_seen() -> DataFrame:
            paths = [
                f"{seen_path}/{name}"
                for name in filter(Folder(spark, seen_path).has, partitions)
            ]
            reader = spark.read.schema(deduplicated.schema).option(
                "basePath", seen_path
            )
            return reader.parquet(*paths) if paths else deduplicated.limit(0)

        unseen = deduplicated.join(read_seen(), "revision_id", "left_anti").hint(
            "rebalance", "revised_day"
        )
        unseen.write.partitionBy("revised_day").parquet(seen_path, mode="append")
        daily_table.upsert(_daily_counts(read_seen()))

    revision_stream = inputs.stream("nutrient_revisions", base_dir, files_per_batch)
    flagged = _flag_revisions(revision_stream, inputs["nutrient"])
    apply_batches(flagged, base_dir, "daily_revisions", "append", update_daily_counts)
    return daily_table.read_or_empty(_daily_counts(flagged).schema)


def stream_revised_nutrients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update product nutrient means as revisions replace or withdraw measurements."""
    inputs = Inputs(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    nutrients = IncrementalNutrientMeans(inputs, base_dir)
    revision_stream = inputs.stream("nutrient_revisions", base_dir, files_per_batch)
    apply_batches(
        revision_stream, base_dir, "product_nutrients", "append", nutrients.apply
    )
    return nutrients.means.read()
