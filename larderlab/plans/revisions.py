"""Jobs that incrementally update stored tables with corrected measurements.

Each measurement records the timestamp and id of its latest revision, and withdrawn measurements
are kept as tombstones. Only newer revisions are applied, so late, out-of-order and duplicate
revisions are safe. Every step is idempotent and can be retried after a failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from larderlab.nutrition import MEASURES
from larderlab.operators.joins import KeySet, broadcast_if_small, join_skewed
from larderlab.plans import catalogue
from larderlab.runtime import (
    materialize,
    materialize_with_count,
    resolve_output_dir,
    run_concurrently,
)
from larderlab.sources.inputs import Inputs
from larderlab.sources.shards import ShardedTable
from larderlab.sources.store import Key, StoredTable

_READING = ("id", "fdc_id", "nutrient_id", "amount")
_VERSION = ("revised_at", "revision_id")
_STORED = (*_READING, "withdrawn", *_VERSION)

# Composite key for readings sharded by food. It changes when a reading moves to another food.
_ENTRY = ["fdc_id", "id"]


def _as_initial_versions(measurements: DataFrame) -> DataFrame:
    return measurements.select(
        *_READING,
        lit(False).alias("withdrawn"),
        lit(None).cast("timestamp").alias("revised_at"),
        lit(None).cast("long").alias("revision_id"),
    )


def _get_newer_revisions(
    stored: DataFrame, revisions: DataFrame
) -> tuple[DataFrame, int]:
    """Return each id's latest revision if newer than the stored row, adding ``previous_food``.

    Also returns the row count. Most stored rows with no revision are filtered out before shuffling.
    """
    version = struct(*_VERSION)
    latest, latest_count = materialize_with_count(
        revisions.groupBy("id")
        .agg(max_by(struct(*_STORED), version).alias("r"))
        .select("r.*")
    )
    stored_versions = stored.select(
        "id", col("fdc_id").alias("previous_food"), version.alias("previous")
    )
    matched = KeySet(latest.select("id"), latest_count).only(stored_versions)
    is_newer = isnull("previous.revision_id") | (version > col("previous"))
    return materialize_with_count(
        latest.join(matched, "id", "left").filter(is_newer).drop("previous")
    )


def _filter_active(df: DataFrame) -> DataFrame:
    return df.filter(~col("withdrawn"))


class IncrementalNutrientMeans:
    """Incrementally maintains each product's six nutrient ``means`` as revisions arrive.

    The backing tables hold measurement versions, sharded by id, and measurement amounts and
    product ids, both sharded by food. A batch of revisions reads only the affected shards.
    """

    def __init__(self, inputs: Inputs, folder: str):
        """Open the tables under ``folder``, initializing any missing ones from ``inputs``."""
        self._nutrient = inputs["nutrient"]
        measurements = inputs["food_nutrient"]
        self.means = StoredTable(
            inputs.spark, f"{folder}/product_nutrients", key="fdc_id"
        )
        initial_data = {self.means: catalogue.measured_products(inputs)}

        def register_sharded_table(
            name: str, df: DataFrame, shard_col: str, key: Key
        ) -> ShardedTable:
            table = ShardedTable(
                f"{folder}/{name}", df.schema, shard_col, measurements, key
            )
            initial_data[table] = df
            return table

        tagged = _as_initial_versions(
            catalogue.tag_measures(measurements, self._nutrient)
        )
        versions = tagged.select("id", "fdc_id", *_VERSION)
        readings = tagged.select(*_READING)
        self._versions = register_sharded_table(
            "measurement_versions", versions, "id", key="id"
        )
        self._readings = register_sharded_table(
            "analysed_measurements", readings, "fdc_id", key=_ENTRY
        )
        product_ids = inputs["branded_food"].select("fdc_id")
        self._products = register_sharded_table(
            "products", product_ids, "fdc_id", key=None
        )
        missing_tables = [table for table in initial_data if not table.exists()]
        run_concurrently(
            inputs.spark,
            lambda table: table.replace(initial_data[table]),
            missing_tables,
        )

    def revised(self) -> bool:
        """Return whether any revision has been applied to the means."""
        return self.means.version() > 1

    def apply(self, revisions: DataFrame) -> None:
        """Merge revisions, and recompute means only for each measurement's old and new food.

        Versions are written last. If the job fails before that, the revisions are still treated
        as new, and a retry writes the same amounts and means.
        """
        updates, count = _get_newer_revisions(
            self._versions.around(revisions), revisions
        )
        if not count:
            return
        active_readings = _filter_active(updates).select(*_READING)
        # An interrupted run may have written a measurement under any food its revisions reference.
        related_revisions = revisions.join(
            broadcast_if_small(updates.select("id"), count), "id", "left_semi"
        )
        previous_keys = updates.select(
            "id", col("previous_food").alias("fdc_id")
        ).dropna()
        affected_keys = materialize(
            related_revisions.select("id", "fdc_id").union(previous_keys).distinct()
        )
        self._readings.upsert(
            active_readings, affected_keys.join(active_readings, _ENTRY, "left_anti")
        )

        affected_foods = affected_keys.select("fdc_id")
        affected_products = self._products.around(affected_foods).join(
            affected_foods, "fdc_id", "left_semi"
        )
        products, count = materialize_with_count(affected_products)
        candidate_readings = KeySet(products, count).likely(
            self._readings.around(products)
        )
        readings = join_skewed(candidate_readings, products, ["fdc_id"], ["id"])
        means = catalogue.food_means(readings, self._nutrient)
        self.means.upsert(products.join(means, "fdc_id", "left"))
        self._versions.upsert(updates.select("id", "fdc_id", *_VERSION))


def upsert_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge updates, inserts and soft deletes into the stored measurements.

    The first run does a full load; later runs write only the changed rows.
    """
    inputs = Inputs(spark, data_dir)
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/measurements", key="id"
    )
    if not table.exists():
        table.replace(_as_initial_versions(inputs["food_nutrient"]))
    updates, count = _get_newer_revisions(table.read(), inputs["nutrient_revisions"])
    if count:
        table.upsert(updates.select(*_STORED))
    return _filter_active(table.read()).select(*_READING, "revision_id")


def refresh_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply revisions to the stored catalogue, and report each product as added, removed or kept.

    The median is recomputed, so products without a revision can change class. Only rows whose
    class or measures changed are written. The report compares against a stored baseline of the
    classes before any revision, so a rerun returns the same report.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    nutrients = IncrementalNutrientMeans(inputs, folder)
    table = StoredTable(spark, f"{folder}/catalogue", key="fdc_id")
    baseline = StoredTable(spark, f"{folder}/unrevised_classes")
    if not table.exists():
        table.replace(catalogue.curate(inputs, nutrients.means.read()))
    if not baseline.exists():
        classes = (
            catalogue.classified_measures(inputs)
            if nutrients.revised()
            else table.read()
        )
        baseline.replace(
            classes.selectExpr("fdc_id", "calories_category AS old_category")
        )
    nutrients.apply(inputs["nutrient_revisions"])
    means = nutrients.means.read()
    threshold = catalogue.median_calories(inputs, means)
    refreshed = catalogue.curate_with_threshold(inputs, means, threshold)

    tracked_values = struct("calories_category", *MEASURES)
    before = table.read().select("fdc_id", tracked_values.alias("stored"))
    after = refreshed.select("fdc_id", tracked_values.alias("new"))
    comparison = materialize(before.join(after, "fdc_id", "full"))
    old_category = col("old_category")
    new_values = col("new")
    changed_ids = comparison.filter(~new_values.eqNullSafe(col("stored"))).select(
        "fdc_id"
    )
    if count := changed_ids.count():
        # Filter out unchanged products before the joins to avoid shuffling their label text.
        keys = KeySet(changed_ids, count)
        products = keys.only(inputs["branded_food"])
        foods = keys.likely(inputs["food"])
        affected_inputs = Inputs(spark, data_dir, branded_food=products, food=foods)
        updates = catalogue.curate_with_threshold(
            affected_inputs, keys.likely(means), threshold
        )
        table.upsert(updates, deleted_keys=comparison.filter(new_values.isNull()))

    status = (
        when(old_category.isNull(), "added")
        .when(new_values.isNull(), "removed")
        .otherwise("kept")
    )
    report = baseline.read().join(
        comparison.filter(new_values.isNotNull()), "fdc_id", "full"
    )
    return report.select("fdc_id", status.alias("status"), old_category, "new.*")
