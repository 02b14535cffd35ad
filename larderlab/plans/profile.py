"""Jobs that compute the data for the catalogue's descriptive charts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from larderlab.functions.numbers import floor_to_multiple
from larderlab.nutrition import DEFAULT_SEED, GRAM_MEASURES, MEASURES
from larderlab.operators import statistics
from larderlab.operators.histograms import histograms, nice_breaks
from larderlab.operators.joins import union_all
from larderlab.operators.reshape import explode_variants
from larderlab.operators.statistics import count_by
from larderlab.plans.catalogue import classified_measures, curated_measures
from larderlab.plans.samples import sample_one_percent
from larderlab.runtime import materialize, resolve_output_dir, run_concurrently
from larderlab.sources.inputs import Inputs
from larderlab.sources.store import overwrite_table

# The (y-axis, colour) columns of each scatter plot. The x-axis is always carbohydrates.
SCATTER_VIEWS = {
    "fats_by_class": ("fats", "calories_category"),
    "protein_by_class": ("protein", "calories_category"),
    "fats_by_group": ("fats", "category_groups"),
    "protein_by_group": ("protein", "category_groups"),
    "sugars_by_group": ("sugars", "category_groups"),
    "fiber_by_group": ("fiber", "category_groups"),
}
DENSITY_CELL_GRAMS = 5

# Maximum rank error of an approximate quartile, as a fraction of the group size.
QUARTILE_RANK_ERROR = 0.001

BOX_PARTS = (
    "lower_whisker",
    "lower_hinge",
    "median",
    "upper_hinge",
    "upper_whisker",
    "outliers",
)


def _class_counts(curated: DataFrame) -> DataFrame:
    return count_by(curated, ["calories_category"], "products")


def _group_shares(curated: DataFrame) -> DataFrame:
    counts = count_by(curated, ["category_groups"], "products")
    return statistics.with_shares(counts, "category_groups", "products")


def _calorie_box(curated: DataFrame) -> DataFrame:
    box_stats = statistics.box_stats(curated, [], ["calories"])
    return box_stats.select(col("rows").alias("products"), *BOX_PARTS)


def _histograms(curated: DataFrame) -> DataFrame:
    edges = sorted(row.edge for row in nice_breaks(curated, ["protein"]).collect())
    return histograms(curated, GRAM_MEASURES, edges).withColumnRenamed(
        "rows", "products"
    )


def _scatter_points(curated: DataFrame) -> DataFrame:
    views = [
        dict(view_name=name, x=col("carbohydrates"), y=col(y), colour=col(colour))
        for name, (y, colour) in SCATTER_VIEWS.items()
    ]
    return explode_variants(curated, ["fdc_id"], views).select(
        "view_name", "fdc_id", "x", "y", "colour"
    )


def _chart_item(chart: str | Column, item: str | Column, value_col: str) -> dict:
    return dict(chart=chart, item=item, chart_value=col(value_col).cast("double"))


def write_profile(curated: DataFrame, folder: str, seed: int) -> DataFrame:
    """Write one table per chart from a stored or checkpointed catalogue; return chart values."""
    chart_builders = {
        "class_counts": _class_counts,
        "group_shares": _group_shares,
        "calorie_box": _calorie_box,
        "histograms": _histograms,
        "scatter_points": lambda products: _scatter_points(
            sample_one_percent(products, seed)
        ),
    }
    class_counts, group_shares, box_stats, bins, points = run_concurrently(
        curated.sparkSession,
        lambda name: overwrite_table(chart_builders[name](curated), folder, name),
        chart_builders,
    )
    point_counts = count_by(points, ["view_name"], "points")
    chart_specs = [
        (class_counts, [_chart_item("classes", col("calories_category"), "products")]),
        (
            group_shares,
            [_chart_item("groups", col("category_groups"), "share_percent")],
        ),
        (box_stats, [_chart_item("calories", stat, stat) for stat in BOX_PARTS]),
        (bins, [_chart_item(col("measure"), col("bin").cast("string"), "products")]),
        (point_counts, [_chart_item("scatter", col("view_name"), "points")]),
    ]
    return union_all(explode_variants(df, [], items) for df, items in chart_specs)


def profile_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the data for every descriptive chart, and return one row per chart value."""
    curated = classified_measures(Inputs(spark, data_dir))
    projected = curated.select(
        "fdc_id", "category_groups", "calories_category", *MEASURES
    )
    return write_profile(
        materialize(projected), resolve_output_dir(spark, output_dir), seed
    )


def calorie_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the high-calorie and the low-calorie products."""
    return _class_counts(classified_measures(Inputs(spark, data_dir)))


def food_group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each food group's count, percentage and chart caption."""
    return _group_shares(curated_measures(Inputs(spark, data_dir)))


def serving_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the curated products by their raw serving size unit."""
    curated = curated_measures(Inputs(spark, data_dir), "serving_size_unit")
    return count_by(curated, ["serving_size_unit"], "products")


def calorie_box_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return exact box plot statistics for calories, and write the outliers to a table."""
    calories = materialize(
        curated_measures(Inputs(spark, data_dir)).select("fdc_id", "calories")
    )
    box_stats = materialize(_calorie_box(calories))
    hinges = (
        box_stats.select(name).scalar() for name in ("lower_hinge", "upper_hinge")
    )
    outliers = calories.filter(statistics.is_outlier(col("calories"), *hinges))
    overwrite_table(outliers, resolve_output_dir(spark, output_dir), "calorie_outliers")
    return box_stats


def group_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact box plot statistics and means of all six measures per food group."""
    curated = curated_measures(Inputs(spark, data_dir))
    box_stats = statistics.box_stats(curated, ["category_groups"], MEASURES)
    return box_stats.withColumnRenamed("rows", "products")


def approx_nutrient_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every measure, per food group and overall, in one pass."""
    wide_df = statistics.aggregate_with_overall(
        curated_measures(Inputs(spark, data_dir)),
        "category_groups",
        count("*").alias("products"),
        *(
            statistics.approx_quantiles(
                name, [0.25, 0.5, 0.75], QUARTILE_RANK_ERROR
            ).alias(name)
            for name in MEASURES
        ),
    )
    long_df = wide_df.unpivot(
        ["category_groups", "products"], list(MEASURES), "measure", "found"
    )
    quartiles = (col("found")[i].alias(f"q{i + 1}") for i in range(3))
    return long_df.select("category_groups", "measure", "products", *quartiles)


def nutrient_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute round-number edges that split each measure into about ten equal-width bins."""
    return nice_breaks(curated_measures(Inputs(spark, data_dir)), MEASURES)


def nutrient_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the five gram measures' positive values, using protein's bin edges."""
    curated = curated_measures(Inputs(spark, data_dir))
    return _histograms(materialize(curated.select(*GRAM_MEASURES)))


def scatter_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return points for six plots of carbohydrates against other nutrients, from one 1% sample."""
    return _scatter_points(
        sample_one_percent(classified_measures(Inputs(spark, data_dir)), seed)
    )


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all catalogue products per 5 g grid cell for each of the six scatter plots."""
    points = _scatter_points(classified_measures(Inputs(spark, data_dir)))
    lower_edges = [
        floor_to_multiple(col(axis), DENSITY_CELL_GRAMS).alias(f"{axis}_from")
        for axis in "xy"
    ]
    return count_by(points, ["view_name", "colour", *lower_edges], "products")


def nutrient_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the six measures, per food group and overall."""
    curated = curated_measures(Inputs(spark, data_dir))
    correlations = statistics.correlations(curated, "category_groups", MEASURES)
    return correlations.withColumnRenamed("rows", "products")
