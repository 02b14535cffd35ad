"""Jobs that cluster products by nutrient content and evaluate the clusters by silhouette score."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
)

from larderlab.functions.labels import recode
from larderlab.functions.numbers import nested_literal, squared_distance
from larderlab.nutrition import (
    DEFAULT_SEED,
    FOOD_GROUPS,
    HIGH,
    MACROS,
    NUTRIENTS,
    SUGARS_AND_FIBER,
)
from larderlab.operators import kmeans
from larderlab.operators.evaluation import is_best
from larderlab.operators.joins import union_all
from larderlab.operators.reshape import explode_variants
from larderlab.operators.silhouette import (
    MANHATTAN,
    SQUARED,
    cluster_summaries,
    mean_silhouette,
    with_silhouettes,
)
from larderlab.operators.statistics import aggregate_with_overall
from larderlab.plans.catalogue import GROUP, model_products
from larderlab.runtime import materialize, run_concurrently
from larderlab.sources.inputs import Inputs

CENTRE = tuple(f"centre_{name}" for name in MACROS)


def kmeans_sweep(
    products: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    silhouette_metrics: Mapping[str, str],
    seed: int,
) -> DataFrame:
    """Return one row per ``k`` and cluster, with its centre, size and that k's mean silhouettes."""
    points = kmeans.distinct_points(products, features, len(k_values))
    runs = kmeans.fit_kmeans(
        points, features, kmeans.init_centres(points, features, k_values, seed)
    )
    assignments = points.withColumn("clusters", kmeans.nearest_clusters(features, runs))
    summaries = cluster_summaries(assignments, features)
    mean_exprs = [
        array(*(mean_silhouette(name, run) for run in range(len(k_values)))).alias(name)
        for name in silhouette_metrics
    ]
    scores = with_silhouettes(assignments, features, summaries, silhouette_metrics).agg(
        *mean_exprs
    )
    run_variants = [
        dict(run=run, k=k, **{name: col(name)[run] for name in silhouette_metrics})
        for run, k in enumerate(k_values)
    ]
    sizes = nested_literal(
        [run[:, 0].astype(int).tolist() for run in summaries], "array<array<long>>"
    )
    return (
        kmeans.centre_table(products.sparkSession, features, runs)
        .join(explode_variants(scores, [], run_variants), "run")
        .select(
            "k",
            col("cluster").alias("cluster_id"),
            *(f"centre_{name}" for name in features),
            coalesce(get(sizes[col("run")], "cluster"), lit(0)).alias("products"),
            *silhouette_metrics,
        )
    )


def sugar_fiber_sweep(products: DataFrame, seed: int) -> DataFrame:
    """Run the k-means sweep on a model table's sugars and fiber."""
    return kmeans_sweep(
        products, SUGARS_AND_FIBER, range(2, 6), {"silhouette": SQUARED}, seed
    )


def macro_sweep(products: DataFrame, seed: int) -> DataFrame:
    """Run the k-means sweep on a model table's protein, fats and carbohydrates."""
    silhouette_metrics = {"silhouette": SQUARED, "manhattan_silhouette": MANHATTAN}
    return kmeans_sweep(products, MACROS, range(2, 12), silhouette_metrics, seed)


def sweep_sugar_fiber_clusters(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster products by sugars and fiber for k from 2 to 5, with sizes and silhouette scores."""
    return sugar_fiber_sweep(model_products(Inputs(spark, data_dir)), seed)


def sweep_macro_clusters(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster products by macronutrients for k from 2 to 11, with both silhouette metrics."""
    return macro_sweep(model_products(Inputs(spark, data_dir)), seed)


def silhouette_curves(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return silhouette scores by k for both sweeps, flagging the best k on each curve."""
    products = materialize(model_products(Inputs(spark, data_dir)).select(*NUTRIENTS))
    sweeps = run_concurrently(
        spark, lambda fn: fn(products, seed), [sugar_fiber_sweep, macro_sweep]
    )

    def build_curve(name: str, metric: str, score_col: str) -> dict:
        return dict(curve=f"{name}_{metric}", k=col("k"), silhouette=col(score_col))

    curves = [
        [build_curve("sugar_fiber", SQUARED, "silhouette")],
        [
            build_curve("macro", SQUARED, "silhouette"),
            build_curve("macro", MANHATTAN, "manhattan_silhouette"),
        ],
    ]
    points = union_all(
        explode_variants(sweep.filter(col("cluster_id") == 0), [], variants)
        for sweep, variants in zip(sweeps, curves, strict=True)
    ).dropna()
    return points.withColumn(
        "is_best", is_best("silhouette", among="curve", tie_break="k")
    )


def _with_nearest_centre(rows: DataFrame, runs: kmeans.Runs) -> DataFrame:
    """Add the nearest ``cluster`` and its centre, for a single run of at most seven clusters."""
    centres = kmeans.centre_table(rows.sparkSession, MACROS, runs).drop("run")
    assignments = rows.withColumn("cluster", kmeans.nearest_clusters(MACROS, runs)[0])
    return assignments.join(broadcast(centres), "cluster", "left")


def _assign_clusters(products: DataFrame, seed: int) -> DataFrame:
    """Assign each product a ``cluster_id``, with k equal to the number of food groups."""
    products = materialize(products)
    points = kmeans.distinct_points(products, MACROS)
    initial_centres = kmeans.init_centres(points, MACROS, [len(FOOD_GROUPS)], seed)
    runs = kmeans.fit_kmeans(points, MACROS, initial_centres)
    return _with_nearest_centre(products, runs).withColumnRenamed(
        "cluster", "cluster_id"
    )


def cluster_products(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign every product to one of seven clusters based on protein, fats and carbohydrates."""
    products = model_products(Inputs(spark, data_dir)).select("fdc_id", *MACROS)
    distance = squared_distance(MACROS, CENTRE).alias("squared_distance")
    return _assign_clusters(products, seed).select(
        "fdc_id", "cluster_id", *CENTRE, distance
    )


def cluster_profiles(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Profile each of the seven clusters by centre, size, calories and most frequent food group."""
    products = model_products(Inputs(spark, data_dir), classified=True)
    projected = products.select(GROUP, "calories", "calories_category", *MACROS)
    assignments = _assign_clusters(projected, seed)
    group_counts = array(*(count_if(col(GROUP) == code) for code in FOOD_GROUPS))
    top_count = array_max(group_counts)
    top_group = lit(list(FOOD_GROUPS.values()))[
        array_position(group_counts, top_count) - 1
    ]
    cluster_size = count("*")
    return assignments.groupBy("cluster_id", *CENTRE).agg(
        cluster_size.alias("products"),
        avg("calories").alias("mean_calories"),
        (count_if(col("calories_category") == HIGH) / cluster_size).alias("high_share"),
        top_group.alias("top_group"),
        (top_count / cluster_size).alias("top_group_share"),
    )


def regroup_from_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means initialized at the food group means, and count products by cluster and group."""
    points = kmeans.distinct_points(
        model_products(Inputs(spark, data_dir)), [GROUP, *MACROS]
    )
    mean_exprs = [F.sum(col(name) * col("weight")) / F.sum("weight") for name in MACROS]
    group_means = sorted(points.groupBy(GROUP).agg(*mean_exprs).collect())
    initial_centres = (
        [np.array([row[1:] for row in group_means])] if group_means else []
    )
    runs = kmeans.fit_kmeans(points, MACROS, initial_centres)
    group_code = nested_literal([row[GROUP] for row in group_means], "array<int>")[
        col("cluster")
    ]
    return (
        _with_nearest_centre(points, runs)
        .groupBy(group_code.alias("cluster_id"), GROUP, *CENTRE)
        .agg(F.sum("weight").alias("products"))
        .select("cluster_id", GROUP, "products", *CENTRE)
    )


def _group_silhouettes(products: DataFrame, metric: str) -> DataFrame:
    points = kmeans.distinct_points(products, [GROUP, *MACROS]).withColumns(
        {"clusters": array(GROUP), "category_groups": recode(col(GROUP), FOOD_GROUPS)}
    )
    summaries = cluster_summaries(points, MACROS)
    scored = with_silhouettes(points, MACROS, summaries, {"score": metric})
    size = F.sum("weight").alias("products")
    mean = mean_silhouette("score").alias("silhouette")
    return aggregate_with_overall(scored, "category_groups", size, mean)


def silhouette_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute food group silhouette scores using squared Euclidean distance on macronutrients."""
    return _group_silhouettes(model_products(Inputs(spark, data_dir)), SQUARED)


def silhouette_manhattan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute food group silhouette scores using Manhattan distance on macronutrients."""
    return _group_silhouettes(model_products(Inputs(spark, data_dir)), MANHATTAN)
