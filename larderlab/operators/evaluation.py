"""Metrics for held-out predictions: DataFrames with ``fold``, ``actual`` and ``predicted``.

``model_cols`` are the columns that identify a model. Predictions are counted in a single scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    lit,
    row_number,
    try_divide,
)

from larderlab.operators.reshape import explode_variants
from larderlab.operators.statistics import count_by
from larderlab.runtime import materialize

# Scores are compared at this many decimals, so floating-point summation order cannot break a tie.
SCORE_DECIMALS = 12


def cross_validated_accuracy(
    predictions_df: DataFrame, model_cols: Sequence[str]
) -> DataFrame:
    """Return the unweighted mean, min and max fold accuracy. Null predictions count as wrong."""
    row_count = count("*")
    accuracy = count_if(col("actual") == col("predicted")) / row_count
    return (
        predictions_df.groupBy(*model_cols, "fold")
        .agg(row_count.alias("rows"), accuracy.alias("share"))
        .groupBy(*model_cols)
        .agg(
            F.sum("rows").alias("rows"),
            avg("share").alias("accuracy"),
            F.min("share").alias("worst_fold"),
            F.max("share").alias("best_fold"),
        )
    )


def class_scores(
    predictions_df: DataFrame, model_cols: Sequence[str], class_col: str
) -> DataFrame:
    """Compute precision, recall and F1 per fold and class, plus fold accuracy and weighted F1."""
    actual = col("actual")
    predicted = col("predicted")
    variants = [
        {
            class_col: actual,
            "true_count": True,
            "predicted_count": False,
            "hits": actual == predicted,
        },
        {
            class_col: predicted,
            "true_count": False,
            "predicted_count": True,
            "hits": False,
        },
    ]
    count_cols = ("true_count", "predicted_count", "hits")
    true_count, predicted_count, true_positives = map(col, count_cols)
    f1 = 2 * true_positives / (true_count + predicted_count)
    fold_window = Window.partitionBy(*model_cols, "fold")
    return (
        explode_variants(predictions_df, [*model_cols, "fold"], variants)
        .groupBy(*model_cols, "fold", class_col)
        .agg(*(count_if(name).alias(name) for name in count_cols))
        .withColumns(
            {
                "precision_score": coalesce(
                    try_divide(true_positives, predicted_count), lit(0.0)
                ),
                "recall_score": coalesce(
                    try_divide(true_positives, true_count), lit(0.0)
                ),
                "f1": f1,
                "fold_accuracy": F.sum(true_positives).over(fold_window)
                / F.sum(true_count).over(fold_window),
                "fold_f1": F.sum(f1 * true_count).over(fold_window)
                / F.sum(true_count).over(fold_window),
            }
        )
    )


def cross_validated_f1(
    predictions_df: DataFrame, model_cols: Sequence[str]
) -> DataFrame:
    """Return the count of ``rows`` scored and ``f1``, the mean of per-fold support-weighted F1."""
    return (
        class_scores(predictions_df, model_cols, "class")
        .groupBy(*model_cols, "fold")
        .agg(F.sum("true_count").alias("rows"), first("fold_f1").alias("f1"))
        .groupBy(*model_cols)
        .agg(
            F.sum("rows").alias("rows"), F.round(avg("f1"), SCORE_DECIMALS).alias("f1")
        )
    )


def is_best(score_col: str, among: str, tie_break: str) -> Column:
    """Flag the top-scoring row in each ``among`` group, breaking ties by lowest ``tie_break``."""
    rank_window = Window.partitionBy(among).orderBy(
        F.round(score_col, SCORE_DECIMALS).desc(), tie_break
    )
    return row_number().over(rank_window) == 1


def confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Return ``rows`` and ``share_of_actual`` for every pair of actual classes, including zeros."""
    pair_counts_df = materialize(
        count_by(predictions_df, ["actual", "predicted"], "rows")
    )
    classes = pair_counts_df.agg(collect_set("actual")).scalar()
    return (
        pair_counts_df.groupBy("actual")
        .agg(F.sum("rows").alias("total"))
        .withColumn("classes", classes)
        .select("actual", "total", explode("classes").alias("predicted"))
        .join(pair_counts_df, ["actual", "predicted"], "left")
        .fillna({"rows": 0})
        .withColumn("share_of_actual", col("rows") / col("total"))
        .drop("total")
    )
