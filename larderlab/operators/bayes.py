"""Multinomial naive Bayes using aggregations. Fits all folds and smoothing values in one pass."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    element_at,
    exp,
    explode,
    lit,
    log,
    transform,
)

from larderlab.functions.labels import all_of, first_match
from larderlab.functions.numbers import sum_columns, nested_literal
from larderlab.operators.sampling import replicate_per_fold


def fit_naive_bayes(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    smoothing_values: Sequence[float],
    held_out_folds: Sequence[int] | None = None,
) -> DataFrame:
    """Compute ``rows``, ``log_prior`` and ``log_<feature>`` for each ``smoothing`` value and class.

    Features must be non-negative. If ``held_out_folds`` is given, fits one model per held-out
    ``fold`` from the sums of the remaining folds.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("rows", *feature_cols)]
    counts_df = df.withColumn("rows", lit(1))
    model_keys = []
    if held_out_folds is not None:
        per_fold = replicate_per_fold(
            counts_df.groupBy("fold", label_col).agg(*sum_exprs),
            held_out_folds,
            "held_out",
        )
        counts_df = per_fold.filter("fold != held_out").withColumn(
            "fold", col("held_out")
        )
        model_keys = ["fold"]

    smoothing = col("smoothing")
    class_count = col("rows") + smoothing
    total_count = F.sum(class_count).over(Window.partitionBy(*model_keys, "smoothing"))
    feature_total = sum_columns(map(col, feature_cols)) + len(feature_cols) * smoothing
    return (
        counts_df.groupBy(*model_keys, label_col)
        .agg(*sum_exprs)
        .withColumn("smoothing", explode(lit(list(smoothing_values))))
        .select(
            *model_keys,
            "smoothing",
            label_col,
            "rows",
            log(class_count / total_count).alias("log_prior"),
            *(
                log((col(name) + smoothing) / feature_total).alias(f"log_{name}")
                for name in feature_cols
            ),
        )
    )


def predict_naive_bayes(
    df: DataFrame,
    parameters: Sequence[Row],
    feature_cols: Sequence[str],
    label_col: str,
    model_keys: Sequence[str] = (),
) -> DataFrame:
    """Add the ``predicted`` integer class (the smallest on a tie) and its ``probability``.

    ``model_keys`` select the model for each row; both columns are null if none matches. Parameters
    (one row per model and class) are embedded in the plan as a literal, so streams can be scored.
    """
    param_cols = ["log_prior", *(f"log_{name}" for name in feature_cols), label_col]
    models = defaultdict(list)
    for row in sorted(parameters, key=lambda row: row[label_col]):
        models[tuple(row[key] for key in model_keys)].append(
            [row[name] for name in param_cols]
        )
    if not models:
        null_col = lit(None)
        return df.withColumns(
            {"predicted": null_col.cast("int"), "probability": null_col.cast("double")}
        )

    model_idx = first_match(
        (
            all_of(
                col(key) == value for key, value in zip(model_keys, values, strict=True)
            ),
            i,
        )
        for i, values in enumerate(models)
    )
    model = nested_literal(list(models.values()), "array<array<array<double>>>")[
        col("_model")
    ]

    def score_class(weights: Column) -> Column:
        return sum_columns(
            [
                weights[0],
                *(col(name) * weights[i] for i, name in enumerate(feature_cols, 1)),
            ]
        )

    max_score = col("_best")
    best_class_params = model[array_position("_scores", max_score) - 1]
    normalizer = aggregate("_scores", lit(0.0), lambda acc, x: acc + exp(x - max_score))
    return (
        df.withColumn("_model", model_idx)
        .withColumn("_scores", transform(model, score_class))
        .withColumn("_best", array_max("_scores"))
        .select(
            *df.columns,
            element_at(best_class_params, -1).cast("int").alias("predicted"),
            (1 / normalizer).alias("probability"),
        )
    )
