"""Running totals and row numbers over series that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from larderlab.operators.joins import broadcast_if_small
from larderlab.runtime import materialize, materialize_with_count, choose_num_partitions

# Tables with at most this many rows are not worth range partitioning.
LEAST_SLICE_ROWS = 50_000

_SERIES, _SLICE = "_series", "_slice"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add ``<name>_through`` (inclusive cumulative sum) and ``<name>_total`` for each expression.

    Rows with equal ``keys`` form a series, and ``order_by`` must be unique within it. A plain window
    would sort each series in a single task. Instead, rows are counted and split into range partitions
    of bounded size; each is summed independently, then offset by the totals of preceding partitions.
    """
    # Wrap the keys in a struct to make the join null-safe.
    materialized_df, row_count = materialize_with_count(
        df.withColumn(_SERIES, struct(lit(0), *keys))
    )
    num_partitions = choose_num_partitions(df.sparkSession, row_count, LEAST_SLICE_ROWS)
    if num_partitions == 1:
        sums = {
            **_cumulative_sums(value_exprs, [_SERIES], order_by),
            **_series_totals(value_exprs),
        }
        return materialized_df.coalesce(1).withColumns(sums).drop(_SERIES)

    # Checkpoint because range boundaries are sampled and could change on recomputation.
    repartitioned_df = materialized_df.repartitionByRange(
        num_partitions, *keys, *order_by
    )
    checkpointed_df = materialize(
        repartitioned_df.withColumn(_SLICE, spark_partition_id())
    )
    subtotals = {name: col(f"{name}_part") for name in value_exprs}
    preceding_window = (
        Window.partitionBy(_SERIES)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        checkpointed_df.groupBy(_SERIES, _SLICE)
        .agg(*(F.sum(expr).alias(f"{name}_part") for name, expr in value_exprs.items()))
        .withColumns(_series_totals(subtotals))
        .withColumns(
            {
                f"{name}_part": F.sum(subtotal).over(preceding_window)
                for name, subtotal in subtotals.items()
            }
        )
    )
    adjusted_sums = {
        f"{name}_through": col(f"{name}_through") + coalesce(offset, lit(0))
        for name, offset in subtotals.items()
    }
    return (
        checkpointed_df.withColumns(
            _cumulative_sums(value_exprs, [_SERIES, _SLICE], order_by)
        )
        .join(offsets_df, [_SERIES, _SLICE])
        .withColumns(adjusted_sums)
        .drop(_SERIES, _SLICE, *subtotals.values())
    )


def _cumulative_sums(
    value_exprs: Mapping[str, Column],
    partition_by: Sequence[str],
    order_by: Sequence[str],
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        f"{name}_through": F.sum(expr).over(cumulative_window)
        for name, expr in value_exprs.items()
    }


def _series_totals(value_exprs: Mapping[str, Column]) -> dict[str, Column]:
    window = Window.partitionBy(_SERIES)
    return {
        f"{name}_total": F.sum(expr).over(window) for name, expr in value_exprs.items()
    }


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add 1-based row numbers over a unique ordering, and the row count as ``<output_col>_total``."""
    numbered_df = running_totals(df, [], order_by, {output_col: lit(1)})
    return numbered_df.withColumnRenamed(f"{output_col}_through", output_col)


def distinct_in_order(df: DataFrame, column: str, order_by: str) -> DataFrame:
    """Return distinct values with their minimum ``order_by`` (``first``) and its rank (``position``)."""
    first_seen_df = df.groupBy(column).agg(F.min(order_by).alias("first"))
    return number_rows(first_seen_df, ["first", column], "position").drop(
        "position_total"
    )


def encode_labels(df: DataFrame, label_col: str, output_col: str) -> DataFrame:
    """Add each label's 0-based index among the sorted distinct labels."""
    labels_df, label_count = materialize_with_count(
        df.select(label_col).dropna().distinct()
    )
    label_index = (col(output_col) - 1).cast("int").alias(output_col)
    codes_df = number_rows(labels_df, [label_col], output_col).select(
        label_col, label_index
    )
    return df.join(broadcast_if_small(codes_df, label_count), label_col, "left")
