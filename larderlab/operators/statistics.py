"""Counts, percentages, exact order statistics and correlations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    covar_pop,
    first,
    floor,
    grouping,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from larderlab.functions.text import format_percent_label
from larderlab.operators.joins import broadcast_if_small
from larderlab.operators.ranking import running_totals
from larderlab.operators.reshape import explode_variants, unpivot_measures
from larderlab.runtime import materialize, materialize_with_count

# Group label for grand total rows.
OVERALL = "ALL"

# Tukey's fences lie this many IQRs beyond the hinges; the tolerance absorbs floating-point error.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def count_by(df: DataFrame, keys: Sequence[str | Column], count_col: str) -> DataFrame:
    """Count rows per key into ``count_col``. Null keys form their own group."""
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def with_shares(counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """Add each row's percentage of the total count as ``share_percent``, and a chart ``caption``."""
    counts = materialize(counts)
    total = lit(counts.agg(F.sum(count_col)).first()[0])
    return counts.withColumns(
        {
            "share_percent": 100.0 * col(count_col) / total,
            "caption": format_percent_label(col(key), col(count_col), total),
        }
    )


def aggregate_with_overall(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by a string key, adding an ``OVERALL`` total row unless the input is empty."""
    totals = df.rollup(key).agg(grouping(key).alias("_overall"), *aggregates)
    group_label = when(col("_overall") == 1, OVERALL).otherwise(col(key))
    return totals.withColumn(key, group_label).drop("_overall")


def _ranked_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct non-null ``value`` with its count, cumulative count and group total."""
    counts = count_by(df.dropna(subset="value"), [*keys, "value"], "rows")
    return running_totals(counts, keys, ["value"], {"rows": col("rows")})


def _value_at_rank(rank: Column) -> Column:
    """Return the value at ``rank`` in ``_ranked_values``; half ranks average the adjacent values."""
    lower, upper = (
        F.min(when(col("rows_through") >= integer_rank, col("value")))
        for integer_rank in (floor(rank), ceil(rank))
    )
    return lower / 2 + upper / 2


def exact_median(df: DataFrame, column: str) -> float | None:
    """Compute the exact median without moving all values to a single partition."""
    ranked = _ranked_values(df.select(col(column).alias("value")), [])
    return ranked.agg(_value_at_rank((col("rows_total") + 1) / 2)).first()[0]


def is_outlier(value: Column, lower_hinge: Column, upper_hinge: Column) -> Column:
    """Return whether a value lies outside Tukey's fences."""
    fence_offset = IQR_MULTIPLIER * (upper_hinge - lower_hinge) + FENCE_TOLERANCE
    return (lower_hinge - value > fence_offset) | (value - upper_hinge > fence_offset)


def box_stats(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Compute exact box plot statistics per key and measure: hinges, whiskers, outliers and mean.

    The input is scanned once; all later steps work on its distinct values and their counts.
    """
    values = unpivot_measures(df, keys, measures).withColumn(
        "box", struct(*keys, "measure")
    )
    ranked = _ranked_values(values, ["box"])
    n = col("rows_total")
    hinge_rank = floor((n + 3) / 2) / 2
    ranks = {
        "lower_hinge": hinge_rank,
        "median": (n + 1) / 2,
        "upper_hinge": n + 1 - hinge_rank,
    }
    quartiles, num_groups = materialize_with_count(
        ranked.groupBy("box").agg(
            *(_value_at_rank(rank).alias(name) for name, rank in ranks.items())
        )
    )
    value, frequency = col("value"), col("rows")
    outlier = is_outlier(value, col("lower_hinge"), col("upper_hinge"))
    aggregates = {
        "rows": F.sum(frequency),
        "lower_whisker": F.min(when(~outlier, value)),
        **{name: first(name) for name in ranks},
        "upper_whisker": F.max(when(~outlier, value)),
        "outliers": F.sum(when(outlier, frequency).otherwise(0)),
        "mean": F.sum(value * frequency) / F.sum(frequency),
    }
    return (
        ranked.join(broadcast_if_small(quartiles, num_groups), "box")
        .groupBy("box")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select("box.*", *aggregates)
    )


def approx_quantiles(
    column: str, probabilities: float | Sequence[float], relative_error: float
) -> Column:
    """Return approximate quantiles with a rank error within ``relative_error`` of the row count.

    The sketch uses twice the requested accuracy to allow for the error added by merging sketches.
    """
    return percentile_approx(column, probabilities, round(2 / relative_error))


def correlations(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures, per key and overall.

    The correlation is null where either measure is constant.
    """

    def safe_corr(a: str, b: str) -> Column:
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        return when(
            both_vary, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
        )

    pairs = list(combinations(measures, 2))
    coefficients = array(*(safe_corr(a, b) for a, b in pairs)).alias("found")
    return explode_variants(
        aggregate_with_overall(df, key, count("*").alias("rows"), coefficients),
        [key],
        [
            dict(
                measure_a=a,
                measure_b=b,
                rows=col("rows"),
                correlation=col("found")[index],
            )
            for index, (a, b) in enumerate(pairs)
        ],
    )
