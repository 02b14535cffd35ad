"""Compute round-number bin edges and histograms."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    log10,
    posexplode,
    rint,
    sequence,
    struct,
    when,
)

from larderlab.functions.labels import first_match
from larderlab.operators.reshape import explode_variants, unpivot_positive_values
from larderlab.operators.statistics import count_by
from larderlab.sources.literals import literal_table

# A raw step of c * 10^e rounds to the first of these multiples of 10^e whose bound is at least c.
STEP_MULTIPLES = {1: 1.4, 2: 2.8, 5: 7.0, 10: float("inf")}


def nice_breaks(
    df: DataFrame, measures: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute evenly spaced, round edges covering each measure's range in about ``num_bins`` bins.

    Returns ``measure``, ``edge_no`` (from 0) and ``edge``. A constant measure gets a step of 1.
    """
    min_max_exprs = [
        struct(F.min(m).alias("low"), F.max(m).alias("high")).alias(m) for m in measures
    ]
    ranges_df = explode_variants(
        df.agg(*min_max_exprs),
        [],
        [dict(measure=m, low=col(m)["low"], high=col(m)["high"]) for m in measures],
    ).dropna()

    low, high, exponent, multiple = map(col, ("low", "high", "exponent", "multiple"))
    raw_step = when(high > low, (high - low) / num_bins).otherwise(1.0)
    mantissa = F.round(raw_step / F.pow(10.0, exponent), 9)

    def edge_at(index: Column) -> Column:
        # Divide by a power of ten to limit floating-point error: 3 / 10 == 0.3, but 3 * 0.1 != 0.3.
        units = index * multiple
        power = F.pow(10.0, F.abs(exponent))
        return when(exponent >= 0, units * power).otherwise(units / power)

    def nearest_index(value: Column) -> Column:
        return rint(value / edge_at(lit(1))).cast("long")

    first, last = col("first"), col("last")
    return (
        ranges_df.withColumn("exponent", floor(log10(raw_step)))
        .withColumn(
            "multiple",
            first_match((mantissa <= bound, m) for m, bound in STEP_MULTIPLES.items()),
        )
        .withColumns({"first": nearest_index(low), "last": nearest_index(high)})
        .withColumn("first", first - (edge_at(first) > low).cast("long"))
        .withColumn(
            "last", greatest(last + (edge_at(last) < high).cast("long"), first + 1)
        )
        .select("*", posexplode(sequence(first, last)).alias("edge_no", "index"))
        .select("measure", "edge_no", edge_at(col("index")).alias("edge"))
    )


def histograms(
    df: DataFrame, measures: Sequence[str], edges: Sequence[float]
) -> DataFrame:
    """Count each measure's positive values between shared, ascending edges, including empty bins.

    Bins are right-closed, and bin 1 also includes the first edge. Bin 0 and the last bin hold
    underflow and overflow, so no value is lost. If ``edges`` is empty, no bins are returned.
    """
    value = col("value")
    cases = [(value <= edge if i else value < edge, i) for i, edge in enumerate(edges)]
    bin_index = first_match([*cases, (lit(True), len(edges))]).alias("bin")
    counts_df = count_by(
        unpivot_positive_values(df, [], measures), ["measure", bin_index], "rows"
    )
    bin_bounds = list(pairwise([None, *edges, None])) if edges else []
    bins_df = literal_table(
        df.sparkSession,
        [
            (name, i, *bounds)
            for name in measures
            for i, bounds in enumerate(bin_bounds)
        ],
        "measure string, bin int, lower_edge double, upper_edge double",
    )
    return bins_df.join(counts_df, ["measure", "bin"], "left").fillna({"rows": 0})
