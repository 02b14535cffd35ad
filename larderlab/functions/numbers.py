"""Numeric expressions and aggregates."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    expr,
    floor,
    from_json,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

INFINITY = float("inf")
NAN = float("nan")


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right."""
    return reduce(operator.add, terms)


def nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal, such as a model's parameters, as a single query plan node."""
    return from_json(lit(json.dumps(value)), schema)


def seeded_uniform(seed: int, *columns: str | Column) -> Column:
    """Hash the seed and the columns to a deterministic pseudorandom number in (0, 1]."""
    return (pmod(xxhash64(lit(seed), *columns), 2**52) + 1) / 2**52


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite; Spark orders NaN above infinity."""
    return F.abs(value) < INFINITY


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def strict_mean(value: Column, where: Column | None = None) -> Column:
    """Compute the mean, returning null if any included value is null, NaN or infinite.

    Nulls are replaced with NaN, so a single ``avg`` propagates missing values and still supports
    map-side partial aggregation.
    """
    filled = coalesce(value, lit(NAN))
    return finite_or_null(avg(filled if where is None else when(where, filled)))


def clamp_to_max_part(total: str, parts: Sequence[str]) -> Column:
    """Clamp a total so that it is no less than its largest part."""
    return greatest(total, *parts)


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the value down to a multiple of ``step``."""
    return floor(value / step) * step


def squared_distance(left: Sequence[str], right: Sequence[str]) -> Column:
    """Compute the squared Euclidean distance between two lists of columns."""
    diffs = [col(a) - col(b) for a, b in zip(left, right, strict=True)]
    return sum_columns(diff * diff for diff in diffs)


def squared_distances_to(
    features: Sequence[str], points: Iterable[Sequence[float]]
) -> Column:
    """Return an array of a row's squared distances to a small set of fixed points."""

    def build_distance_sql(point: Sequence[float]) -> str:
        diffs = (
            f"(`{name}` - {float(x)!r}D)"
            for name, x in zip(features, point, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    # Parsing one SQL expression is much faster than building hundreds of Columns, each a JVM call.
    return expr(f"array({', '.join(map(build_distance_sql, points))})")


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative integers in exact arithmetic, rounding half to even."""
    quotient = call_function("div", dividend, divisor)
    excess = 2 * (dividend % divisor) - divisor
    return quotient + ((excess > 0) | ((excess == 0) & (quotient % 2 == 1))).cast(
        "long"
    )
