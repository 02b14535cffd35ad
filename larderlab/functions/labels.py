"""Expressions that map conditions and codes to labels."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Return the value paired with the first true condition, or null if none matches."""
    (condition, value), *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(condition, value))


def threshold_label(
    value: Column, threshold: float | Column | None, low: str, high: str
) -> Column:
    """Return ``low`` at or below the threshold, ``high`` above it, and null for a null value."""
    return when(value <= threshold, low).when(value > threshold, high)


def recode(code: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up a code in a small, static mapping. Unmapped codes return null."""
    return first_match((code == key, label) for key, label in mapping.items())
