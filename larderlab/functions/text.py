"""Text cleaning and label formatting."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace

from larderlab.functions.numbers import divide_half_even


def strip_markers(text: Column, patterns: Iterable[str]) -> Column:
    """Remove every match of each pattern, ignoring the case of ASCII letters.

    The patterns are applied sequentially, because one removal can create the next match.
    """
    for pattern in patterns:
        text = regexp_replace(text, f"(?i){pattern}", "")
    return text


def format_percent_label(name: Column, count: Column, total: Column) -> Column:
    """Format ``<name> - <percent>%`` with at most two decimals and no trailing zeros.

    Rounding uses integer arithmetic on the counts, so floating-point error cannot affect ties.
    """
    hundredths = divide_half_even(count.cast("long") * 10_000, total.cast("long"))
    percent = (
        (hundredths.cast("decimal(20,0)") / 100).cast("decimal(20,2)").cast("string")
    )
    return concat(name, lit(" - "), regexp_replace(percent, r"\.00$|0$", ""), lit("%"))
