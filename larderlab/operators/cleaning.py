"""Filter rows, and fill or count missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from larderlab.functions.labels import all_of, first_match


def fill_missing(
    df: DataFrame, text: Sequence[str] = (), numbers: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls in ``text`` columns with "", and nulls or NaNs in ``numbers`` columns with 0."""
    return df.fillna({**dict.fromkeys(text, ""), **dict.fromkeys(numbers, 0)})


def first_limit_violation(limits: Mapping[str, float]) -> Column:
    """Return the name of the first column above its limit, or null. Nulls are not violations."""
    return first_match((col(name) > limit, name) for name, limit in limits.items())


def filter_within_limits(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Keep rows with no value above its limit. Limits are inclusive upper bounds only."""
    return df.filter(first_limit_violation(limits).isNull())


def filter_nonzero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all the given columns are non-null and nonzero."""
    return df.filter(all_of(col(name) != 0 for name in columns))


def count_missing(df: DataFrame) -> DataFrame:
    """Count rows, nulls (including NaN) and empty strings per column in a single scan."""

    def build_missing_counts(field: StructField) -> Column:
        value = col(field.name)
        is_float = isinstance(field.dataType, DoubleType | FloatType)
        is_missing = value.isNull() | isnan(value) if is_float else value.isNull()
        is_blank = value == "" if isinstance(field.dataType, StringType) else lit(False)
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(is_missing).alias("null_count"),
            count_if(is_blank).alias("blank_count"),
        )

    return df.agg(array(*map(build_missing_counts, df.schema)).alias("gaps")).select(
        inline("gaps")
    )
