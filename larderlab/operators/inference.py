"""Find the types of text columns from all of their values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, posexplode, when
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from larderlab.functions.csv_text import is_present, cast_field

# Inferred types from narrowest to widest, each with the type it is read as.
INFERRED_TYPES = {
    "empty": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
}


def _narrowest_type_index(text: Column) -> Column:
    """The place in ``INFERRED_TYPES`` of the narrowest type that holds a field."""
    return (
        when(~is_present(text), 0)
        .when(cast_field(text, LongType()).isNotNull(), 1)
        .when(cast_field(text, DoubleType()).isNotNull(), 2)
        .otherwise(3)
    )


def infer_types(values: DataFrame, keys: Sequence[str], text: Column) -> DataFrame:
    """Per key, the ``inferred_type`` that holds every text, and how many texts are ``present``."""
    widest = lit(list(INFERRED_TYPES))[F.max(_narrowest_type_index(text))]
    present = count_if(is_present(text))
    return values.groupBy(*keys).agg(
        widest.alias("inferred_type"), present.alias("present")
    )


def infer_columns(records: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """The inferred type of each named column, from the arrays of text in ``fields``."""
    values = records.select(posexplode("fields").alias("place", "text"))
    found = dict(infer_types(values, ["place"], col("text")).drop("present").collect())
    return {name: found.get(place, "empty") for place, name in enumerate(names)}


def build_schema(inferred: Mapping[str, str]) -> StructType:
    """The schema that holds columns of these inferred types. One without values is text."""
    return StructType(
        [StructField(name, INFERRED_TYPES[kind]) for name, kind in inferred.items()]
    )
