"""Reshape between long format (one row per measurement) and wide format (one column per measure)."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from larderlab.functions.labels import first_match, recode
from larderlab.functions.numbers import strict_mean

# Maximum number of ids to inline as literals in a query plan.
LITERAL_IDS = 500


def tag_by_name(
    fact_df: DataFrame,
    foreign_key: str,
    dimension_df: DataFrame,
    names: Mapping[str, str],
    first_only: Collection[str] = (),
    keep_unmatched: bool = False,
) -> DataFrame:
    """Filter facts to those whose ``foreign_key`` references a requested name, and add ``measure``.

    ``dimension_df`` has ``id`` and ``name``, and ``names`` maps each measure to its dimension name.
    A measure matches all ids with that name, or only the smallest if it is in ``first_only``.
    With ``keep_unmatched``, unmatched facts are kept with a null measure.

    Small id lists become a filter that is pushed down to the fact scan; larger ones use a join.
    """
    measure = recode(col("name"), {name: measure for measure, name in names.items()})
    requested_df = dimension_df.filter(col("name").isin(*names.values()))
    ids_df = requested_df.select(measure.alias("measure"), col("id").alias(foreign_key))
    id_rows = ids_df.take(LITERAL_IDS + 1)
    has_shared_ids = len({row[foreign_key] for row in id_rows}) < len(set(id_rows))
    if len(id_rows) > LITERAL_IDS or has_shared_ids:
        is_first_only = col("measure").isin(list(first_only))
        min_ids_df = (
            ids_df.filter(is_first_only)
            .groupBy("measure")
            .agg(F.min(foreign_key).alias(foreign_key))
        )
        lookup_df = min_ids_df.unionByName(ids_df.filter(~is_first_only).distinct())
        return fact_df.join(
            lookup_df, foreign_key, "left" if keep_unmatched else "inner"
        )

    ids_by_measure = {
        name: sorted({row[foreign_key] for row in id_rows if row.measure == name})
        for name in names
    }
    selected_ids = {
        name: ids[:1] if name in first_only else ids
        for name, ids in ids_by_measure.items()
    }
    if not keep_unmatched:
        fact_df = fact_df.filter(
            col(foreign_key).isin([i for ids in selected_ids.values() for i in ids])
        )
    tag = first_match(
        (col(foreign_key).isin(ids), name) for name, ids in selected_ids.items()
    )
    return fact_df.withColumn("measure", tag)


def pivot_means(
    tagged_df: DataFrame,
    key: str,
    value_col: str,
    measures: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Pivot to one row per key with the strict mean of each measure, plus any extra aggregates.

    Uses a single aggregation with map-side combine, so a hot key shuffles only one row per task.
    """
    means = [
        strict_mean(col(value_col), col("measure") == name).alias(name)
        for name in measures
    ]
    return tagged_df.groupBy(key).agg(*extra_aggs, *means)


def unpivot_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and measure, with the keys, ``measure`` and ``value``."""
    return df.unpivot(list(keys), list(measures), "measure", "value")


def unpivot_positive_values(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to long format and keep positive values, filtering each measure independently."""
    return unpivot_measures(df, keys, measures).filter(col("value") > 0)


def explode_variants(
    df: DataFrame, keep_cols: Sequence[str], variants: Sequence[Mapping]
) -> DataFrame:
    """Explode each row into one row per variant, a mapping of new columns to expressions or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return df.select(*keep_cols, inline(array(*structs)))
