"""Test dimension lookups by name and size-limited broadcast joins."""

import pytest

from larderlab.operators.joins import broadcast_if_small
from larderlab.operators.reshape import tag_by_name
from larderlab.sources.literals import literal_table
from tests.support import assert_same_rows, get_physical_plan

NAMES = {"first": "A", "pooled": "B", "absent": "C"}


def collect_tags(spark, dimension_rows, keep_unmatched=False):
    dimension_df = literal_table(spark, dimension_rows, "id long, name string")
    fact_df = spark.range(1, 7).toDF("link")
    return tag_by_name(
        fact_df, "link", dimension_df, NAMES, ["first"], keep_unmatched
    ).collect()


@pytest.mark.parametrize("joined", [False, True])
def test_lookup_matches_exact_names_and_deduplicates_entries(spark, request, joined):
    if joined:
        request.getfixturevalue("as_if_large")
    rows = [(2, "A"), (1, "A"), (3, "B"), (3, "B"), (4, "B"), (5, "b"), (6, "C ")]
    expected = [(1, "first"), (3, "pooled"), (4, "pooled")]
    assert_same_rows(collect_tags(spark, rows), expected)
    assert_same_rows(
        collect_tags(spark, rows, True), [*expected, (2, None), (5, None), (6, None)]
    )


def test_id_with_two_names_is_tagged_with_both_measures(spark):
    assert_same_rows(
        collect_tags(spark, [(1, "A"), (1, "B")]), [(1, "first"), (1, "pooled")]
    )


@pytest.mark.parametrize(("rows", "broadcast"), [(3, True), (4, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, as_if_large, without_automatic_broadcasts, rows, broadcast
):
    for known_size in (None, rows):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(rows), known_size), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
        assert joined_df.count() == rows
