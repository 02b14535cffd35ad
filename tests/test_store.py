"""Tests for stored tables and scratch directories. Failures are simulated."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from larderlab.operators.joins import KeySet
from larderlab.runtime import (
    CHECKPOINT_SETTING,
    materialize_with_count,
    resolve_output_dir,
    get_shared_dir,
)
from larderlab.sources.folders import Folder
from larderlab.sources.literals import literal_table
from larderlab.sources.store import StoredTable
from tests.support import assert_same_rows, get_physical_plan


def make_key_value_df(spark, **values):
    return literal_table(spark, values.items(), "name string, value int")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    original_df = table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 9, 1, 3).selectExpr("if(id < 8, id, raise_error('lost')) id")
        )
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert (
        StoredTable(spark, str(tmp_path)).read().count() == 5
        and original_df.count() == 3
    )


def test_upsert_keeps_latest_change_per_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("larderlab.sources.store.MOST_CHANGE_SETS", 3)
    table = StoredTable(spark, str(tmp_path), key="name")
    batches = [
        (dict(a=1, b=1, c=1), dict(), dict(a=1, b=1, c=1)),
        (dict(a=2, d=2), dict(b=0, z=0), dict(a=2, c=1, d=2)),
        (dict(a=None, b=3), dict(d=0), dict(a=None, b=3, c=1)),
        (dict(e=4), dict(c=0), dict(a=None, b=3, e=4)),
        (dict(e=5), dict(), dict(a=None, b=3, e=5)),
    ]
    for upserts, deletes, expected in batches:
        table.upsert(
            make_key_value_df(spark, **upserts), make_key_value_df(spark, **deletes)
        )
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert dict(spark.read.parquet(table.folder()).collect()) == batches[3][2]


def test_adopted_partition_uses_declared_schema_and_supports_upserts(spark, tmp_path):
    df = make_key_value_df(spark, a=1, b=2, c=3)
    staging_df = df.selectExpr("'surplus' AS other", "*", "value % 2 AS part")
    staging_df.write.partitionBy("part").parquet(f"{tmp_path}/staging")
    staging_dir = Folder(spark, f"{tmp_path}/staging")
    assert (
        StoredTable(spark, f"{tmp_path}/none")
        .adopt(staging_dir, "part=7", df.schema)
        .isEmpty()
    )
    StoredTable(spark, f"{tmp_path}/odd").adopt(staging_dir, "part=1", df.schema)
    reopened_table = StoredTable(spark, f"{tmp_path}/odd", key="name")
    reopened_table.upsert(make_key_value_df(spark, c=5))
    assert sorted(reopened_table.read().collect()) == [("a", 1), ("c", 5)]


def test_invalid_table_operations_raise(spark, tmp_path):
    keyed, unkeyed = (StoredTable(spark, str(tmp_path), key) for key in ("name", None))
    with pytest.raises(FileNotFoundError):
        unkeyed.read()
    df = make_key_value_df(spark, a=1)
    for _ in range(2):
        keyed.upsert(df)
    for operation in (
        unkeyed.read,
        lambda: unkeyed.upsert(df),
        lambda: keyed.append(df),
    ):
        with pytest.raises(ValueError, match="key"):
            operation()


def test_scratch_dirs_are_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in resolve_output_dir(spark, None)
    assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)
    materialized_df, row_count = materialize_with_count(spark.range(7))
    assert row_count == materialized_df.count() == 7


@pytest.mark.parametrize(
    ("current", "moves"),
    [("hdfs://host:8020/scratch/1f", False), ("file:/tmp/1f", True), (None, True)],
)
def test_configured_checkpoint_dir_is_set_unless_already_active(current, moves):
    calls = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: current, setCheckpointDir=calls.append
    )
    get_shared_dir(
        SimpleNamespace(
            sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///scratch/"}
        )
    )
    assert calls == ["hdfs:///scratch/"] * moves


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("kind", ["long", "int"])
def test_large_key_set_filters_exactly_with_nulls_and_duplicates(
    spark, as_if_large, kind
):
    ids = [None, 7, *range(-500, 500)]
    filter_ids = [None, 7, *range(-700, 700, 7)]
    df = literal_table(spark, enumerate(ids), "place int, id long")
    key_set = KeySet(
        literal_table(spark, zip(filter_ids), f"id {kind}"), len(filter_ids)
    )
    matched_rows = {
        row for row in enumerate(ids) if row[1] is not None and row[1] in filter_ids
    }
    assert_same_rows(key_set.only(df).collect(), matched_rows)
    assert_same_rows(key_set.without(df).collect(), set(enumerate(ids)) - matched_rows)


def test_most_unchanged_rows_are_read_without_a_shuffle(
    spark, tmp_path, as_if_large, without_automatic_broadcasts
):
    table = StoredTable(spark, str(tmp_path), key="id")
    all_ids_df = spark.range(5000)
    changed_ids_df = spark.range(0, 5000, 25)
    table.replace(all_ids_df.selectExpr("id", "0 AS value"))
    table.upsert(changed_ids_df.selectExpr("id", "1 AS value"))
    assert sorted(table.read().collect()) == [
        (i, int(i % 25 == 0)) for i in range(5000)
    ]
    plan_lines = get_physical_plan(table.read()).splitlines()
    assert any(
        "BroadcastHashJoin" in line and "LeftAnti" in line for line in plan_lines
    )
    assert 200 <= KeySet(changed_ids_df, 200).likely(all_ids_df).count() < 300
