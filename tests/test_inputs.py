"""Test input table validation, read completeness and file pruning for small batches."""

import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader

from larderlab.cli import discover_jobs
from larderlab.schemas import INPUT_TABLES
from larderlab.sources.inputs import Inputs
from larderlab.sources.store import StoredTable
from larderlab.streaming import final_results_sql
from larderlab.streaming.products import stream_group_shares
from tests.catalogues import ENERGY, identical_products, make_revision, ten_products
from tests.support import add_file, assert_matches_sql, write_tables

PARQUET_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if not name.startswith("load_csv")
}


@pytest.fixture(scope="module")
def renamed_dir(tmp_path_factory):
    """Write the input tables with the last column of each renamed."""
    data_dir = Path(write_tables(tmp_path_factory.mktemp("renamed"), ten_products()))
    for path in data_dir.glob("*/*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table.rename_columns([*table.column_names[:-1], "renamed"]), path
        )
    return str(data_dir)


@pytest.mark.parametrize("name", PARQUET_JOBS)
def test_job_fails_on_missing_tables_or_columns(spark, renamed_dir, tmp_path, name):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        PARQUET_JOBS[name](spark, str(tmp_path))
    with pytest.raises(ValueError, match="lacks these columns"):
        PARQUET_JOBS[name](spark, renamed_dir)


def test_batch_and_streaming_reads_include_all_stored_table_commits(
    spark, ten_dir, tmp_path
):
    inputs = Inputs(spark, ten_dir)
    data_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    tables = {name: StoredTable(spark, f"{data_dir}/{name}") for name in INPUT_TABLES}
    for name in ("food_nutrient", "nutrient", "category_map"):
        tables[name].replace(inputs[name])
    for batch_filter in ("fdc_id <= 2", "fdc_id > 2"):
        tables["branded_food"].append(inputs["branded_food"].filter(batch_filter))
        shares_df = stream_group_shares(spark, data_dir, output_dir)
    assert_matches_sql(shares_df, ten_dir, final_results_sql.STREAM_GROUP_SHARES)
    means_df = discover_jobs()["stream_product_nutrients"](spark, data_dir)
    assert_matches_sql(means_df, ten_dir, final_results_sql.STREAM_PRODUCT_NUTRIENTS)

    products = StoredTable(spark, f"{data_dir}/branded_food", key="fdc_id")
    products.upsert(
        inputs["branded_food"].filter("fdc_id = 1").replace("Cheese", "Ham")
    )
    category_df = Inputs(spark, data_dir)["branded_food"].select(
        "fdc_id", "branded_food_category"
    )
    assert category_df.count() == 10 and dict(category_df.collect())[1] == "Ham"
    with pytest.raises(ValueError, match="changed by key"):
        stream_group_shares(spark, data_dir, output_dir)
    products.replace(inputs["branded_food"])
    with pytest.raises(ValueError, match="was replaced"):
        stream_group_shares(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    ("name", "stored"),
    [
        ("stream_curate_products", ["described_foods"]),
        ("stream_daily_revisions", ["seen_revisions"]),
        (
            "stream_revised_nutrients",
            ["measurement_versions", "analysed_measurements", "products"],
        ),
    ],
)
def test_single_row_batch_scans_few_stored_files(
    spark, tmp_path, monkeypatch, name, stored
):
    monkeypatch.setattr("larderlab.sources.shards.ROWS_PER_SHARD", 20)
    monkeypatch.setattr("larderlab.sources.shards.NEIGHBOURING_IDS", 1)
    tables = identical_products(40)
    output_dir = tmp_path / "out"
    last_product = tables["branded_food"].pop()
    tables["nutrient_revisions"] = [
        make_revision(n, n, n, ENERGY, 90.0, hour=24 * n) for n in range(12)
    ]
    data_dir = write_tables(tmp_path / "in", tables)
    discover_jobs()[name](spark, data_dir, str(output_dir))

    files_read = defaultdict(set)
    original_read = DataFrameReader.parquet

    def read_spy(reader, *paths):
        df = original_read(reader, *paths)
        for path_match in filter(
            None, (re.search(r"/out/(\w+)/.*", f) for f in df.inputFiles())
        ):
            files_read[path_match[1]].add(path_match[0])
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", read_spy)
    if name == "stream_curate_products":
        add_file(data_dir, "branded_food", [last_product])
    else:
        add_file(
            data_dir, "nutrient_revisions", [make_revision(99, 100, 3, ENERGY, 70.0)]
        )
    result_df = discover_jobs()[name](spark, data_dir, str(output_dir))
    assert_matches_sql(result_df, data_dir, getattr(final_results_sql, name.upper()))
    for table in stored:
        assert (
            0
            < len(files_read[table])
            < len(list((output_dir / table).rglob("*.parquet"))) / 3
        )
        assert len(list((output_dir / table).glob("*-full-*"))) <= 1


def test_stored_foods_are_rebuilt_when_new_measurements_arrive(spark, tmp_path):
    tables = ten_products()
    output_dir = f"{tmp_path}/out"
    appended_tables = ("branded_food", "food_nutrient")
    late = {
        name: [row for row in tables[name] if row["fdc_id"] > 3]
        for name in appended_tables
    }
    early = {
        name: [row for row in tables[name] if row not in rows]
        for name, rows in late.items()
    }
    data_dir = write_tables(tmp_path / "in", tables | early)
    stream_group_shares(spark, data_dir, output_dir)
    for name, rows in late.items():
        add_file(data_dir, name, rows)
    shares_df = stream_group_shares(spark, data_dir, output_dir)
    assert_matches_sql(shares_df, data_dir, final_results_sql.STREAM_GROUP_SHARES)
