"""Test that restarted and incremental jobs produce the same results as a single full run."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from larderlab.cli import discover_jobs
from larderlab.plans import analysis, catalogue, revisions, revisions_sql
from larderlab.plans.curation_sql import CURATE_CATALOGUE, EXPORT_MODEL_TABLE
from larderlab.plans.profile_sql import PROFILE_CATALOGUE
from larderlab.schemas import MODEL_TABLE
from larderlab.sources.csv_files import read_export
from larderlab.sources.store import StoredTable
from larderlab.streaming import final_results_sql
from larderlab.streaming.products import stream_group_shares, stream_score_groups
from tests.catalogues import ENERGY, edge_case_catalogue, make_revision, ten_products
from tests.support import add_file, assert_matches_sql, run_sql, write_tables


@contextmanager
def stopping_at(table):
    """Inject and expect a failure after the table's next file write, before the commit."""
    original_write = DataFrameWriter.parquet

    def write_and_fail(writer, path, **options):
        original_write(writer, path, **options)
        if f"/{table}/" in f"{path}/":
            raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        yield


@pytest.mark.parametrize(
    ("name", "source", "stops"),
    [
        ("stream_product_nutrients", "food_nutrient", ["food_nutrients"]),
        ("stream_curate_products", "branded_food", ["curated_products"]),
        ("stream_group_shares", "branded_food", ["group_totals"]),
        (
            "stream_daily_revisions",
            "nutrient_revisions",
            ["seen_revisions", "daily_revisions"],
        ),
        (
            "stream_revised_nutrients",
            "nutrient_revisions",
            ["analysed_measurements", "product_nutrients", "measurement_versions"],
        ),
    ],
)
def test_stream_processes_rows_exactly_once(spark, tmp_path, name, source, stops):
    tables = edge_case_catalogue()
    first_batch, *later_batches = (tables[source][start::3] for start in range(3))
    data_dir = write_tables(tmp_path / "in", tables | {source: first_batch})

    def run_job():
        return discover_jobs()[name](
            spark, data_dir, str(tmp_path / "out"), files_per_batch=1
        )

    sql = getattr(final_results_sql, name.upper())
    assert_matches_sql(run_job(), data_dir, sql)
    for batch in later_batches:
        add_file(data_dir, source, batch)
    for table in stops:
        with stopping_at(table):
            run_job()
    assert_matches_sql(run_job(), data_dir, sql)
    assert_matches_sql(run_job(), data_dir, sql)


def test_batch_committed_before_failure_is_not_double_counted(spark, ten_dir, tmp_path):
    original_append = StoredTable.append

    def append_and_fail(table, df):
        original_append(table, df)
        raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(StoredTable, "append", append_and_fail)
        stream_group_shares(spark, ten_dir, str(tmp_path))
    shares_df = stream_group_shares(spark, ten_dir, str(tmp_path))
    assert_matches_sql(shares_df, ten_dir, final_results_sql.STREAM_GROUP_SHARES)


def test_resumed_stream_scores_with_original_model(spark, tmp_path):
    tables = edge_case_catalogue()
    output_dir = str(tmp_path / "out")
    products = tables["branded_food"]
    data_dir = write_tables(tmp_path / "in", tables | {"branded_food": products[:200]})
    stream_score_groups(spark, data_dir, output_dir)
    add_file(data_dir, "branded_food", products[200:])
    result_df = stream_score_groups(spark, data_dir, output_dir)
    model = StoredTable(spark, f"{output_dir}/models/streaming_bayes")
    assert model.version() == 1
    model_sql = (
        f"FROM read_parquet('{model.folder()}/*.parquet') SELECT *, rows AS products"
    )
    sql = final_results_sql.STREAM_SCORE_GROUPS.replace(
        final_results_sql.BAYES_GROUP_MODEL, model_sql
    )
    assert_matches_sql(result_df, data_dir, sql)


def test_upsert_handles_failures_reruns_and_out_of_order_revisions(spark, tmp_path):
    tables = edge_case_catalogue()
    output_dir = str(tmp_path / "out")
    newest_first = sorted(
        tables["nutrient_revisions"], key=lambda r: r["revised_at"], reverse=True
    )
    data_dir = write_tables(
        tmp_path / "in", tables | {"nutrient_revisions": newest_first[:400]}
    )
    revisions.upsert_measurements(spark, data_dir, output_dir)
    add_file(data_dir, "nutrient_revisions", newest_first[400:])
    with stopping_at("measurements"):
        revisions.upsert_measurements(spark, data_dir, output_dir)
    for _ in range(2):
        merged_df = revisions.upsert_measurements(spark, data_dir, output_dir)
        assert_matches_sql(merged_df, data_dir, revisions_sql.UPSERT_MEASUREMENTS)
    assert StoredTable(spark, f"{output_dir}/measurements").version() == 3


def test_refresh_updates_median_and_recovers_from_failure(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", ten_products())
    output_dir = str(tmp_path / "out")
    table = StoredTable(spark, f"{output_dir}/catalogue", key="fdc_id")
    revisions.refresh_catalogue(spark, data_dir, output_dir)
    corrections = [
        make_revision(1, 900, 5, ENERGY, 800.0),
        make_revision(2, 901, 2, ENERGY, None),
    ]
    add_file(data_dir, "nutrient_revisions", corrections)
    with stopping_at("catalogue"):
        revisions.refresh_catalogue(spark, data_dir, output_dir)
    assert_matches_sql(table.read(), data_dir, CURATE_CATALOGUE)

    report = sorted(revisions.refresh_catalogue(spark, data_dir, output_dir).collect())
    assert [row[:4] for row in report[:4]] == [
        (1, "kept", "HIGH", "LOW"),
        (2, "removed", "LOW", None),
        (3, "kept", "LOW", "LOW"),
        (5, "added", None, "HIGH"),
    ]
    # The upsert is the last write, so a rerun also covers recovery from a failure just after it.
    assert (
        sorted(revisions.refresh_catalogue(spark, data_dir, output_dir).collect())
        == report
    )
    assert table.version() == 2
    assert_matches_sql(table.read(), data_dir, revisions_sql.REVISED_CATALOGUE)


def test_failed_analysis_resumes_on_next_run(spark, small_dir, tmp_path):
    with stopping_at("sweep_sugar_fiber_clusters"):
        analysis.run_full_analysis(spark, small_dir, str(tmp_path))
    counts = dict(analysis.run_full_analysis(spark, small_dir, str(tmp_path)).collect())
    assert counts == {
        "curate_catalogue": run_sql(small_dir, CURATE_CATALOGUE).num_rows,
        "profile_catalogue": run_sql(small_dir, PROFILE_CATALOGUE).num_rows,
        "export_model_table": run_sql(small_dir, EXPORT_MODEL_TABLE).num_rows,
        "compare_calorie_classifiers": 18,
        "compare_group_classifiers": 10,
        "sweep_sugar_fiber_clusters": 14,
        "sweep_macro_clusters": 65,
    }
    tables = {name: StoredTable(spark, f"{tmp_path}/{name}") for name in counts}
    assert {table.version() for table in tables.values()} == {1}
    assert_matches_sql(tables["curate_catalogue"].read(), small_dir, CURATE_CATALOGUE)
    assert_matches_sql(tables["profile_catalogue"].read(), small_dir, PROFILE_CATALOGUE)
    exported_df = read_export(spark, f"{tmp_path}/export_model_table", MODEL_TABLE)
    assert_matches_sql(exported_df, small_dir, EXPORT_MODEL_TABLE)


def test_completed_analysis_is_recomputed_even_with_empty_input(
    spark, empty_dir, tmp_path
):
    for version in (1, 2):
        counts = dict(
            analysis.run_full_analysis(spark, empty_dir, str(tmp_path)).collect()
        )
        assert list(counts.values()) == [0] * 7
        assert {
            StoredTable(spark, f"{tmp_path}/{name}").version() for name in counts
        } == {version}


def test_analysis_validates_input_schema_before_writing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", ten_products())
    food_path = tmp_path / "in" / "food.parquet" / "part-000.parquet"
    pq.write_table(pq.read_table(food_path).drop_columns("data_type"), food_path)
    with pytest.raises(ValueError, match=r"food\.data_type"):
        analysis.run_full_analysis(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_refresh_joins_descriptions_only_for_changed_products(
    spark, tmp_path, monkeypatch
):
    tables = ten_products() | {
        "nutrient_revisions": [make_revision(1, 900, 2, ENERGY, 42.0)]
    }
    data_dir = write_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    joined_ids = []
    with_descriptions = catalogue.with_descriptions

    def with_descriptions_spy(products, food):
        joined_ids.append({row.fdc_id for row in products.collect()})
        return with_descriptions(products, food)

    monkeypatch.setattr(catalogue, "with_descriptions", with_descriptions_spy)
    revisions.refresh_catalogue(spark, data_dir, output_dir)
    assert joined_ids[-1] == {2}
    table = StoredTable(spark, f"{output_dir}/catalogue", key="fdc_id")
    assert_matches_sql(table.read(), data_dir, revisions_sql.REVISED_CATALOGUE)
    measurements_dir = StoredTable(
        spark, f"{output_dir}/analysed_measurements"
    ).folder()
    assert (
        spark.read.parquet(measurements_dir).columns
        == "id fdc_id nutrient_id amount shard".split()
    )


def test_large_refresh_stores_all_product_columns(
    spark, odd_dir, tmp_path, as_if_large
):
    revisions.refresh_catalogue(spark, odd_dir, str(tmp_path))
    table = StoredTable(spark, f"{tmp_path}/catalogue", key="fdc_id")
    assert_matches_sql(table.read(), odd_dir, revisions_sql.REVISED_CATALOGUE)
