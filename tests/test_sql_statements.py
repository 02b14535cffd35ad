"""Test each job that has a reference SQL query against it, on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from larderlab.cli import discover_jobs
from larderlab.plans import (
    calorie_models_sql,
    clusters_sql,
    curation_sql,
    group_models_sql,
    profile_sql,
    quality_sql,
    revisions_sql,
    samples_sql,
    similarity_sql,
)
from larderlab.streaming import final_results_sql
from tests.support import assert_matches_sql

SQL_MODULES = (
    curation_sql,
    quality_sql,
    profile_sql,
    samples_sql,
    similarity_sql,
    calorie_models_sql,
    group_models_sql,
    clusters_sql,
    revisions_sql,
    final_results_sql,
)
JOBS = discover_jobs()
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}


def compare(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, STATEMENTS[name])


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def comparisons(spark, request):
    """Run the selected comparisons on one dataset concurrently, as each alone leaves cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(compare, spark, data_dir, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "curate_catalogue",
        "group_box_stats",
        "sample_first_half",
        "train_test_sets",
        "nearest_products",
        "silhouette_manhattan",
        "refresh_catalogue",
        "stream_daily_revisions",
    ],
)
def test_large_data_code_paths_match_reference_sql(spark, odd_dir, as_if_large, name):
    compare(spark, odd_dir, name)
