"""One local Spark session for all tests, and the folders of the sample tables."""

import os

import pytest

from larderlab.runtime import build_session
from tests.catalogues import identical_products, edge_case_catalogue, ten_products
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A join that turns into a cross product fails the test that plans it.
            "spark.sql.crossJoin.enabled": "false",
            # Far from UTC, so that a result which depends on the session's zone shows up.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """A catalogue of 500 products."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """A catalogue of 5,000 products."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A catalogue full of gaps, repeats, hot keys and impossible values."""
    return write_tables(tmp_path_factory.mktemp("odd"), edge_case_catalogue())


@pytest.fixture(scope="session")
def ten_dir(tmp_path_factory):
    """Ten products whose curation can be followed by hand."""
    return write_tables(tmp_path_factory.mktemp("ten"), ten_products())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """All input tables, without rows."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def identical_dir(tmp_path_factory):
    """Twelve products that are one point, of one group and one class."""
    return write_tables(tmp_path_factory.mktemp("identical"), identical_products(12))


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower every size bound, so that small tables take the paths that are meant for huge ones."""
    bounds = {
        "operators.blocks.FAN_IN": 2,
        "operators.cells.LEVELS_PER_STEP": 2,
        "operators.joins.BROADCAST_ROWS": 3,
        "operators.joins.ROWS_PER_SHARD": 40,
        "operators.neighbours.CELL_ROWS": 1,
        "operators.ranking.LEAST_SLICE_ROWS": 50,
        "operators.reshape.LITERAL_IDS": 2,
        "operators.sampling.SORTED_TICKETS": 1,
        "runtime.ROWS_PER_TASK": 300,
        "sources.shards.NEIGHBOURING_IDS": 4,
        "sources.shards.ROWS_PER_SHARD": 1000,
    }
    for name, bound in bounds.items():
        monkeypatch.setattr(f"larderlab.{name}", bound)


@pytest.fixture
def without_automatic_broadcasts(spark):
    """Plan joins as Spark would if no table looked small."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
