"""Fixtures for the shared SparkSession, an empty lake and the input datasets."""

import os

import pytest

from barlake.session import get_or_create_session
from barlake.sources.lake import Lake
from tests.awkward_tables import build_edge_case_tables
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.comparison")

_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        # Allow one failure per task so that tests can exercise task retries.
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            # Use several partitions even for tiny data, so that rows are shuffled across tasks.
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # The remaining settings only speed up the many small jobs.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    """An empty lake whose path needs escaping in glob patterns, URIs and SQL."""
    return Lake(spark, str(tmp_path / "team's lake [1]"))


@pytest.fixture
def run(spark, tmp_path):
    """A function that runs a query on input tables containing only the given rows."""
    return lambda query, **rows_by_table: query(
        spark, write_tables(tmp_path, **rows_by_table)
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Realistic tables with a dozen symbols."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def market_dir():
    """Realistic tables with a hundred symbols, enough to evaluate a model or an estimate."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with nulls, ties, duplicates and extreme values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
