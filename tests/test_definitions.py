"""Tests that each query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import barlake
from barlake.plans.stage import DURATION, StageFailed
from barlake.queries import table_queries
from barlake.sql_definitions import load_sql_definition
from tests.comparison import assert_same_rows, run_sql

QUERIES = table_queries()
SQL_TABLE_NAMES = sorted(
    QUERIES.keys() & {p.stem for p in Path(barlake.__file__).parent.rglob("*.sql")}
)

# These queries run the bronze stage, which must fail when there are no downloads to ingest.
TABLES_REQUIRING_DOWNLOADS = ["bronze_ingest", "daily_lake_run"]

CASES = [
    (name, tables)
    for name in SQL_TABLE_NAMES
    for tables in ("sample_dir", "awkward_dir", "empty_dir")
    if tables != "empty_dir" or name not in TABLES_REQUIRING_DOWNLOADS
]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future per selected test's query, run concurrently as one query leaves cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).drop(DURATION).toArrow()

    tests = (test for test in request.session.items if "outcomes" in test.fixturenames)
    cases = (
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_sql_definition(request, outcomes, name, tables):
    expected = run_sql(load_sql_definition(name), request.getfixturevalue(tables))

    assert_same_rows(outcomes[name, tables].result(), expected)
    assert expected.num_rows or tables != "awkward_dir"


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", TABLES_REQUIRING_DOWNLOADS)
def test_run_fails_without_downloads(outcomes, name, tables):
    with pytest.raises(StageFailed, match="Market data fetching"):
        outcomes[name, tables].result()


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_TABLE_NAMES))
def test_estimates_and_models_return_no_rows_for_empty_input(outcomes, name, tables):
    assert outcomes[name, tables].result().num_rows == 0


def test_unknown_sql_definition_raises_key_error():
    with pytest.raises(KeyError, match="no_such_query"):
        load_sql_definition("no_such_query")
