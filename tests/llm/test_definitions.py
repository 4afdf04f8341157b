"""Tests that corpus queries match their SQL definitions, where one exists."""

import duckdb
import pytest

from barlake.llm.decontamination import benchmark_contamination
from barlake.llm.near_duplicates import near_duplicate_groups
from barlake.llm.vector_search import embedding_neighbours
from barlake.sql_definitions import load_sql_definition
from tests.comparison import assert_same_rows
from tests.llm.corpora import SCHEMAS


@pytest.mark.parametrize(
    "query", [benchmark_contamination, near_duplicate_groups, embedding_neighbours]
)
def test_query_matches_sql_definition(spark, market_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{market_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(load_sql_definition(query.__name__)).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(query(spark, market_dir), expected)
