"""Factory fixtures that build inputs for operators and queries."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import SCHEMAS, table

pytest.register_assert_rewrite("tests.llm.tokens")


@pytest.fixture
def frame(spark):
    """Create a DataFrame for a table (``documents`` by default) with conflicting extra columns."""
    return lambda rows, name="documents": spark.createDataFrame(table(name, rows))


@pytest.fixture
def corpus(tmp_path):
    """Write the corpus tables and return their directory; unspecified tables are empty."""

    def write_corpus(**rows_by_table):
        for name in SCHEMAS:
            pq.write_table(
                table(name, rows_by_table.get(name, [])), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_corpus
