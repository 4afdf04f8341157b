"""Helpers for comparing Spark results with SQL definitions executed in DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barlake.schemas import TABLE_SCHEMAS
from barlake.sql_definitions import expand_includes


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Expand any included definitions and run the statement on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(expand_includes(statement)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_values_match(actual[name], expected[name]))
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first in "
            f"{actual.take(mismatches[:1]).to_pylist()} against "
            f"{expected.take(mismatches[:1]).to_pylist()}"
        )


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return both_null | np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-12
        )
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = pa.table(
        [_normalise_column(column) for column in table.columns], table.column_names
    )
    sort_keys = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _normalise_column(column: pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    if pa.types.is_list(column.type):
        return pa.array([repr(items) for items in column.to_pylist()], pa.string())
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us", "UTC"))
    return column
