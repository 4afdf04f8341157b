"""Helpers for building input rows. All data built with them is synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barlake.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(number: int) -> date:
    """Return the date ``number`` days after Monday, 1 June 2026."""
    return date(2026, 6, 1) + timedelta(days=number)


def night(number: int, **timedelta_kwargs: float) -> datetime:
    """Return 23:00 UTC on ``day(number)``, plus an optional ``timedelta`` offset."""
    return datetime(2026, 6, 1, 23, tzinfo=UTC) + timedelta(
        days=number, **timedelta_kwargs
    )


def bronze_row(symbol, dated, close=10.0, volume=100, at=None, **overrides) -> dict:
    """Build a bronze row."""
    at = at or night(0)
    row = {"symbol": symbol, "date": dated, "close": close, "volume": volume}
    return {**row, "ingestion_timestamp": at, "ingestion_date": at.date(), **overrides}


def history(
    symbol, closes: Iterable[float | None], first_day: int = 0, **overrides
) -> list[dict]:
    """Build bronze rows for consecutive days."""
    return [
        bronze_row(symbol, day(n), close, **overrides)
        for n, close in enumerate(closes, first_day)
    ]


def snapshot_row(symbol="A", dated=0, filed=0, **features) -> dict:
    """Build a silver row; features default to null."""
    return {
        "symbol": symbol,
        "trade_date": day(dated),
        "ingestion_date": day(filed),
        **features,
    }


def download_row(number: int, body: str | None, symbol: str = "A", **overrides) -> dict:
    """Build a ``price_downloads`` row."""
    row = {
        "download_id": number,
        "symbol": symbol,
        "fetched_at": night(29),
        "header_lines": 1,
    }
    return {**row, "body": body, **overrides}


def report(path, layer: str, at: datetime, body: dict | str, feed_id: int = 1) -> dict:
    """Build a ``run_reports`` row."""
    row = {
        "report_path": str(path),
        "feed_id": feed_id,
        "layer": layer,
        "started_at": at,
    }
    return {
        **row,
        "body": body if isinstance(body, str) else json.dumps(body, indent=2),
    }


def watchlist_rows(
    *symbols: str, market: str = "NX", feed_id: int | None = 1
) -> list[dict]:
    """Build one watchlist row per symbol."""
    return [
        {"symbol": symbol, "market": market, "feed_id": feed_id} for symbol in symbols
    ]


def weekdays(first_day: int, last_day: int, market: str = "NX") -> list[dict]:
    """Build session calendar rows for every weekday in the inclusive range."""
    days = map(day, range(first_day, last_day + 1))
    return [{"market": market, "session_date": d} for d in days if d.weekday() < 5]


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Create an Arrow table with an input table's schema; omitted columns are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(n, _ARROW_TYPES[dtype]) for n, dtype in columns])
    )


def make_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_returns_df(spark: SparkSession, returns: np.ndarray) -> DataFrame:
    """Unpivot a symbol-by-day matrix of returns, skipping NaNs. Symbols are numbered from S000."""
    assets, days = np.nonzero(~np.isnan(returns))
    columns = {
        "symbol": [f"S{asset:03d}" for asset in assets],
        "trade_date": [day(day_offset) for day_offset in days.tolist()],
        "daily_return": returns[assets, days],
    }
    return spark.createDataFrame(pa.table(columns))


def write_tables(data_dir: Path, **rows: Sequence[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(rows: DataFrame, *columns: str, by: Sequence[str] = ()) -> list:
    """Collect ``columns`` as a list of values or tuples, sorted by ``by`` and then ``columns``."""
    table = rows.orderBy(*by, *columns).select(*columns).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return (
        column_values[0]
        if len(columns) == 1
        else list(zip(*column_values, strict=True))
    )
