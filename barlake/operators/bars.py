"""Deduplicate bronze records to one bar per symbol and trade date.

Bronze holds each bar once per fetch, and the benchmark once per feed as well. Deduplication uses
an aggregation, so map-side partial aggregation reduces the rows before the shuffle. The result has
at most one bar per symbol and calendar day, so later steps can window by symbol without data skew.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lag, lead, struct, when

from barlake.functions.arithmetic import relative_change
from barlake.functions.times import as_utc_date
from barlake.operators.packed_bars import best_rows_packed
from barlake.schemas import BAR_KEY, REQUIRED_BRONZE_COLUMNS
from barlake.sources.tables import Tables

# Larger one-day moves are treated as bad ticks or stock splits and excluded from returns.
MAX_DAILY_RETURN = 0.4


def with_trade_date(bronze_df: DataFrame) -> DataFrame:
    """Convert ``date`` to a UTC date and rename it to ``trade_date``."""
    return bronze_df.withColumn(
        "date", as_utc_date(bronze_df, "date")
    ).withColumnRenamed("date", "trade_date")


def union_deliveries(*bronze_dfs: DataFrame) -> DataFrame:
    """Union bronze rows from multiple writers, casting to silver's UTC date and double volume."""
    return reduce(
        DataFrame.unionByName,
        (
            df.withColumns(
                {
                    "date": as_utc_date(df, "date"),
                    "volume": col("volume").cast("double"),
                }
            ).select(*REQUIRED_BRONZE_COLUMNS)
            for df in bronze_dfs
        ),
    )


def is_complete() -> Column:
    """Return a predicate that is true when both ``close`` and ``volume`` are non-null."""
    return col("close").isNotNull() & col("volume").isNotNull()


def dedup_priority(*tie_breakers: str) -> Column:
    """Build a ranking struct whose maximum identifies the row to keep for a bar.

    Complete rows rank above incomplete ones regardless of age. Ties are broken by the latest
    ingestion timestamp, then the highest close, volume and ``tie_breakers``. Nulls rank lowest.
    """
    complete = is_complete().alias("complete")
    return struct(complete, "ingestion_timestamp", "close", "volume", *tie_breakers)


def best_rows(
    rows: DataFrame,
    keys: Sequence[str] = tuple(BAR_KEY),
    tie_breakers: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the top-priority row per ``keys``, with its ``tie_breakers`` and any ``aggregates``."""
    value_columns = ["close", "volume", "ingestion_timestamp", *tie_breakers]
    aggregated_df = rows.groupBy(*keys).agg(
        F.max(dedup_priority(*tie_breakers)).alias("best"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated_df.select(
        *keys, *(f"best.{name}" for name in value_columns), *aggregates
    )


def select_best_bars(
    bronze_df: DataFrame, tie_breakers: Sequence[str] = (), packed: bool = False
) -> DataFrame:
    """Deduplicate bronze rows by symbol and trade date, grouping null keys like any other value.

    ``packed`` returns the same rows and is faster when a bar's duplicates span multiple files.
    """
    choose = best_rows_packed if packed else best_rows
    return choose(with_trade_date(bronze_df), tie_breakers=tie_breakers)


def drop_null_keys(rows: DataFrame) -> DataFrame:
    """Drop rows with a null symbol or trade date."""
    return rows.filter(col("symbol").isNotNull() & col("trade_date").isNotNull())


def filter_positive_close(rows: DataFrame) -> DataFrame:
    """Keep rows with non-null keys and a positive close."""
    return drop_null_keys(rows).filter(col("close") > 0)


def symbol_date_window() -> WindowSpec:
    """Return a per-symbol window ordered by date, nulls last. Functions over it share one sort."""
    return Window.partitionBy("symbol").orderBy(asc_nulls_last("trade_date"))


def close_return(rows_back: int = 1, window: WindowSpec | None = None) -> Column:
    """Compute the relative change in ``close`` from the bar ``rows_back`` rows earlier."""
    return relative_change(
        "close", lag("close", rows_back).over(window or symbol_date_window())
    )


def forward_return(rows_ahead: int) -> Column:
    """Compute the return over the next ``rows_ahead`` bars; null unless both closes are positive."""
    future_close = lead("close", rows_ahead).over(symbol_date_window())
    return when(
        (col("close") > 0) & (future_close > 0), relative_change(future_close, "close")
    )


def daily_returns(
    bronze_df: DataFrame, max_abs_return: float = MAX_DAILY_RETURN
) -> DataFrame:
    """Compute returns between consecutive positive closes, dropping any beyond ``max_abs_return``."""
    bars_df = filter_positive_close(select_best_bars(bronze_df))
    returns_df = bars_df.select(*BAR_KEY, close_return().alias("daily_return"))
    return returns_df.filter(F.abs("daily_return") <= max_abs_return)


def best_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table and return the top-priority row for each bar.

    Ingestion runs fetch overlapping dates, so all price computations start from these bars.
    """
    return select_best_bars(Tables(spark, data_dir).bronze)
