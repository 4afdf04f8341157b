"""Coverage checks of bronze against the watchlist and calendars: missing, stale or unlisted data."""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    first,
    get,
    isnotnull,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    translate,
    try_element_at,
    when,
)

from barlake.operators.bars import drop_null_keys, select_best_bars
from barlake.operators.calendars import ingestion_days, latest_trade_date, with_sessions
from barlake.sources.tables import Tables

# Space, tab, line feed, carriage return and no-break space.
_WHITESPACE_CHARS = " \t\n\r\u00a0"


def find_missed_deliveries(bronze: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the watchlist symbols missing on each ingestion day, with consecutive days missed."""
    deliveries = bronze.select("symbol", "ingestion_date").distinct()
    listed = watchlist.join(
        _collect_days_per_symbol(deliveries, "ingestion_date"), "symbol", "left"
    )
    missing_days = _find_missing_days(
        listed.withColumn("expected", ingestion_days(bronze))
    )
    return missing_days.select(
        col("day").alias("ingestion_date"),
        "symbol",
        "market",
        col("last_present").alias("last_delivered"),
        col("streak").cast("bigint").alias("days_missing"),
    )


def find_session_gaps(
    bronze: DataFrame, watchlist: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return ranges of consecutive sessions with no close within each watchlist symbol's history.

    Feature windows are row-based, so each gap silently extends their lookback period.
    """
    close_dates = (
        bronze.dropna(subset=["date", "close"]).select("symbol", "date").distinct()
    )
    listed = with_sessions(
        watchlist.join(_collect_days_per_symbol(close_dates, "date"), "symbol"),
        sessions,
    )
    first_date = get("present", 0)
    last_date = try_element_at("present", lit(-1))
    expected_sessions = F.filter(
        "sessions", lambda session: session.between(first_date, last_date)
    )
    return (
        _find_missing_days(listed.withColumn("expected", expected_sessions))
        .groupBy("symbol", "market", "last_present")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            count("*").alias("missing_sessions"),
        )
        .drop("last_present")
    )


def assess_freshness(
    bronze: DataFrame,
    watchlist: DataFrame,
    sessions: DataFrame,
    stale_sessions: int = 3,
    frozen_bars: int = 7,
) -> DataFrame:
    """Classify each watchlist symbol as NO_DATA, STALE, FROZEN or FRESH.

    A snapshot uses a symbol's latest bar even if it is old or its price is unchanged, so the
    ranking alone does not show that an asset has stopped trading.
    """
    bars = drop_null_keys(select_best_bars(bronze)).dropna(subset="close")
    recency_window = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    differs_from_latest = col("close") != first("close").over(recency_window)
    newer_bar_count = row_number().over(recency_window) - 1
    symbol_stats = (
        bars.withColumn("flat_since", when(differs_from_latest, newer_bar_count))
        .groupBy("symbol")
        .agg(
            F.max("trade_date").alias("last_trade_date"),
            coalesce(F.min("flat_since"), count("*")).alias("flat_bars"),
        )
    )
    listed = with_sessions(watchlist.join(symbol_stats, "symbol", "left"), sessions)
    last_date = col("last_trade_date")
    missed_sessions = F.filter(
        "sessions", lambda session: (session > last_date) & (session <= col("today"))
    )
    status = (
        when(last_date.isNull(), "NO_DATA")
        .when(col("sessions_behind") >= stale_sessions, "STALE")
        .when(col("flat_bars") >= frozen_bars, "FROZEN")
        .otherwise("FRESH")
    )
    return (
        listed.withColumn("today", latest_trade_date(bronze))
        .withColumn(
            "sessions_behind",
            when(last_date.isNotNull(), size(missed_sessions).cast("bigint")),
        )
        .select(
            "symbol", status.alias("status"), last_date, "sessions_behind", "flat_bars"
        )
    )


def find_unlisted_symbols(bronze: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return symbols not on the watchlist, suggesting a match that ignores case and padding."""
    symbol_stats = (
        bronze.filter(isnotnull("symbol"))
        .groupBy("symbol")
        .agg(
            count("*").alias("row_count"),
            F.min("ingestion_date").alias("first_seen"),
            F.max("ingestion_date").alias("last_seen"),
        )
    )
    suggestions = watchlist.groupBy(_normalised_symbol()).agg(
        F.min("symbol").alias("suggested_symbol")
    )
    return (
        symbol_stats.join(watchlist, "symbol", "left_anti")
        .select("*", _normalised_symbol())
        .join(suggestions, "plain_symbol", "left")
        .select("symbol", "suggested_symbol", "row_count", "first_seen", "last_seen")
    )


def missing_assets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist symbols missing from each ingestion day of the bronze table.

    The number of consecutive days missed distinguishes a failed download from a discontinued symbol.
    """
    tables = Tables(spark, data_dir)
    return find_missed_deliveries(tables.bronze, tables.watchlist)


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each watchlist symbol's history in the bronze table.

    Features that span a gap cover more days than their nominal window length.
    """
    tables = Tables(spark, data_dir)
    return find_session_gaps(tables.bronze, tables.watchlist, tables.sessions)


def stale_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freshness status of each watchlist symbol in the bronze table.

    Stale and frozen assets are not removed from the ranking automatically.
    """
    tables = Tables(spark, data_dir)
    return assess_freshness(tables.bronze, tables.watchlist, tables.sessions)


def unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols in the bronze table that are not on the watchlist.

    A misspelt symbol splits an asset's history in two and is ranked as a separate asset.
    """
    tables = Tables(spark, data_dir)
    return find_unlisted_symbols(tables.bronze, tables.watchlist)


def _collect_days_per_symbol(distinct_days: DataFrame, date_col: str) -> DataFrame:
    return distinct_days.groupBy("symbol").agg(
        sort_array(collect_list(date_col)).alias("present")
    )


def _find_missing_days(symbols: DataFrame) -> DataFrame:
    """Return one row per ``day`` in a symbol's ascending ``expected`` array but not in ``present``.

    ``streak`` is the running count of consecutive expected days missed, and ``last_present`` is
    the expected day before the gap. Only the missing days are exploded into rows.
    """
    missing = array_except("expected", coalesce("present", array()))
    position = array_position("expected", col("day")).cast("int")
    missing_days = symbols.select(
        "*", posexplode(missing).alias("missed_before", "day")
    ).select(
        "symbol",
        "market",
        "day",
        get("expected", position - 2).alias("day_before"),
        (position - col("missed_before")).alias("outage"),
    )
    gap_window = Window.partitionBy("symbol", "outage").orderBy("day")
    return missing_days.withColumns(
        {
            "streak": row_number().over(gap_window),
            "last_present": first("day_before").over(gap_window),
        }
    )


def _normalised_symbol() -> Column:
    trimmed = btrim("symbol", lit(_WHITESPACE_CHARS))
    uppercased = translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    return uppercased.alias("plain_symbol")
