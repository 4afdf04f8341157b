"""Plan which trading sessions to refetch.

Fetching months of history for every symbol each night fills bronze with duplicates and still leaves
older gaps. This plan lists only the date ranges for which the lake has no valid bar.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    posexplode,
    row_number,
    when,
)

from barlake.maintenance.splits import find_restatements
from barlake.operators.bars import (
    union_deliveries,
    drop_null_keys,
    is_complete,
    with_trade_date,
)
from barlake.operators.calendars import latest_trade_date, with_sessions
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables


def plan_refetch(
    bronze: DataFrame,
    legacy: DataFrame,
    watchlist: DataFrame,
    sessions: DataFrame,
    first_load_months: int = 6,
) -> DataFrame:
    """Return the session ranges to fetch for each watchlist symbol, up to the lake's latest date.

    ``reason`` is MISSING for sessions without a bar, INCOMPLETE if close or volume never arrived,
    and RESTATED for bars last delivered before a split. A symbol's history starts at its first bar,
    or ``first_load_months`` ago if it has none. Both bronze and legacy bars are included; a bar
    with a null ingestion time is treated as older than any split.
    """
    all_deliveries = union_deliveries(bronze, legacy)
    deliveries = drop_null_keys(with_trade_date(all_deliveries))
    bars = deliveries.groupBy(*BAR_KEY).agg(
        bool_or(is_complete()).alias("is_complete"),
        F.max(when(is_complete(), col("ingestion_timestamp"))).alias("completed_at"),
    )
    start_dates = deliveries.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date")
    )
    restated_at = F.max("ingestion_timestamp").alias("restated_at")
    restatements = find_restatements(bronze).groupBy("symbol").agg(restated_at)
    symbols = watchlist.join(start_dates, "symbol", "left").join(
        restatements, "symbol", "left"
    )
    symbols = with_sessions(symbols, sessions).withColumn(
        "today", latest_trade_date(all_deliveries)
    )

    start = coalesce("first_date", add_months("today", -first_load_months))
    expected_dates = F.filter(
        "sessions", lambda session: session.between(start, col("today"))
    )
    expected = symbols.select(
        "symbol", "restated_at", posexplode(expected_dates).alias("nth", "trade_date")
    )
    is_stale = col("completed_at") < col("restated_at")
    reason = (
        when(isnull("is_complete"), "MISSING")
        .when(~col("is_complete"), "INCOMPLETE")
        .when(coalesce(is_stale, isnotnull("restated_at")), "RESTATED")
    )
    session_status = expected.join(bars, BAR_KEY, "left").withColumn("reason", reason)
    return _group_consecutive_sessions(session_status.filter(isnotnull("reason")))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the downloads needed to complete the watchlist's history across both bronze tables."""
    tables = Tables(spark, data_dir)
    return plan_refetch(
        tables.bronze, tables.legacy_bronze, tables.watchlist, tables.sessions
    )


def _group_consecutive_sessions(sessions: DataFrame) -> DataFrame:
    reason_window = Window.partitionBy("symbol", "reason").orderBy("nth")
    return (
        sessions.withColumn("stretch", col("nth") - row_number().over(reason_window))
        .groupBy("symbol", "reason", "stretch")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            count("*").alias("sessions"),
        )
        .drop("stretch")
    )
