"""Calendar-aligned prices and features, for cases where missing bars must not shift a series."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    isnotnull,
    last,
    lead,
    least,
    sequence,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from barlake.functions.arithmetic import relative_change, snap_to_price
from barlake.operators.bars import symbol_date_window, drop_null_keys, select_best_bars
from barlake.operators.calendars import latest_trade_date
from barlake.operators.features import feature_history, last_known_close
from barlake.operators.joins import broadcast_if_small
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables


def fill_sessions(
    bronze: DataFrame, watchlist: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Forward-fill each watchlist symbol's close across its market's trading sessions.

    Each bar is exploded into daily rows up to the next bar or the lake's latest date, then
    filtered to trading sessions. Filled rows have volume 0, and no row uses future data.
    """
    bars = drop_null_keys(select_best_bars(bronze)).dropna(subset="close")
    first_session = sessions.agg(F.min("session_date")).scalar()
    last_session = sessions.agg(F.max("session_date")).scalar()
    valid_to = coalesce(date_sub("next_date", 1), latest_trade_date(bronze))
    intervals = (
        bars.withColumn("next_date", lead("trade_date").over(symbol_date_window()))
        .withColumn("first_day", greatest("trade_date", first_session))
        .withColumn("last_day", least(valid_to, last_session))
        .join(watchlist, "symbol")
    )
    dates = when(col("first_day") <= col("last_day"), sequence("first_day", "last_day"))
    is_filled = col("trade_date") < col("session_date")
    return (
        intervals.withColumn("session_date", explode(dates))
        .join(broadcast_if_small(sessions), ["market", "session_date"], "left_semi")
        .select(
            "symbol",
            "session_date",
            col("trade_date").alias("source_date"),
            "close",
            when(is_filled, 0).otherwise(col("volume")).alias("volume"),
            is_filled.alias("is_filled"),
        )
    )


def features_by_calendar(features: DataFrame) -> DataFrame:
    """Compute moving averages, volatility and return over 7 and 30 calendar days instead of bars.

    The return's base price is the latest close that is at least 30 days old, with no maximum age.
    """
    day_window = Window.partitionBy("symbol").orderBy("day")

    def trailing_window(days: int) -> WindowSpec:
        return day_window.rangeBetween(1 - days, Window.currentRow)

    non_null_close = when(isnotnull("close"), struct("trade_date", "close"))
    base_window = day_window.rangeBetween(Window.unboundedPreceding, -30)
    rolling_stats = features.withColumn("day", unix_date("trade_date")).withColumns(
        {
            "price": last_known_close(day_window),
            "weekly_mean": avg("close").over(trailing_window(7)),
            "monthly_mean": avg("close").over(trailing_window(30)),
            "volatility_7_days": stddev_samp("return_1d").over(trailing_window(7)),
            "base": last(non_null_close, ignorenulls=True).over(base_window),
        }
    )
    return rolling_stats.select(
        *BAR_KEY,
        "close",
        snap_to_price(col("weekly_mean"), col("price")).alias("sma_7_days"),
        snap_to_price(col("monthly_mean"), col("price")).alias("sma_30_days"),
        "volatility_7_days",
        col("base.trade_date").alias("base_date"),
        relative_change("close", "base.close").alias("return_30_days"),
    )


def calendar_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the bronze table's watchlist symbols to their markets' trading sessions.

    Valuing or charting several assets together requires a price for each on every session.
    """
    tables = Tables(spark, data_dir)
    return fill_sessions(tables.bronze, tables.watchlist, tables.sessions)


def calendar_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-day features over the full history of the bronze table.

    These compare assets over the same time range, even when some have missing bars.
    """
    return features_by_calendar(feature_history(Tables(spark, data_dir).bronze))
