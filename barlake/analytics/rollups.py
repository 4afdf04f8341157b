"""Aggregations of daily bars by asset, week, month and market."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    max_by,
    median,
    min_by,
    product,
    stddev_samp,
    struct,
    trunc,
    try_sum,
    when,
)

from barlake.functions.arithmetic import relative_change
from barlake.operators.bars import (
    symbol_date_window,
    close_return,
    daily_returns,
    drop_null_keys,
    filter_positive_close,
    select_best_bars,
)
from barlake.sources.tables import Tables

PERIODS = ["WEEK", "MONTH"]


def profile_assets(bronze: DataFrame) -> DataFrame:
    """Compute each asset's date range, total return, volatility, max drawdown and median volume.

    Only positive closes are included. Drawdown is measured from the running maximum close.
    """
    bars = filter_positive_close(select_best_bars(bronze)).withColumns(
        {
            "daily_return": close_return(),
            "drawdown": 1 - col("close") / F.max("close").over(symbol_date_window()),
        }
    )
    first_close = min_by("close", "trade_date")
    last_close = max_by("close", "trade_date")
    trough_sort_key = struct(-col("drawdown"), "trade_date")
    return bars.groupBy("symbol").agg(
        count("*").alias("bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        last_close.alias("last_close"),
        relative_change(last_close, first_close).alias("total_return"),
        stddev_samp("daily_return").alias("daily_volatility"),
        F.max("drawdown").alias("max_drawdown"),
        F.min(trough_sort_key)["trade_date"].alias("trough_date"),
        median("volume").alias("median_volume"),
    )


def roll_up_periods(bronze: DataFrame) -> DataFrame:
    """Resample daily bars to weekly and monthly OHLCV bars with returns, ignoring nulls."""
    bars = drop_null_keys(
        select_best_bars(bronze, tie_breakers=["open", "high", "low"])
    )
    periods = (
        struct(
            lit(period).alias("period"),
            trunc("trade_date", period).alias("period_start"),
        )
        for period in PERIODS
    )
    period_window = Window.partitionBy("symbol", "period").orderBy("period_start")
    return (
        bars.repartition("symbol")
        .select("*", inline(array(*periods)))
        .groupBy("symbol", "period", "period_start")
        .agg(
            count("*").alias("bars"),
            min_by("open", _trade_date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", _trade_date_if_not_null("close")).alias("close"),
            try_sum("volume").alias("volume"),
        )
        .withColumn("period_return", close_return(1, period_window))
    )


def measure_breadth(returns: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute advancers, decliners and a base-100 equal-weight index per market and trade date."""
    daily_return = col("daily_return")
    daily_stats = (
        returns.join(watchlist, "symbol")
        .groupBy("market", "trade_date")
        .agg(
            count("*").alias("assets"),
            count_if(daily_return > 0).alias("advancers"),
            count_if(daily_return < 0).alias("decliners"),
            count_if(daily_return == 0).alias("unchanged"),
            avg(daily_return).alias("mean_return"),
            stddev_samp(daily_return).alias("dispersion"),
        )
    )
    market_window = Window.partitionBy("market").orderBy("trade_date")
    return daily_stats.withColumn(
        "index_level", 100 * product(1 + col("mean_return")).over(market_window)
    )


def asset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard summary for every asset in the bronze table.

    One row per asset provides its key statistics without scanning its history.
    """
    return profile_assets(Tables(spark, data_dir).bronze)


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly and monthly bars from the bronze table.

    Intended for long-range charts, where daily bars are too dense and noisy.
    """
    return roll_up_periods(Tables(spark, data_dir).bronze)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily breadth of each market on the watchlist.

    Shows whether a day's move was market-wide or driven by a few assets.
    """
    tables = Tables(spark, data_dir)
    return measure_breadth(daily_returns(tables.bronze), tables.watchlist)


def _trade_date_if_not_null(column_name: str) -> Column:
    return when(isnotnull(column_name), col("trade_date"))
