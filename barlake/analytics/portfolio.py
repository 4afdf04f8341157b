"""Backtest the returns and turnover of a portfolio of top-ranked assets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dense_rank,
    isnotnull,
    lag,
    lit,
    product,
    row_number,
    zeroifnull,
)

from barlake.functions.scoring import score_final, score_order
from barlake.maintenance.repair import repair_closes
from barlake.operators.bars import forward_return
from barlake.operators.features import add_features
from barlake.operators.joins import broadcast_if_small
from barlake.sources.tables import Tables


def compute_session_features(
    closes: DataFrame, watchlist: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute features for watchlist assets from trading-day closes only, retaining ``market``.

    Sources sometimes send bars for market holidays, when no trading was possible.
    """
    calendar = sessions.select("market", col("session_date").alias("trade_date"))
    watchlist_bars = closes.join(watchlist.select("symbol", "market"), "symbol")
    session_bars = watchlist_bars.join(
        broadcast_if_small(calendar), calendar.columns, "left_semi"
    )
    # The score does not use volume, so a placeholder is enough.
    return add_features(session_bars.withColumn("volume", lit(0)), keep=["market"])


def backtest_portfolio(
    features: DataFrame, places: int = 20, swap_cost: float = 0.002
) -> DataFrame:
    """Backtest an equal-weight portfolio of each market's top ``places`` assets, rebalanced daily.

    ``turnover`` is the fraction of holdings that are new since the market's previous trade date.
    Each new holding incurs a transaction cost of ``swap_cost`` times its weight. A holding earns
    its uncapped next-bar return, or zero if there is none. ``equity`` compounds net returns from
    a base of 100.
    """
    holdings = _select_top_assets(features, places)
    market_window = Window.partitionBy("market").orderBy("trade_date")
    last_held_day = lag("day").over(
        Window.partitionBy("market", "symbol").orderBy("day")
    )
    # Partitions stay small: each market now has at most ``places`` rows per date.
    return (
        holdings.withColumn("day", dense_rank().over(market_window))
        .withColumn("is_new", ~last_held_day.eqNullSafe(col("day") - 1))
        .groupBy("market", "trade_date")
        .agg(
            count("*").alias("holdings"),
            avg(col("is_new").cast("double")).alias("turnover"),
            avg(zeroifnull("next_return")).alias("gross_return"),
        )
        .withColumn("net_return", col("gross_return") - swap_cost * col("turnover"))
        .withColumn("equity", 100 * product(1 + col("net_return")).over(market_window))
    )


def top_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each market's top 20 assets over all bronze sessions, using repaired closes."""
    tables = Tables(spark, data_dir)
    closes = repair_closes(tables.bronze, tables.legacy_bronze)
    return backtest_portfolio(
        compute_session_features(closes, tables.watchlist, tables.sessions)
    )


def _select_top_assets(features: DataFrame, places: int) -> DataFrame:
    """Select the top ``places`` assets per market and trade date.

    Bars need a positive close and a 30-bar return to qualify. Selection ignores the next bar.
    """
    rank_window = Window.partitionBy("market", "trade_date").orderBy(*score_order())
    return (
        features.withColumns(
            {"score_final": score_final(), "next_return": forward_return(1)}
        )
        .filter((col("close") > 0) & isnotnull("return_30d"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
    )
