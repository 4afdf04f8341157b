"""Rankings deduplicated by asset: current ranks, daily rank changes and top movers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, isnotnull, lag, row_number, when

from barlake.functions.scoring import (
    score_columns,
    score_order,
    standing,
    unpack_ranking_columns,
)
from barlake.operators.bars import drop_null_keys, select_best_bars
from barlake.operators.calendars import ingestion_days
from barlake.operators.features import feature_history, get_latest_features
from barlake.operators.numbering import number_rows_overall_and_by_group, number_rows
from barlake.sources.tables import Tables
from barlake.sources.workspace import pin


def rank_current_assets(bronze: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rank each asset by its latest bar, both overall and within its market.

    Assets missing from the watchlist are ranked together under a null market.
    """
    latest = get_latest_features(drop_null_keys(select_best_bars(bronze))).withColumns(
        score_columns()
    )
    assets = latest.join(watchlist, "symbol", "left").select(
        "symbol",
        "market",
        "trade_date",
        "close",
        "return_30d",
        "volatility_7d",
        "trend_signal",
        "score_final",
    )
    return number_rows_overall_and_by_group(
        pin(assets),
        score_order(),
        "rank_position",
        by=["market"],
        within_name="market_rank",
    )


def track_daily_ranks(snapshots: DataFrame) -> DataFrame:
    """Rank assets within each ingestion date and compute the rank change from the previous one.

    A positive change is an improvement. It is null if the asset was absent on the previous date.
    """
    valid_snapshots = snapshots.filter(isnotnull("symbol"))
    assets = (
        valid_snapshots.groupBy("ingestion_date", "symbol")
        .agg(F.max(standing("trade_date")).alias("standing"))
        .select(
            "ingestion_date",
            "symbol",
            "standing.trade_date",
            *unpack_ranking_columns("standing")
        )
    )
    ranked = number_rows(assets, score_order(), "rank_position", by=["ingestion_date"])

    day_index = array_position(ingestion_days(valid_snapshots), col("ingestion_date"))
    day_window = Window.partitionBy("symbol").orderBy("day")
    is_consecutive = lag("day").over(day_window) == col("day") - 1
    return (
        ranked.withColumn("day", day_index)
        .withColumn(
            "previous_rank", when(is_consecutive, lag("rank_position").over(day_window))
        )
        .withColumn("rank_change", col("previous_rank") - col("rank_position"))
        .drop("day", "return_30d", "volatility_7d")
    )


def find_top_movers(
    features: DataFrame, watchlist: DataFrame, top_n: int = 5
) -> DataFrame:
    """Find each market's top gainers and losers per trade date, breaking ties by symbol.

    Spark also applies the limit before the shuffle, so a task emits up to ``top_n`` rows per group.
    """
    daily_return = col("return_1d")
    rank_window = Window.partitionBy("market", "trade_date", "side").orderBy(
        F.abs(daily_return).desc(), "symbol"
    )
    return (
        features.filter(daily_return != 0)
        .join(watchlist, "symbol")
        .withColumn("side", when(daily_return > 0, "GAINER").otherwise("LOSER"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("market", "trade_date", "side", "place", "symbol", "close", "return_1d")
    )


def current_asset_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current ranking from the bronze table, with one row per asset.

    The gold table ranks an asset once per historical snapshot; this shows which assets lead today.
    """
    tables = Tables(spark, data_dir)
    return rank_current_assets(tables.bronze, tables.watchlist)


def daily_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ranks and rank changes across the archived snapshots.

    Rank changes are often more informative than the ranks themselves.
    """
    return track_daily_ranks(Tables(spark, data_dir).snapshots)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five gainers and losers per market and trade date in the bronze table.

    Feeds the dashboard's daily page. Outliers are not filtered, so bad ticks appear here first.
    """
    tables = Tables(spark, data_dir)
    return find_top_movers(feature_history(tables.bronze), tables.watchlist)
