"""Drawdowns from peak closes, including gradual declines that 30-session return alerts miss."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, struct

from barlake.maintenance.repair import repair_closes
from barlake.operators.bars import symbol_date_window, filter_positive_close
from barlake.sources.tables import Tables


def find_drawdowns(bars: DataFrame, min_depth: float = 0.1) -> DataFrame:
    """Find drawdowns of at least ``min_depth`` from each asset's running maximum positive close.

    ``recovery_date`` is the first date the close regains the peak, or null if it has not yet.
    A single bad tick can set a peak that is never reached again, so pass repaired closes.
    """
    running_peak = F.max(struct("close", "trade_date")).over(symbol_date_window())
    drawdowns = (
        filter_positive_close(bars)
        .withColumn("peak_date", running_peak["trade_date"])
        .groupBy("symbol", "peak_date")
        .agg(
            F.min(struct("close", "trade_date"))["trade_date"].alias("trough_date"),
            (1 - F.min("close") / F.max("close")).alias("depth"),
            (count("*") - 1).alias("bars_below_peak"),
        )
    )
    next_peak_date = lead("peak_date").over(
        Window.partitionBy("symbol").orderBy("peak_date")
    )
    return drawdowns.withColumn("recovery_date", next_peak_date).filter(
        col("depth") >= min_depth
    )


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drawdowns of at least 10% in the bronze table, corrected for bad ticks and splits."""
    tables = Tables(spark, data_dir)
    return find_drawdowns(repair_closes(tables.bronze, tables.legacy_bronze))
