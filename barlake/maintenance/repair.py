"""Rank assets after removing bad ticks and adjusting for splits.

A single close that is off by a factor of 100, or a single split, sends an asset to the top or the
bottom of the ranking for weeks. Both are corrected in the price history before ranking.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from barlake.functions.scoring import score_final, score_order
from barlake.maintenance.splits import adjust_for_splits
from barlake.models.bad_ticks import score_bad_ticks
from barlake.operators.bars import drop_null_keys, select_best_bars
from barlake.operators.features import get_latest_features
from barlake.operators.joins import broadcast_if_small
from barlake.operators.numbering import number_rows
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables
from barlake.sources.workspace import pin


def repair_closes(bronze: DataFrame, legacy: DataFrame) -> DataFrame:
    """Return each symbol's positive closes without bad ticks, split-adjusted to the latest basis.

    Only deliveries with a suspect close are dropped, so the bar can fall back to another delivery.
    """
    suspects = score_bad_ticks(bronze, legacy).filter("is_suspect")
    bad_ticks = suspects.select("symbol", col("trade_date").alias("date"), "close")
    cleaned = bronze.join(broadcast_if_small(bad_ticks), bad_ticks.columns, "left_anti")
    # Round the factor: float error from chained returns would keep a price below its previous high.
    factor = format_string("%.9e", col("adjusted_close") / col("close")).try_cast(
        "double"
    )
    return adjust_for_splits(cleaned).select(
        *BAR_KEY, (col("close") * factor).alias("close")
    )


def rank_repaired_assets(bronze: DataFrame, legacy: DataFrame) -> DataFrame:
    """Score and rank each asset on its latest repaired bar, alongside its raw score and rank.

    An asset with no valid close has only the raw values.
    """
    raw = _rank_latest_bars(drop_null_keys(select_best_bars(bronze))).select(
        "symbol",
        col("score_final").alias("raw_score"),
        col("rank_position").alias("raw_rank"),
    )
    return _rank_latest_bars(repair_closes(bronze, legacy)).join(raw, "symbol", "right")


def repaired_asset_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every asset in the bronze table before and after correcting bad ticks and splits."""
    tables = Tables(spark, data_dir)
    return rank_repaired_assets(tables.bronze, tables.legacy_bronze)


def _rank_latest_bars(closes: DataFrame) -> DataFrame:
    # Volume is a placeholder; the score does not use it.
    scores = get_latest_features(closes.withColumn("volume", lit(0))).select(
        *BAR_KEY, "return_30d", "volatility_7d", score_final().alias("score_final")
    )
    return number_rows(pin(scores), score_order(), "rank_position")
