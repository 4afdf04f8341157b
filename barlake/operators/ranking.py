"""Asset ranking: score every snapshot row and assign it a global rank."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from barlake.functions.scoring import score_columns, score_order
from barlake.operators.numbering import top_n_rows, number_rows
from barlake.schemas import BAR_KEY, RANKING_COLUMNS, SILVER_COLUMNS
from barlake.sources.tables import Tables

# A symbol appears in many snapshots, so the score ordering alone leaves ties.
_TIE_BREAKERS = ["trade_date", "close", "volume", "return_1d", "sma_7", "sma_30"]


def rank_assets(snapshots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score all rows and rank them within each ``by`` group, with the best row at rank 1."""
    scored = snapshots.select(*SILVER_COLUMNS, *by).withColumns(score_columns())
    ranked = number_rows(scored, _order(_TIE_BREAKERS), "rank_position", by=by)
    return ranked.select(*RANKING_COLUMNS, *by)


def rank_top_assets(snapshots: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows of the ranking without a full sort."""
    columns = [*BAR_KEY, "return_30d", "volatility_7d", "trend_signal", "score_final"]
    scored = snapshots.withColumns(score_columns()).select(*columns)
    top = top_n_rows(scored, _order(["trade_date"]), n, "rank_position")
    return top.select("rank_position", *columns)


def asset_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all archived snapshot rows.

    This is the first gold dataset. Upward-trending, low-volatility assets rank highest.
    """
    return rank_assets(Tables(spark, data_dir).snapshots)


def ranking_top_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rows of the ranking.

    This quick preview needs only one scan instead of a full sort.
    """
    return rank_top_assets(Tables(spark, data_dir).snapshots, 20)


def _order(tie_breakers: Sequence[str]) -> list[Column]:
    return [*score_order(), *map(desc_nulls_last, tie_breakers)]
