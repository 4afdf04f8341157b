"""Scoring expressions for ranking assets."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    struct,
    when,
)


def trend_signal() -> Column:
    """Return 1 if the short moving average is above the long one, else 0 (including for nulls)."""
    return when(col("sma_7") > col("sma_30"), 1).otherwise(0)


def score_final() -> Column:
    """Compute the 30-session return minus volatility plus the trend signal, treating nulls as 0."""
    zero = lit(0.0)
    return (
        coalesce("return_30d", zero) - coalesce("volatility_7d", zero) + trend_signal()
    )


def score_columns() -> dict[str, Column]:
    """Return the ``trend_signal`` and ``score_final`` expressions for ``withColumns``."""
    return {"trend_signal": trend_signal(), "score_final": score_final()}


def score_order() -> list[Column]:
    """Return sort keys: descending score and return, ascending volatility and symbol, nulls last."""
    return [
        desc_nulls_last("score_final"),
        desc_nulls_last("return_30d"),
        asc_nulls_last("volatility_7d"),
        asc_nulls_last("symbol"),
    ]


def standing(*recency_columns: str) -> Column:
    """Build a struct sort key whose maximum identifies the row to keep for a symbol.

    This is the latest row by ``recency_columns``, with ties broken by the score order.
    """
    negated_volatility = (-col("volatility_7d")).alias("steadiness")
    return struct(
        *recency_columns,
        score_final().alias("score_final"),
        "return_30d",
        negated_volatility
    )


def unpack_ranking_columns(struct_name: str) -> list[Column]:
    """Extract the columns that ``score_order`` needs from a ``standing`` struct."""
    sort_key = col(struct_name)
    return [
        sort_key["score_final"].alias("score_final"),
        sort_key["return_30d"].alias("return_30d"),
        (-sort_key["steadiness"]).alias("volatility_7d"),
    ]
