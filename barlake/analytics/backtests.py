"""Backtests of the ranking and alerts against forward returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, floor, get, lit, posexplode

from barlake.functions.alert_rules import STANDARD_RULES, AlertRules
from barlake.functions.scoring import score_final, score_order
from barlake.operators.alerts import evaluate_alert_rules
from barlake.operators.bars import forward_return
from barlake.operators.features import feature_history
from barlake.operators.numbering import number_rows
from barlake.operators.quantiles import select_percentile_candidates, exact_median
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables
from barlake.sources.workspace import pin


def backtest_scores(features: DataFrame, horizon: int = 7) -> DataFrame:
    """Summarise ``horizon``-bar forward returns by trade date and score quintile (1 is best).

    Assets without a forward return are still ranked, to avoid look-ahead bias in the quintiles.
    """
    scored = features.select(
        *BAR_KEY,
        "return_30d",
        "volatility_7d",
        score_final().alias("score_final"),
        forward_return(horizon).alias("outcome"),
    )
    ranked = number_rows(
        pin(scored), score_order(), "place", by=["trade_date"], size_name="field"
    )
    quintile = 1 + floor(5 * (col("place") - 1) / col("field")).cast("int")
    assets = ranked.select("trade_date", quintile.alias("quintile"), "outcome")

    group_keys = ["trade_date", "quintile"]
    counts = assets.groupBy(*group_keys).agg(
        count("*").alias("assets"),
        count("outcome").alias("evaluated"),
        _share_positive(),
    )
    candidates = select_percentile_candidates(assets, "outcome", group_keys)
    medians = candidates.groupBy(*group_keys).agg(
        exact_median("outcome").alias("median_return")
    )
    return counts.join(medians, group_keys, "left").select(
        *group_keys, "assets", "evaluated", "median_return", "share_positive"
    )


def backtest_alerts(
    features: DataFrame,
    horizons: Sequence[int] = (1, 7, 30),
    rules: AlertRules = STANDARD_RULES,
) -> DataFrame:
    """Summarise signed and absolute forward returns by alert type, severity and horizon in bars."""
    forward_returns = array(*map(forward_return, horizons)).alias("ahead")
    alerts = evaluate_alert_rules(features.select("*", forward_returns), rules)
    outcomes = (
        pin(alerts.select("alert_type", "severity", "ahead"))
        .select("alert_type", "severity", posexplode("ahead").alias("index", "outcome"))
        .withColumn("horizon", get(lit(list(horizons)), col("index")))
        .dropna(subset="outcome")
    )
    group_keys = ["alert_type", "severity", "horizon"]
    counts = outcomes.groupBy(*group_keys).agg(
        count("*").alias("alerts"), _share_positive()
    )

    # Treat signed and absolute returns as separate groups to get both medians in the same passes.
    signed_and_abs = posexplode(array("outcome", F.abs("outcome"))).alias(
        "is_size", "value"
    )
    medians = (
        select_percentile_candidates(
            outcomes.select(*group_keys, signed_and_abs),
            "value",
            [*group_keys, "is_size"],
        )
        .groupBy(*group_keys)
        .pivot("is_size", [0, 1])
        .agg(exact_median("value"))
        .toDF(*group_keys, "median_return", "median_abs_return")
    )
    return counts.join(medians, group_keys).select(
        *group_keys, "alerts", "median_return", "median_abs_return", "share_positive"
    )


def score_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ranking at a seven-session horizon over the full history of the bronze table.

    If the score is predictive, the top quintile should outperform the bottom quintile.
    """
    return backtest_scores(feature_history(Tables(spark, data_dir).bronze))


def alert_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise forward returns after alerts over the full history of the bronze table.

    Shows whether an alert predicts a continuation, a reversal or neither.
    """
    return backtest_alerts(feature_history(Tables(spark, data_dir).bronze))


def _share_positive() -> Column:
    return avg((col("outcome") > 0).cast("double")).alias("share_positive")
