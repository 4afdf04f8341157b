"""Detect bad ticks (source errors rather than real moves) without labelled data.

Four labeling functions vote on each close by comparing it with the preceding bars, the following
bars, the bar's own open, high and low, and the other bronze writer. A real jump or a split is
flagged by one or two of them, an error by most. A Dawid-Skene latent class model estimates each
function's reliability from their agreement across the lake. A function with no data abstains, so
the latest bar, which feeds the ranking, is still scored.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lag,
    lead,
    lit,
    log,
    when,
)

from barlake.operators.bars import (
    symbol_date_window,
    drop_null_keys,
    dedup_priority,
    with_trade_date,
)
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables
from barlake.sources.workspace import pin

LABELING_FUNCTIONS = ["earlier_bars", "later_bars", "own_range", "other_writer"]

# A vote counts how many of these thresholds the ratio between close and reference price reaches.
_DEVIATION_FACTORS = [1.5, 4.0, 30.0]

# Prior vote pseudo-counts for valid bars and for errors, shared by all labeling functions.
# This prior is what identifies the second latent class as the error class.
_PRIOR_VOTE_COUNTS = np.array([[200.0, 1.0, 0.5, 0.1], [0.25, 1.0, 2.0, 4.0]])
_PRIOR_CLASS_COUNTS = np.array([1000.0, 1.0])


def score_bad_ticks(bronze: DataFrame, legacy: DataFrame) -> DataFrame:
    """Deduplicate bars across both writers and estimate each close's ``error_probability``.

    ``contradicted_by`` lists the labeling functions whose reference price differs from the close
    by a factor of at least 1.5.
    """
    bars = pin(_with_votes(_merge_writer_bars(bronze, legacy)))
    # Safe to collect: there are at most 5 ** 4 vote patterns, regardless of data size.
    patterns = bars.groupBy(*LABELING_FUNCTIONS).count().fillna(-1).toArrow()
    votes = np.column_stack([patterns[name].to_numpy() for name in LABELING_FUNCTIONS])
    base_log_odds, vote_weights = _learn_weights(votes, patterns["count"].to_numpy())

    log_odds = lit(base_log_odds) + sum(
        coalesce(get(lit(weights.tolist()), col(name)), lit(0.0))
        for name, weights in zip(LABELING_FUNCTIONS, vote_weights, strict=True)
    )
    contradicted_by = (when(col(name) > 0, name) for name in LABELING_FUNCTIONS)
    return bars.select(
        *BAR_KEY,
        "close",
        "volume",
        (1 / (1 + exp(-log_odds))).alias("error_probability"),
        (log_odds > 0).alias("is_suspect"),
        array_compact(array(*contradicted_by)).alias("contradicted_by"),
    )


def bad_tick_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error probability of every bar with a date and close in the two bronze tables.

    Filter out the suspect bars to keep source errors out of the ranking and the alerts.
    """
    tables = Tables(spark, data_dir)
    return score_bad_ticks(tables.bronze, tables.legacy_bronze)


def _merge_writer_bars(bronze: DataFrame, legacy: DataFrame) -> DataFrame:
    """Deduplicate bars across writers as silver does, adding the other writer's close, if any."""

    def select_candidates(deliveries: DataFrame, writer: str) -> DataFrame:
        rows = with_trade_date(deliveries).withColumn(
            "volume", col("volume").cast("double")
        )
        return drop_null_keys(rows).select(
            *BAR_KEY, dedup_priority("open", "high", "low").alias(writer)
        )

    new, old = col("new"), col("old")
    return (
        select_candidates(bronze, "new")
        .unionByName(select_candidates(legacy, "old"), allowMissingColumns=True)
        .groupBy(*BAR_KEY)
        .agg(F.max(new).alias("new"), F.max(old).alias("old"))
        .withColumn("best", greatest(new, old))
        .withColumn(
            "other_close", when(new >= old, old["close"]).when(new < old, new["close"])
        )
        .select(*BAR_KEY, "best.*", "other_close")
        .dropna(subset="close")
    )


def _with_votes(bars: DataFrame) -> DataFrame:
    # Use two bars on each side so that a bad tick does not get its neighbours flagged.
    reference_prices = [
        [lag("close", offset).over(symbol_date_window()) for offset in (1, 2)],
        [lead("close", offset).over(symbol_date_window()) for offset in (1, 2)],
        [col("open"), col("high"), col("low")],
        [col("other_close")],
    ]
    votes = (
        _deviation_vote(prices).alias(name)
        for name, prices in zip(LABELING_FUNCTIONS, reference_prices, strict=True)
    )
    return bars.select(*BAR_KEY, "close", "volume", *votes)


def _deviation_vote(prices: list[Column]) -> Column:
    """Bucket the close's deviation from the nearest positive price; null if there is none."""
    log_close = coalesce(log("close"), lit(-math.inf))
    distance = array_min(array(*(F.abs(log(price) - log_close) for price in prices)))
    return sum(
        (distance >= math.log(factor)).cast("int") for factor in _DEVIATION_FACTORS
    )


def _learn_weights(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 50
) -> tuple[float, np.ndarray]:
    """Estimate the base log odds of an error and a log-likelihood ratio per function and vote.

    Runs expectation maximisation on the vote pattern counts; -1 encodes an abstention.
    """
    one_hot = (votes[:, :, None] == np.arange(len(_DEVIATION_FACTORS) + 1)).astype(
        float
    )
    expected_counts = np.zeros((2, len(counts)))
    for _ in range(iterations):
        vote_counts = (
            np.einsum("cp,pwv->cwv", expected_counts, one_hot)
            + _PRIOR_VOTE_COUNTS[:, None, :]
        )
        log_p_valid, log_p_error = np.log(
            vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        valid_count, error_count = expected_counts.sum(axis=1) + _PRIOR_CLASS_COUNTS
        base_log_odds = math.log(error_count / valid_count)
        vote_weights = log_p_error - log_p_valid
        posterior = 1 / (
            1 + np.exp(-base_log_odds - np.einsum("pwv,wv->p", one_hot, vote_weights))
        )
        expected_counts = np.stack([1 - posterior, posterior]) * counts
    return base_log_odds, vote_weights
