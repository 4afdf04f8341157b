"""Detect calm and turbulent volatility regimes from each asset's returns.

Each asset gets a hidden Markov model with two states that differ in volatility, fitted by the
Baum-Welch algorithm. A volatility alert is expected in a turbulent regime, but is significant
after a long calm period.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from barlake.operators.bars import daily_returns
from barlake.operators.series import SeriesBatch, pack_series, iter_series_batches
from barlake.shipping import register_module_by_value
from barlake.sources.tables import Tables

register_module_by_value(__name__)

_SCHEMA = """
    symbol string, trade_date date, daily_return double, turbulent_probability double,
    calm_volatility double, turbulent_volatility double"""

# Initial parameters: each regime's variance relative to the asset's overall variance, and its daily
# exit probability. They also act as pseudo-observations, which regularises short histories.
_PRIOR_VARIANCES = np.array([0.5, 2.5])
_PRIOR_EXIT_PROBABILITIES = np.array([0.02, 0.06])
_VARIANCE_PRIOR_DAYS = 5
_EXIT_PRIOR_DAYS = 50


class _RegimeModels(NamedTuple):
    """HMM parameters, with one row per asset and one column per regime (calm, turbulent)."""

    variances: np.ndarray
    exits: np.ndarray


def fit_regimes(returns: DataFrame, iterations: int = 20) -> DataFrame:
    """Add each return's ``regime``, turbulence probability and the asset's regime volatilities.

    Each probability is conditioned only on returns up to that day, but the parameters are fitted
    on the asset's full history, so a backtest would have look-ahead bias. An asset's last row
    gives its current regime.
    """
    fit = partial(_fit_batches, iterations=iterations)
    regime = when(col("turbulent_probability") > 0.5, "TURBULENT").otherwise("CALM")
    fitted = pack_series(returns, "daily_return").mapInArrow(fit, _SCHEMA)
    return fitted.withColumn("regime", regime)


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regime of every asset in the bronze table for each day that has a return.

    Join the result to alerts on symbol and trade date to see which regime each alert fired in.
    """
    return fit_regimes(daily_returns(Tables(spark, data_dir).bronze))


def _fit_batches(
    batches: Iterator[pa.RecordBatch], iterations: int
) -> Iterator[pa.RecordBatch]:
    for series in iter_series_batches(batches):
        returns = series.values("daily_return")
        squared_returns = returns**2
        overall_variance = series.sums(squared_returns) / np.maximum(
            series.sums(np.sign(squared_returns)), 1
        )
        exit_probs = np.tile(_PRIOR_EXIT_PROBABILITIES, (len(overall_variance), 1))
        models = prior = _RegimeModels(
            np.outer(overall_variance, _PRIOR_VARIANCES), exit_probs
        )
        for _ in range(iterations):
            models = _em_step(series, squared_returns, models, prior)

        _, turbulent_probs = _forward_filter(series, squared_returns, models)
        volatilities = np.sqrt(models.variances)[series.owners]
        yield series.unpack(
            daily_return=returns,
            turbulent_probability=turbulent_probs,
            calm_volatility=volatilities[:, 0],
            turbulent_volatility=volatilities[:, 1],
        )


def _forward_filter(
    series: SeriesBatch, squared_returns: np.ndarray, models: _RegimeModels
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's turbulence probability before and after observing its return."""
    calm_var, turbulent_var = np.maximum(models.variances, 1e-30)[series.owners].T
    log_ratio = (
        squared_returns * (1 / calm_var - 1 / turbulent_var)
        + np.log(calm_var / turbulent_var)
    ) / 2
    # A zero return is as likely to be a stale feed as a calm day, so treat it as uninformative.
    likelihood_ratio = np.where(
        squared_returns > 0, np.exp(np.minimum(log_ratio, 30)), 1.0
    )
    p_to_turbulent, p_to_calm = models.exits[series.owners].T

    predicted = p_to_turbulent / (p_to_turbulent + p_to_calm)
    filtered = np.empty_like(squared_returns)

    def update(days: np.ndarray) -> None:
        odds = likelihood_ratio[days] * predicted[days] / (1 - predicted[days])
        filtered[days] = odds / (1 + odds)

    update(series.starts)
    for days in series.steps():
        predicted[days] = p_to_turbulent[days] + filtered[days - 1] * (
            1 - p_to_calm[days] - p_to_turbulent[days]
        )
        update(days)
    return predicted, filtered


def _em_step(
    series: SeriesBatch,
    squared_returns: np.ndarray,
    models: _RegimeModels,
    prior: _RegimeModels,
) -> _RegimeModels:
    """Run one expectation maximisation step using smoothed regime probabilities."""
    predicted, filtered = _forward_filter(series, squared_returns, models)
    p_to_turbulent, p_to_calm = models.exits[series.owners].T
    smoothed = filtered.copy()
    calm_exits = np.zeros_like(filtered)
    turbulent_exits = np.zeros_like(filtered)
    for days in reversed(list(series.steps())):
        p_prev = filtered[days - 1]
        p_curr = smoothed[days]
        calm_exits[days] = (
            p_curr * (1 - p_prev) * p_to_turbulent[days] / predicted[days]
        )
        turbulent_exits[days] = (
            (1 - p_curr) * p_prev * p_to_calm[days] / (1 - predicted[days])
        )
        smoothed[days - 1] = p_curr - calm_exits[days] + turbulent_exits[days]

    posteriors = np.column_stack([1 - smoothed, smoothed])
    sum_squares = (
        series.sums(posteriors * squared_returns[:, None])
        + _VARIANCE_PRIOR_DAYS * prior.variances
    )
    nonzero_days = (
        series.sums(posteriors * np.sign(squared_returns)[:, None])
        + _VARIANCE_PRIOR_DAYS
    )
    exit_counts = (
        series.sums(np.column_stack([calm_exits, turbulent_exits]))
        + _EXIT_PRIOR_DAYS * prior.exits
    )
    fitted = sum_squares / nonzero_days, exit_counts / (
        series.sums(posteriors) + _EXIT_PRIOR_DAYS
    )
    variance_order = np.argsort(fitted[0], axis=1, kind="stable")
    return _RegimeModels(
        *(np.take_along_axis(values, variance_order, axis=1) for values in fitted)
    )
