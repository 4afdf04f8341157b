"""Variants of the standard features with other window lengths or exponential weighting."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barlake.operators.bars import (
    drop_null_keys,
    filter_positive_close,
    select_best_bars,
)
from barlake.operators.features import LONG_WINDOW, SHORT_WINDOW
from barlake.operators.rolling import rolling_moments
from barlake.operators.series import SeriesBatch, pack_series, iter_series_batches
from barlake.shipping import register_module_by_value
from barlake.sources.tables import Tables

register_module_by_value(__name__)

_SWEEP_SCHEMA = """
    symbol string, trade_date date, window_rows int, window_return double, sma double,
    volatility double"""

_SMOOTHED_SCHEMA = """
    symbol string, trade_date date, close double, ema_7 double, ema_30 double,
    ewma_volatility double"""


def sweep_windows(
    bars: DataFrame, lengths: Sequence[int] = (5, 20, 60, 200)
) -> DataFrame:
    """Compute return, moving average and volatility per bar and window length in one shuffle.

    Bars with null keys are dropped. Lengths 7 and 30 reproduce the standard features.
    """
    sweep = partial(_sweep_batches, lengths=lengths)
    return pack_series(drop_null_keys(bars), "close").mapInArrow(sweep, _SWEEP_SCHEMA)


def smooth_exponentially(bars: DataFrame) -> DataFrame:
    """Compute exponentially weighted averages and volatility over each symbol's positive closes.

    Every earlier bar contributes, avoiding the jumps caused by bars leaving a rolling window.
    """
    return pack_series(filter_positive_close(bars), "close").mapInArrow(
        _smooth_batches, _SMOOTHED_SCHEMA
    )


def feature_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the bronze table over windows of 5, 20, 60 and 200 bars.

    Shows how sensitive a result is to the standard window lengths of 7 and 30.
    """
    return sweep_windows(select_best_bars(Tables(spark, data_dir).bronze))


def exponential_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted features for the bronze table.

    These respond faster than rolling-window features, and older bars' weights decay gradually.
    """
    return smooth_exponentially(select_best_bars(Tables(spark, data_dir).bronze))


def _compute_returns(
    series: SeriesBatch, close: np.ndarray, periods: int
) -> np.ndarray:
    base_close = series.lag(close, periods)
    return close / np.where(base_close == 0, np.nan, base_close) - 1


def _sweep_batches(
    batches: Iterator[pa.RecordBatch], lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for series in iter_series_batches(batches):
        close = series.values("close")
        daily_returns = _compute_returns(series, close, 1)
        for length in lengths:
            yield series.unpack(
                window_rows=np.full(len(close), length, np.int32),
                window_return=_compute_returns(series, close, length),
                sma=rolling_moments(series, length, close).mean(),
                volatility=np.sqrt(
                    rolling_moments(series, length, daily_returns).covariance()
                ),
            )


def _smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for series in iter_series_batches(batches):
        close = series.values("close")
        squared_return = _compute_returns(series, close, 1) ** 2
        yield series.unpack(
            close=close,
            ema_7=_compute_ewma(series, close, SHORT_WINDOW),
            ema_30=_compute_ewma(series, close, LONG_WINDOW),
            ewma_volatility=np.sqrt(
                _compute_ewma(series, squared_return, SHORT_WINDOW)
            ),
        )


def _compute_ewma(series: SeriesBatch, values: np.ndarray, span: int) -> np.ndarray:
    """Compute the EWMA of each series, seeded with its first non-NaN value."""
    alpha = 2 / (span + 1)
    smoothed = values.copy()
    for indices in series.steps():
        prev = smoothed[indices - 1]
        value = values[indices]
        smoothed[indices] = np.where(
            np.isnan(prev), value, alpha * value + (1 - alpha) * prev
        )
    return smoothed
