"""Rolling means and covariances over long trailing windows of packed time series.

Spark recomputes a sliding window aggregate for every row, so a 200-bar window costs 200 updates per
bar. This module builds each window by merging its two halves (Chan, Golub and LeVeque, 1979), which
takes nine merges for 200 bars. Nothing is subtracted from a running total, so an extreme outlier
causes no precision loss once it has left the window.
"""

from typing import NamedTuple

import numpy as np

from barlake.operators.series import SeriesBatch
from barlake.shipping import register_module_by_value

register_module_by_value(__name__)


class Moments(NamedTuple):
    """Count, means and co-moment of the (x, y) pairs in each bar's window."""

    pairs: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    comoment: np.ndarray

    def mean(self) -> np.ndarray:
        """Return the mean of x, or NaN for a window with no observations."""
        return np.where(self.pairs > 0, self.mean_x, np.nan)

    def covariance(self) -> np.ndarray:
        """Return the sample covariance (variance if y is x), or NaN for fewer than two pairs."""
        return np.where(
            self.pairs > 1, self.comoment / np.maximum(self.pairs - 1, 1), np.nan
        )


def rolling_moments(
    series: SeriesBatch, window: int, x: np.ndarray, y: np.ndarray | None = None
) -> Moments:
    """Compute moments over the trailing ``window`` bars, ignoring pairs that contain NaN.

    Windows are partial at the start of each series.
    """
    if window < 1:
        raise ValueError("a window holds at least one bar")
    y = x if y is None else y
    is_valid = ~np.isnan(x) & ~np.isnan(y)
    bar_moments = np.where(is_valid, [np.ones_like(x), x, y, np.zeros_like(x)], 0.0)
    return Moments(*_expand_window(series, bar_moments, window))


def _expand_window(
    series: SeriesBatch, bar_moments: np.ndarray, window: int
) -> np.ndarray:
    if window == 1:
        return bar_moments
    half_moments = _expand_window(series, bar_moments, window // 2)
    merged = _merge_moments(
        half_moments, series.lag(half_moments, window // 2, fill=0.0)
    )
    return (
        _merge_moments(bar_moments, series.lag(merged, 1, fill=0.0))
        if window % 2
        else merged
    )


def _merge_moments(newer: np.ndarray, older: np.ndarray) -> np.ndarray:
    a, b = Moments(*newer), Moments(*older)
    count = a.pairs + b.pairs
    weight = b.pairs / np.maximum(count, 1)
    delta_x = b.mean_x - a.mean_x
    delta_y = b.mean_y - a.mean_y
    comoment = a.comoment + b.comoment + a.pairs * weight * delta_x * delta_y
    return np.stack(
        [count, a.mean_x + weight * delta_x, a.mean_y + weight * delta_y, comoment]
    )
