"""Pairwise Pearson correlations between return series, using each pair's overlapping dates."""

import numpy as np

from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

MIN_COMMON_DAYS = 60

# A series with a lower sample variance is treated as constant, so its correlation is undefined.
MIN_VARIANCE = 1e-18


def correlation_matrix(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and correlation (NaN if undefined) for every pair of rows."""
    mask = (~np.isnan(returns)).astype(float)
    centred = np.nan_to_num(returns - np.nanmean(returns, axis=1, keepdims=True))
    days = mask @ mask.T
    sums = centred @ mask.T
    sum_sq = centred**2 @ mask.T
    with np.errstate(divide="ignore", invalid="ignore"):
        ssd = sum_sq - sums**2 / days
        correlation = _pearson(
            centred @ centred.T - sums * sums.T / days, ssd, ssd.T, days
        )

    # The sum of squared deviations (ssd) suffers catastrophic cancellation when a series is
    # nearly constant on the overlapping dates, so recompute those pairs directly.
    imprecise = (ssd < 1e-6 * sum_sq) & (days > 1)
    for row in np.flatnonzero(imprecise.any(axis=1)):
        cols = np.flatnonzero(imprecise[row])
        _, recomputed = correlate_pairs(returns[row][None, :], returns[cols])
        correlation[row, cols] = correlation[cols, row] = recomputed
    return days.astype(np.int64), correlation


def cross_correlation_matrix(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and correlation for every pair of ``left`` and ``right`` rows."""
    (mask_x, x), (mask_y, y) = _mask_and_centre(left), _mask_and_centre(right)
    days = mask_x @ mask_y.T
    sums_x, sum_sq_x = x @ mask_y.T, x**2 @ mask_y.T
    sums_y, sum_sq_y = mask_x @ y.T, mask_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        ssd_x = sum_sq_x - sums_x**2 / days
        ssd_y = sum_sq_y - sums_y**2 / days
        correlation = _pearson(x @ y.T - sums_x * sums_y / days, ssd_x, ssd_y, days)

    imprecise = ((ssd_x < 1e-6 * sum_sq_x) | (ssd_y < 1e-6 * sum_sq_y)) & (days > 1)
    for row in np.flatnonzero(imprecise.any(axis=1)):
        cols = np.flatnonzero(imprecise[row])
        _, correlation[row, cols] = correlate_pairs(left[row][None, :], right[cols])
    return days.astype(np.int64), correlation


def correlate_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise common day count and correlation between ``left`` and ``right``."""
    overlap = ~np.isnan(left) & ~np.isnan(right)
    days = overlap.sum(axis=1)

    def demean(returns: np.ndarray) -> np.ndarray:
        mean = np.where(overlap, returns, 0).sum(axis=1) / days
        return np.where(overlap, returns - mean[:, None], 0)

    with np.errstate(divide="ignore", invalid="ignore"):
        x, y = demean(left), demean(right)
        return days, _pearson(
            (x * y).sum(axis=1), (x * x).sum(axis=1), (y * y).sum(axis=1), days
        )


def _mask_and_centre(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 0/1 validity mask and returns centred on their row mean; NaNs are 0 in both."""
    mask = ~np.isnan(returns)
    filled = np.where(mask, returns, 0)
    means = filled.sum(axis=1) / np.maximum(mask.sum(axis=1), 1)
    return mask.astype(float), (filled - means[:, None]) * mask


def _pearson(
    cross_products: np.ndarray, ssd_x: np.ndarray, ssd_y: np.ndarray, days: np.ndarray
) -> np.ndarray:
    has_variance = (days > 1) & (np.minimum(ssd_x, ssd_y) >= MIN_VARIANCE * (days - 1))
    return np.where(
        has_variance, np.clip(cross_products / np.sqrt(ssd_x * ssd_y), -1, 1), np.nan
    )
