"""Tests for executor-side vectorized kernels against scalar reference implementations."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from barlake.operators.correlation import cross_correlation_matrix, correlation_matrix
from barlake.operators.rolling import rolling_moments
from barlake.operators.series import BARS_PER_BATCH, SeriesBatch, iter_series_batches
from tests.builders import day


def make_trade_date_batch(*lengths):
    return pa.record_batch(
        {"trade_date": [list(map(day, range(length))) for length in lengths]}
    )


@pytest.mark.parametrize("bars", [1, 2, 7, 60, 200])
def test_rolling_moments_match_per_window_calculation(bars):
    series = SeriesBatch.of(make_trade_date_batch(1, 150, 3, 90))
    x, y = np.random.default_rng(0).normal(size=(2, len(series.owners)))
    x[::11], x[20] = np.nan, 1e12
    moments = rolling_moments(series, bars, x, y)

    for i, start in enumerate(series.starts[series.owners]):
        window = [
            n for n in range(max(start, i - bars + 1), i + 1) if not np.isnan(x[n])
        ]
        mean = x[window].mean() if window else np.nan
        covariance = np.cov(x[window], y[window])[0, 1] if len(window) > 1 else np.nan
        assert moments.mean()[i] == approx(mean, rel=1e-10, nan_ok=True)
        assert moments.covariance()[i] == approx(covariance, rel=1e-10, nan_ok=True)


def test_correlations_use_pairwise_complete_observations():
    returns = np.random.default_rng(1).normal(0, 0.02, size=(5, 40))
    returns[0, :15] = returns[1, 30:] = np.nan
    returns[2, 15:] = 0.3 + 1e-7 * returns[3, 15:]
    day_counts, correlation = correlation_matrix(returns)

    for a, b in combinations(range(5), 2):
        overlap = ~np.isnan(returns[a] + returns[b])
        assert day_counts[a, b] == overlap.sum()
        assert correlation[a, b] == approx(
            np.corrcoef(returns[[a, b]][:, overlap])[0, 1]
        )


def test_cross_correlation_matches_block_of_full_matrix():
    returns = np.random.default_rng(2).normal(0, 0.02, size=(7, 40))
    returns[0, :15] = returns[3, 30:] = returns[4, 15:] = np.nan
    returns[1, :30] = 0.3 + 1e-7 * returns[3, :30]
    returns[5, 15:] = 0.3 + 1e-7 * returns[0, 15:]
    returns[6] = 0.01
    day_counts, correlation = cross_correlation_matrix(returns[:3], returns[3:])

    all_day_counts, all_correlations = correlation_matrix(returns)
    assert day_counts.tolist() == all_day_counts[:3, 3:].tolist()
    assert correlation == approx(all_correlations[:3, 3:], nan_ok=True)


def test_constant_series_has_nan_correlation():
    _, correlation = correlation_matrix(np.array([[0.01] * 4, [0.01, 0.02, 0.0, 0.03]]))
    assert np.isnan(correlation[0, 1])


def test_large_batches_are_split_at_series_boundaries():
    lengths = [BARS_PER_BATCH // 2, 5, 7, BARS_PER_BATCH // 2, 1]
    lengths_by_batch = [
        series.lengths.tolist()
        for series in iter_series_batches([make_trade_date_batch(*lengths)])
    ]
    assert lengths_by_batch == [lengths[:2], lengths[2:4], lengths[4:]]
