"""Tests that sketch estimates match exact results within their documented error bounds."""

import io
import re
from contextlib import redirect_stdout

import numpy as np
import pytest
from pytest import approx

from barlake.operators.series import pack_series
from barlake.sketches.distributions import (
    approx_feature_quantiles,
    approx_score_percentile,
)
from barlake.sketches.similarity import (
    SignatureIndex,
    approx_similar_assets,
    find_candidate_pairs,
    find_similar_assets,
)
from barlake.sketches.volumes import approx_distinct_bars, approx_heavy_symbols
from tests.builders import (
    day,
    bronze_row,
    make_returns_df,
    snapshot_row,
    values,
    write_tables,
)
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write one ingestion date whose cardinality far exceeds the capacity of every sketch."""
    rng = np.random.default_rng(0)
    symbols = rng.zipf(1.1, 60_000).astype(str).tolist()
    returns = rng.standard_t(2, 60_000).round(3).tolist()
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        market_data_raw=[
            bronze_row(symbol, day(n % 5)) for n, symbol in enumerate(symbols)
        ],
        snapshot_archive=[snapshot_row(return_30d=value) for value in returns],
    )


@pytest.fixture(params=["market_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(name, data_dir):
    return run_sql(f"SELECT * FROM {name}", data_dir).to_pandas()


def brute_force_similar_pairs(returns):
    """Compare all pairs and return the overlapping day count and correlation of each match."""
    wide = returns.pivot(index="trade_date", columns="symbol", values="daily_return")
    wide = wide.loc[:, wide.var() >= 1e-18]
    return {
        (a, b): (len(wide[[a, b]].dropna()), correlation)
        for (a, b), correlation in wide.corr(min_periods=60).stack().items()
        if a < b and correlation >= 0.9
    }


def assert_high_recall_no_false_positives(actual_df, expected):
    rows = actual_df.collect()
    assert len({(a, b) for a, b, *_ in rows}) == len(rows) >= 0.9 * len(expected) > 0
    for a, b, *metrics in rows:
        assert metrics == approx(expected[a, b])


def get_max_shuffle_rows(df):
    """Execute ``df`` and return the row count of its largest shuffle."""
    df.collect()
    explain_output = io.StringIO()
    with redirect_stdout(explain_output):
        df.explain("formatted")
    return max(
        map(float, re.findall(r"rowCount=([\d.E+]+)", explain_output.getvalue()))
    )


def test_distinct_bar_counts_are_within_five_percent(spark, data_dir):
    bronze = table("market_data_raw", data_dir)
    bars = bronze[["symbol", "date", "ingestion_date"]].dropna()
    estimates = approx_distinct_bars(spark, data_dir).collect()

    assert {row[0]: row.row_count for row in estimates} == dict(
        bronze.ingestion_date.value_counts()
    )
    ordinals = bars.ingestion_date.map(
        lambda ingestion_date: ingestion_date.toordinal()
    )
    for row in estimates:
        age_days = row.ingestion_date.toordinal() - ordinals
        for column, max_age_days in {
            "bars_day": 0,
            "bars_week": 6,
            "bars_total": np.inf,
        }.items():
            exact_count = len(
                bars[age_days.between(0, max_age_days)].drop_duplicates(
                    ["symbol", "date"]
                )
            )
            assert row[column] == approx(exact_count, rel=0.05, abs=2)


def test_heavy_hitters_include_all_above_two_percent_and_none_below_one(
    spark, data_dir
):
    counts = (
        table("market_data_raw", data_dir).groupby(["ingestion_date", "symbol"]).size()
    )
    totals = counts.groupby("ingestion_date").transform("sum")
    heavy_hitters = {
        row[:2]: row for row in approx_heavy_symbols(spark, data_dir).collect()
    }

    assert set(counts[counts >= 0.02 * totals].index) <= heavy_hitters.keys()
    for key, row in heavy_hitters.items():
        assert row.day_rows == totals[key]
        assert counts[key] >= 0.01 * row.day_rows
        assert row.estimated_rows == approx(counts[key], abs=0.005 * row.day_rows)


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    features = ["return_1d", "return_30d", "volatility_7d"]
    melted = (
        table("snapshot_archive", data_dir).melt("ingestion_date", features).dropna()
    )
    values_by_group = {
        key: np.sort(group.value)
        for key, group in melted.groupby(["ingestion_date", "variable"])
    }
    estimates = approx_feature_quantiles(spark, data_dir).collect()

    assert len(estimates) == 7 * len(values_by_group)
    for row in estimates:
        sorted_values = values_by_group[row.ingestion_date, row.feature]
        ranks = np.flatnonzero(sorted_values == row.estimate) + 1
        assert row.value_count == len(sorted_values)
        assert (
            abs(ranks - len(sorted_values) * row.percent / 100).min()
            <= 0.005 * len(sorted_values) + 1
        )


def test_percentiles_are_within_one_point_and_monotonic_in_score(spark, data_dir):
    rows = values(approx_score_percentile(spark, data_dir), "score_final", "percentile")
    scores, percentiles = np.array(rows).T

    assert len(scores) == len(table("snapshot_archive", data_dir))
    assert all(
        percentiles >= np.searchsorted(scores, scores, "left") / len(scores) - 0.01
    )
    assert all(
        percentiles <= np.searchsorted(scores, scores, "right") / len(scores) + 0.01
    )
    assert all(np.diff(percentiles) >= 0)
    assert len(set(rows)) == len(set(scores))


@pytest.mark.parametrize("data_dir", ["market_dir", "awkward_dir"], indirect=True)
def test_similar_assets_have_high_recall_and_exact_metrics(spark, data_dir):
    expected = brute_force_similar_pairs(
        run_sql("{{daily_returns}}", data_dir).to_pandas()
    )
    assert_high_recall_no_false_positives(
        approx_similar_assets(spark, data_dir), expected
    )


def test_finds_pairs_just_above_threshold_despite_short_overlaps_and_gaps(spark):
    rng = np.random.default_rng(5)
    returns = np.repeat(rng.normal(0, 0.02, (100, 220)), 2, axis=0)
    returns += rng.normal(0, 0.0063, returns.shape)
    returns[:, np.arange(220) % 7 > 4] = np.nan
    returns[::2, :60] = returns[1::2, 160:] = np.nan
    returns[rng.random(returns.shape) < 0.02] = np.nan

    returns_df = make_returns_df(spark, returns)
    expected = brute_force_similar_pairs(returns_df.toArrow().to_pandas())
    assert_high_recall_no_false_positives(
        find_similar_assets(returns_df, block_members=12), expected
    )


@pytest.mark.parametrize(
    "twins_days", [[1, 3], range(5)], ids=["thin twin", "daily twin"]
)
def test_finds_correlated_pairs_when_trading_drops_to_twice_a_week(spark, twins_days):
    rng = np.random.default_rng(6)
    days = np.arange(7 * 58)
    returns = np.repeat(rng.normal(0, 0.02, (20, len(days))), 2, axis=0)
    returns += rng.normal(0, 0.002, returns.shape)
    returns[::2, (days % 7 > 4) | ((days >= 7 * 12) & ~np.isin(days % 7, [1, 3]))] = (
        np.nan
    )
    returns[1::2, (days < 7 * 20) | ~np.isin(days % 7, twins_days)] = np.nan

    returns_df = make_returns_df(spark, returns)
    expected = brute_force_similar_pairs(returns_df.toArrow().to_pandas())
    assert len(expected) == 20
    assert_high_recall_no_false_positives(
        find_similar_assets(returns_df, block_members=12), expected
    )


def test_market_factor_does_not_inflate_candidates_under_high_volatility(spark):
    rng = np.random.default_rng(7)
    days = np.arange(280)
    market_returns = rng.normal(0, 0.01, len(days)) * np.where(
        (days > 100) & (days < 130), 2.5, 1
    )
    returns = market_returns + rng.normal(0, 0.012, (1500, len(days)))
    returns[1:100:2] = returns[:100:2] + rng.normal(0, 0.005, (50, len(days)))
    returns[:, days % 7 > 4] = np.nan
    series = pack_series(make_returns_df(spark, returns), "daily_return")
    assert 50 <= find_candidate_pairs(series).count() <= 55


@pytest.mark.parametrize(
    ("weekdays", "weeks"), [(range(5), 13), ([1, 3], 32)], ids=["daily", "thin"]
)
def test_shuffle_size_scales_linearly_with_asset_count_at_high_recall(
    spark, weekdays, weeks
):
    rng = np.random.default_rng(8)
    days = np.arange(7 * weeks)
    rows_per_asset = []
    for num_assets in (500, 5000):
        returns = rng.normal(0, 0.02, (num_assets, len(days)))
        returns[1:100:2] = returns[:100:2] + rng.normal(0, 0.008, (50, len(days)))
        returns[:, ~np.isin(days % 7, weekdays)] = np.nan
        pairs_df = find_similar_assets(make_returns_df(spark, returns))
        rows_per_asset.append(get_max_shuffle_rows(pairs_df) / num_assets)
        correlated_returns = make_returns_df(spark, returns[:100]).toArrow().to_pandas()
        assert_high_recall_no_false_positives(
            pairs_df, brute_force_similar_pairs(correlated_returns)
        )
    assert rows_per_asset[1] <= 1.02 * rows_per_asset[0]


def test_bucket_count_scales_with_asset_count():
    small_index, large_index = (
        SignatureIndex.sized_for(num_assets, 0.9) for num_assets in (2**14, 2**24)
    )
    assert large_index.key_bits == small_index.key_bits + 10
    assert small_index.tables < large_index.tables < 60
