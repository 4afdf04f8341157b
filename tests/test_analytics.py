"""Tests for market analytics against hand-calculated results."""

import numpy as np
import pytest
from pytest import approx

from barlake.analytics.alert_statistics import alert_threshold_sweep
from barlake.analytics.alert_timelines import alert_cooldown, find_episodes
from barlake.analytics.calendar_alignment import calendar_filled_closes
from barlake.analytics.comovement import group_by_comovement, compute_rolling_beta
from barlake.analytics.drawdowns import drawdown_episodes, find_drawdowns
from barlake.analytics.feature_variants import exponential_features
from barlake.analytics.portfolio import (
    backtest_portfolio,
    compute_session_features,
    top_portfolio_backtest,
)
from barlake.analytics.rollups import period_bars
from barlake.analytics.signals import trend_crossovers
from barlake.analytics.standings import daily_rank_changes
from barlake.operators.bars import filter_positive_close, select_best_bars
from barlake.sources.tables import Tables
from tests.builders import (
    day,
    bronze_row,
    make_df,
    history,
    watchlist_rows,
    make_returns_df,
    snapshot_row,
    values,
    weekdays,
)
from tests.comparison import assert_same_rows, run_sql


def test_suppressed_alerts_do_not_extend_the_cooldown(run):
    rows = [
        snapshot_row(dated=offset, return_30d=0.5) for offset in (0, 0, 3, 6, 7, 13, 20)
    ]
    notifications_df = run(alert_cooldown, snapshot_archive=rows)
    assert values(notifications_df, "trade_date", "suppressed") == [
        (day(0), 2),
        (day(7), 1),
        (day(20), 0),
    ]


def test_episode_ends_on_non_alerting_bar_but_not_on_date_gap(spark):
    returns = {0: -0.15, 9: -0.3, 10: 0.0, 11: -0.2}
    rows = [
        snapshot_row(dated=offset, return_30d=value)
        for offset, value in returns.items()
    ]
    episodes_df = find_episodes(make_df(spark, "snapshot_archive", rows))
    assert values(
        episodes_df, "start_date", "end_date", "bars", "peak_value", "is_open"
    ) == [
        (day(0), day(9), 2, -0.3, False),
        (day(11), day(11), 1, -0.2, True),
    ]


def test_threshold_sweep_excludes_values_equal_to_threshold(run):
    rows = [snapshot_row(volatility_7d=percent / 100) for percent in range(1, 31)]
    sweep_df = run(alert_threshold_sweep, snapshot_archive=rows)
    volatility_df = sweep_df.filter("alert_type = 'HIGH_VOLATILITY'")
    assert values(volatility_df, "alert_rows", by=["threshold_pct"]) == list(
        reversed(range(30))
    )


def test_rank_change_requires_rank_on_previous_ingestion_day(run):
    scores = {0: {"A": 0.2, "B": 0.1}, 3: {"B": 0.1}, 4: {"A": 0.2, "B": 0.1}}
    rows = [
        snapshot_row(symbol, filed=ingestion_day, return_30d=score)
        for ingestion_day, assets in scores.items()
        for symbol, score in assets.items()
    ]
    changes_df = run(daily_rank_changes, snapshot_archive=rows)
    rank_changes = values(changes_df, "rank_change", by=["symbol", "ingestion_date"])
    assert rank_changes == [None, None, None, 1, -1]


def test_trend_persists_while_spike_is_in_short_window(run):
    closes = [10.0] * 30 + [20.0] + [10.0] * 10
    crossovers_df = run(trend_crossovers, market_data_raw=history("A", closes))
    assert values(
        crossovers_df, "trade_date", "direction", "bars_held", "held_return"
    ) == [
        (day(30), "UP", 7, -0.5),
        (day(37), "DOWN", None, None),
    ]


def test_missing_sessions_forward_fill_last_close_including_weekend_bars(run):
    rows = history("A", [1.0, None, 2.0, None, None], first_day=3)
    tables = {"watchlist": watchlist_rows("A"), "market_sessions": weekdays(0, 20)}
    filled_df = run(calendar_filled_closes, market_data_raw=rows, **tables)
    assert values(filled_df, "session_date", "source_date", "close", "volume") == [
        (day(3), day(3), 1.0, 100),
        (day(4), day(3), 1.0, 0),
        (day(7), day(5), 2.0, 0),
    ]


def test_weekly_bar_uses_last_non_null_close(run):
    rows = history("A", [4.0, None, 5.0, 6.0], first_day=5)
    weekly_df = run(period_bars, market_data_raw=rows).filter("period = 'WEEK'")
    assert values(weekly_df, "period_start", "close", "volume", "period_return") == [
        (day(0), 4.0, 200, None),
        (day(7), 6.0, 200, 0.5),
    ]


def test_exponential_features_skip_bars_without_valid_close(run):
    features_df = run(
        exponential_features, market_data_raw=history("A", [8.0, 0.0, 12.0, 12.0])
    )
    assert values(features_df, "ema_7", by=["trade_date"]) == approx([8.0, 9.0, 9.75])
    assert values(features_df, "ewma_volatility", by=["trade_date"]) == approx(
        [None, 0.5, 0.1875**0.5]
    )


def test_drawdown_ends_when_price_recovers_to_peak(run):
    closes = [100.0, 80.0, 50.0, 100.0, 95.0, 200.0, 150.0]
    drawdowns_df = run(drawdown_episodes, market_data_raw=history("A", closes))
    assert values(
        drawdowns_df, "peak_date", "trough_date", "depth", "recovery_date"
    ) == [
        (day(0), day(2), 0.5, day(3)),
        (day(5), day(6), 0.25, None),
    ]


def test_portfolio_applies_next_bar_return_and_transaction_costs(spark):
    bars = {
        "A": [(10.0, 0.2), (11.0, 0.2), (11.0, 0.0)],
        "B": [(5.0, 0.1), (4.0, 0.1), (4.0, 0.1)],
    }
    rows = [
        snapshot_row(symbol, offset, close=close, return_30d=score)
        for symbol in bars
        for offset, (close, score) in enumerate(bars[symbol])
    ]
    watchlist_df = make_df(spark, "watchlist", watchlist_rows("A", "B"))
    features_df = make_df(spark, "snapshot_archive", rows).join(watchlist_df, "symbol")
    backtest_df = backtest_portfolio(features_df, places=1, swap_cost=0.01)
    assert values(backtest_df, "turnover", by=["trade_date"]) == [1.0, 0.0, 1.0]
    assert values(backtest_df, "equity", by=["trade_date"]) == approx(
        [109.0, 109.0, 107.91]
    )


def test_portfolio_includes_real_crash_and_ignores_holiday_bar(run):
    sessions = [
        session for session in weekdays(0, 70) if session["session_date"] != day(50)
    ]
    prices = {
        s["session_date"]: 100.0 if s["session_date"] < day(58) else 50.0
        for s in sessions
    }
    rows = [
        bronze_row("A", trade_date, close, open=close)
        for trade_date, close in prices.items()
    ]
    tables = {"watchlist": watchlist_rows("A"), "market_sessions": sessions}

    baseline = run(top_portfolio_backtest, market_data_raw=rows, **tables).toArrow()
    holiday_bar = bronze_row("A", day(50), 120.0, open=120.0)
    backtest_df = run(
        top_portfolio_backtest, market_data_raw=[*rows, holiday_bar], **tables
    )

    assert_same_rows(backtest_df, baseline)
    assert values(backtest_df, "gross_return", "trade_date")[0] == (
        approx(-0.5),
        day(57),
    )


def test_bad_tick_neither_creates_nor_masks_drawdown(run):
    closes = [100.0] * 20 + [80.0] * 3 + [100.0] * 7
    rows = [
        bronze_row("A", day(n), c * (100 if n == 9 else 1), open=c)
        for n, c in enumerate(closes)
    ]
    drawdowns_df = run(drawdown_episodes, market_data_raw=rows)
    assert values(drawdowns_df, "peak_date", "depth", "recovery_date") == [
        (day(19), approx(0.2), day(23))
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_drawdowns_and_portfolio_match_sql_definitions(spark, request, folder):
    tables = Tables(spark, request.getfixturevalue(folder))
    bars_df = filter_positive_close(select_best_bars(tables.bronze))
    backtest_df = backtest_portfolio(
        compute_session_features(bars_df, tables.watchlist, tables.sessions)
    )
    assert_same_rows(
        find_drawdowns(bars_df), run_sql("{{drawdowns_of_best_bars}}", tables.folder)
    )
    assert_same_rows(backtest_df, run_sql("{{portfolio_of_best_bars}}", tables.folder))


def test_beta_equals_scale_factor_of_benchmark_returns(spark):
    market_returns = np.random.default_rng(0).normal(0, 0.01, 60)
    betas_df = compute_rolling_beta(
        make_returns_df(spark, np.outer([1, -2, 0], market_returns)), benchmark="S000"
    )
    assert values(betas_df, "beta", by=["symbol"]) == approx([1.0, -2.0, 0.0])
    assert values(betas_df, "correlation", by=["symbol"]) == approx([1.0, -1.0, None])


def test_comovement_groups_include_transitively_connected_assets(spark):
    first, second, third = np.random.default_rng(0).normal(0, 0.01, (3, 400))
    returns_df = make_returns_df(
        spark, np.array([first, second, first + second, third])
    )
    watchlist_df = make_df(
        spark, "watchlist", watchlist_rows("S000", "S001", "S002", "S003")
    )
    assert sorted(group_by_comovement(returns_df, watchlist_df).collect()) == [
        ("S000", "S000", 3, 1),
        ("S001", "S000", 3, 1),
        ("S002", "S000", 3, 2),
        ("S003", "S003", 1, 0),
    ]
