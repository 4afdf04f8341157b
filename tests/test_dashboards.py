"""Tests for dashboards, backtests and per-run audits against hand-calculated results."""

from datetime import date
from statistics import stdev

from pytest import approx

from barlake.analytics.alert_statistics import alert_summary
from barlake.analytics.backtests import alert_forward_returns, score_forward_returns
from barlake.analytics.calendar_alignment import calendar_window_features
from barlake.analytics.rollups import asset_profile, market_breadth
from barlake.analytics.signals import abnormal_moves
from barlake.analytics.standings import current_asset_ranking, top_movers
from barlake.maintenance.alert_merge import gold_alerts_upsert
from barlake.monitoring.reliability import run_reliability
from barlake.plans.bronze import bronze_quality_report
from barlake.plans.stage import DURATION
from barlake.quality.deliveries import bronze_quality_by_run
from barlake.quality.profiling import lake_column_profile
from barlake.quality.reconciliation import source_reconciliation
from barlake.streaming.deliveries import stream_quality_windows
from tests.builders import (
    day,
    bronze_row,
    download_row,
    history,
    watchlist_rows,
    night,
    report,
    snapshot_row,
    values,
)


def all_values(df):
    return values(df, *df.columns)


def test_bronze_report_counts_nulls_and_duplicates(run):
    # Synthetic CSV with deliberately unparseable values.
    body = (
        "Date,Close,Volume\n"
        + "2026-06-01,1,1\n" * 3
        + "soon,1,\nlater,n/a,\n2026-06-03,1,0.5"
    )
    downloads = [
        download_row(1, body),
        download_row(2, "Date,Close,Volume\n2026-06-02,1,1", "a"),
        download_row(3, body, "B", error_message="timed out"),
    ]
    report_df = run(
        bronze_quality_report,
        price_downloads=downloads,
        watchlist=watchlist_rows(*"CBA"),
    )
    assert report_df.drop(DURATION).first().asDict() == {
        "status": "WARNING",
        "rows_ingested": 7,
        "expected_assets": 3,
        "assets_processed": 2,
        "missing_assets": ["B", "C"],
        "null_symbol": 0,
        "null_trade_date": 2,
        "null_close": 1,
        "null_volume": 3,
        "duplicated_trade_records": 3,
        "missing_columns": [],
        "min_trade_date": day(0),
        "max_trade_date": day(2),
    }


def test_bronze_quality_is_computed_independently_per_run(run):
    second_run_time = night(0, hours=1, seconds=1.9)
    rows = [
        bronze_row("A", day(0)),
        bronze_row("", day(1)),
        bronze_row("A", day(0), None, at=second_run_time),
    ]
    rows += [bronze_row(None, None, volume=None, at=second_run_time)] * 3
    path = "bronze/validation/ingestion_date=2026-06-0{0}/ingestion_report_2026060{0}_{1}.json"
    assert all_values(run(bronze_quality_by_run, market_data_raw=rows)) == [
        (
            night(0),
            "SUCCESS",
            2,
            2,
            0,
            0,
            0,
            0,
            0,
            day(0),
            day(1),
            path.format(1, "230000"),
        ),
        (
            second_run_time,
            "WARNING",
            4,
            1,
            3,
            3,
            1,
            3,
            2,
            day(0),
            day(0),
            path.format(2, "000001"),
        ),
    ]


def test_each_row_is_counted_in_four_sliding_windows(run):
    rows = [
        bronze_row("A", day(0)),
        bronze_row(None, day(0), None, at=night(0, minutes=45)),
    ]
    windows_df = run(stream_quality_windows, market_data_raw=rows)
    assert values(
        windows_df, "window_start", "row_count", "null_close", "bad_rows", "status"
    ) == [
        *((night(0, minutes=start), 1, 0, 0, "SUCCESS") for start in (-45, -30, -15)),
        (night(0), 2, 1, 1, "WARNING"),
        *((night(0, minutes=start), 1, 1, 1, "WARNING") for start in (15, 30, 45)),
    ]


def test_source_reconciliation_compares_deduplicated_bars(run):
    raw_rows = [
        *history("A", [10.0, 20.0, None, 5.0]),
        bronze_row("A", day(0), 99.0, at=night(-1)),
    ]
    legacy_rows = [
        bronze_row("A", night(0), 10.0, 100.0),
        bronze_row("A", night(1), 17.0, 100.5),
        bronze_row("A", night(2), 1.0, 100.0),
        bronze_row("A", night(9)),
        bronze_row("B", night(0)),
    ]
    result_df = run(
        source_reconciliation, market_data_raw=raw_rows, market_data_legacy=legacy_rows
    )
    assert all_values(result_df) == [
        ("A", 3, 1, 1, 2, 1, 3.0),
        ("B", 0, 0, 1, 0, 0, None),
    ]


def test_column_profile_counts_values_and_flags_type_mismatches(run):
    rows = [
        bronze_row("", day(0), 0.0),
        bronze_row(None, day(0), -0.0),
        bronze_row("a", day(1), None),
    ]
    profile_df = run(lake_column_profile, market_data_raw=rows).filter(
        "table_name = 'market_data_raw' AND column_name IN ('symbol', 'date', 'close')"
    )
    assert all_values(profile_df.drop("table_name")) == [
        ("close", 4, "double", 3, 1, 1, False),
        ("date", 2, "date", 3, 0, 2, True),
        ("symbol", 1, "string", 3, 1, 2, False),
    ]


def test_reliability_uses_discrete_percentiles_and_breaks_ties_by_step_name(run):
    payloads = [
        *(
            {"status": "SUCCESS", "metrics": {DURATION: seconds}}
            for seconds in (4, 1, 2)
        ),
        {"status": "WARNING", "metrics": {DURATION: 30.5}},
        *(
            {"status": "FAILED", "current_step": step}
            for step in ("b", "a", None, None)
        ),
        # Deliberately truncated JSON.
        '{"status": "SUCCESS"',
    ]
    rows = [
        report(n, "gold", night(n % 7), payload) for n, payload in enumerate(payloads)
    ]
    rows.append(report("next week", "gold", night(6, hours=1), {}))
    assert all_values(run(run_reliability, run_reports=rows)) == [
        ("gold", day(0), 9, 3, 1, 4, 1, "a", 2.0, 30.5),
        ("gold", day(7), 1, 0, 0, 0, 0, None, None, None),
    ]


def test_alert_upsert_keeps_latest_severity_and_flags_withdrawn_alerts(run):
    march_31 = (date(2025, 3, 31) - day(0)).days
    returns = {
        "A": [(-1, 0.3), (0, 0.3), (1, 0.15), (2, 0.0)],
        "B": [(0, 0.0), (1, 0.15), (1, 0.2)],
    }
    rows = [
        snapshot_row(symbol, filed=march_31 + offset, return_30d=value)
        for symbol in returns
        for offset, value in returns[symbol]
    ]
    alerts_df = run(gold_alerts_upsert, snapshot_archive=rows).drop(
        "trade_date", "alert_type"
    )
    assert all_values(alerts_df) == [
        ("A", "MEDIUM", date(2025, 3, 30), date(2025, 4, 1), 3, True),
        ("B", "HIGH", date(2025, 4, 1), date(2025, 4, 1), 1, False),
    ]


def test_alert_summary_distinguishes_subtotals_from_null_keys(run):
    rows = [snapshot_row("A", return_30d=0.5)] * 2
    rows.append(snapshot_row(None, return_30d=0.15, volatility_7d=0.2))
    summary_df = run(
        alert_summary, snapshot_archive=rows, watchlist=watchlist_rows("A")
    )
    columns = ["rolled_up", "market", "alert_rows", "distinct_alerts", "assets"]
    assert values(summary_df.filter("rolled_up IN (11, 15)"), *columns) == [
        (11, None, 2, 2, 0),
        (11, "NX", 2, 1, 1),
        (15, None, 4, 3, 1),
    ]
    assert set(values(summary_df, "rolled_up")) == set(range(16))


def test_asset_profile_skips_bars_without_valid_close(run):
    bars = [(10.0, 1), (20.0, 2), (0.0, 99), (10.0, None), (10.0, 4), (15.0, 9)]
    rows = [bronze_row("A", day(n), *bar) for n, bar in enumerate(bars)]
    assert all_values(run(asset_profile, market_data_raw=rows)) == [
        (
            "A",
            5,
            day(0),
            day(5),
            15.0,
            0.5,
            approx(stdev([1, -0.5, 0, 0.5])),
            0.5,
            day(3),
            3.0,
        )
    ]


def test_market_breadth_excludes_bad_ticks_and_unlisted_assets(run):
    closes = {
        "A": [8.0, 10.0, 11.0],
        "B": [10.0, 9.0],
        "C": [5.0, 5.0],
        "D": [1.0, 9.0],
    }
    rows = [row for symbol in closes for row in history(symbol, closes[symbol])]
    rows += history("UNLISTED", [1.0, 1.1])
    assert all_values(
        run(market_breadth, market_data_raw=rows, watchlist=watchlist_rows(*closes))
    ) == [
        (
            "NX",
            day(1),
            3,
            1,
            1,
            1,
            approx(0.05),
            approx(stdev([0.25, -0.1, 0])),
            approx(105),
        ),
        ("NX", day(2), 1, 1, 0, 0, approx(0.1), None, approx(115.5)),
    ]


def test_top_movers_breaks_ties_at_cutoff_by_symbol(run):
    closes = {"Z": 800.0, **dict.fromkeys("aEDCB", 10.0), "FLAT": 8.0, "DOWN": 4.0}
    rows = [row for symbol in closes for row in history(symbol, [8.0, closes[symbol]])]
    movers_df = run(top_movers, market_data_raw=rows, watchlist=watchlist_rows(*closes))
    assert values(movers_df, "side", "place", "symbol", "return_1d") == [
        ("GAINER", 1, "Z", 99.0),
        *(("GAINER", rank, symbol, 0.25) for rank, symbol in enumerate("BCDE", 2)),
        ("LOSER", 1, "DOWN", -0.5),
    ]


def test_unlisted_assets_are_ranked_as_separate_market(run):
    rows = [row for symbol in "ABCD" for row in history(symbol, [5.0])]
    rows += history("E", [1.0] * 30 + [1.5])
    watchlist = watchlist_rows("E", "C") + watchlist_rows("B", market="SX")
    ranking_df = run(current_asset_ranking, market_data_raw=rows, watchlist=watchlist)
    ranks = values(ranking_df, "rank_position", "symbol", "market_rank")
    assert ranks == [(1, "E", 1), (2, "A", 1), (3, "B", 1), (4, "C", 2), (5, "D", 2)]


def test_abnormal_moves_require_twenty_prior_observations(run):
    closes = [8.0, 10.0] * 10 + [8.0]
    rows = [*history("A", closes), bronze_row("A", day(21), 24.0, 500)]
    rows += [*history("SHORT", closes[:-1]), bronze_row("SHORT", day(20), 99.0, 400)]
    assert all_values(run(abnormal_moves, market_data_raw=rows)) == [
        ("A", day(21), "PRICE", approx((2 - 0.025) / stdev([0.25, -0.2] * 10))),
        ("A", day(21), "VOLUME", 5.0),
    ]


def test_calendar_windows_keep_fixed_date_range_across_gaps(run):
    closes = {0: 4.0, 10: None, 11: 5.0, 33: 10.0, 34: 20.0, 40: 10.0}
    rows = [bronze_row("A", day(offset), close) for offset, close in closes.items()]
    last_row = all_values(run(calendar_window_features, market_data_raw=rows))[-1]
    assert last_row == (
        "A",
        day(40),
        10.0,
        15.0,
        11.25,
        approx(stdev([1, -0.5])),
        day(0),
        1.5,
    )


def test_quintiles_include_assets_without_forward_return(run):
    final_closes = {"A": 20.0, "B": 5.0, "C": None, "D": 10.0, "E": 0.0, "F": 15.0}
    rows = [
        row
        for symbol in final_closes
        for row in history(symbol, [10.0] * 7 + [final_closes[symbol]])
    ]
    assert all_values(run(score_forward_returns, market_data_raw=rows))[:5] == [
        (day(0), 1, 2, 2, 0.25, 0.5),
        (day(0), 2, 1, 0, None, None),
        (day(0), 3, 1, 1, 0.0, 0.0),
        (day(0), 4, 1, 0, None, None),
        (day(0), 5, 1, 1, 0.5, 1.0),
    ]


def test_forward_return_is_computed_for_each_consecutive_alert(run):
    rows = history("A", [8.0, 16.0, 8.0, 4.0, 5.0, 10.0, 0.0])
    assert all_values(run(alert_forward_returns, market_data_raw=rows)) == [
        ("HIGH_VOLATILITY", "HIGH", 1, 3, 0.25, 0.5, approx(2 / 3))
    ]
