"""Tests for detecting and repairing source data errors, using synthetic defects."""

from pytest import approx

from barlake.analytics.hindsight import alert_revisions
from barlake.maintenance.refetch import refetch_plan
from barlake.maintenance.repair import repaired_asset_ranking
from barlake.quality.dividends import dividend_reconciliation
from barlake.quality.incoming import download_changes
from tests.builders import (
    day,
    bronze_row,
    download_row,
    history,
    watchlist_rows,
    night,
    values,
    weekdays,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql


def test_download_dry_run_reports_each_change_type(spark, tmp_path):
    csv_body = "Date,Close,Volume\n2026-06-01,10,100\n2026-06-02,5,100\n2026-06-03,1,\n2026-06-04,1,1"
    tables_dir = write_tables(
        tmp_path,
        market_data_raw=history("A", [10.0] * 3),
        price_downloads=[download_row(1, csv_body)],
    )
    assert download_changes(spark, tables_dir).collect() == [("A", 1, 1, 1, 1, 0.5)]


def test_refetch_plan_lists_restated_incomplete_and_missing_date_ranges(
    spark, tmp_path
):
    rows = [
        *history("A", [100.0] * 5, at=night(4)),
        *history("A", [50.0, 50.0, 50.0, None], first_day=2, at=night(5)),
        bronze_row("A", day(8), 50.0, at=night(8)),
    ]
    tables_dir = write_tables(
        tmp_path,
        market_data_raw=rows,
        watchlist=[{"symbol": symbol, "market": "NX"} for symbol in ("A", "NEVER")],
        market_sessions=[
            {"market": "NX", "session_date": day(n)} for n in range(-3, 12)
        ],
    )
    assert values(
        refetch_plan(spark, tables_dir), "symbol", "first_date", "last_date", "reason"
    ) == [
        ("A", day(0), day(1), "RESTATED"),
        ("A", day(5), day(5), "INCOMPLETE"),
        ("A", day(6), day(7), "MISSING"),
        ("NEVER", day(-3), day(8), "MISSING"),
    ]


def test_dividend_is_inferred_only_from_persistent_adjustment_change(spark, tmp_path):
    adj_closes = [98.0, 98.0, 98.0, 100.0, 100.0, 99.0, 100.0, 100.0]
    tables_dir = write_tables(
        tmp_path,
        market_data_raw=[
            bronze_row("A", day(n), 100.0, adj_close=price)
            for n, price in enumerate(adj_closes)
        ],
        market_data_legacy=[
            bronze_row(symbol, night(3), dividends=2.0) for symbol in "AB"
        ],
    )
    dividends = dividend_reconciliation(spark, tables_dir)
    assert values(dividends, "symbol", "trade_date", "implied_dividend", "status") == [
        ("A", day(3), approx(2.0), "AGREED"),
        ("B", day(3), None, "RECORDED_ONLY"),
    ]


def test_unrecorded_dividend_status_reflects_plausibility_and_coverage(run):
    prior_adj_close = {"HUGE": 50.0, "KNOWN": 98.0, "UNKNOWN": 98.0}
    rows = [
        bronze_row(
            symbol, day(n), 100.0, adj_close=prior_adj_close[symbol] if n < 2 else 100.0
        )
        for symbol in prior_adj_close
        for n in range(4)
    ]
    legacy_rows = [bronze_row("KNOWN", night(n), dividends=0.0) for n in range(4)]
    dividends = run(
        dividend_reconciliation, market_data_raw=rows, market_data_legacy=legacy_rows
    )
    statuses = values(dividends, "status", by=["symbol"])
    assert statuses == ["IMPLAUSIBLE", "IMPLIED_ONLY", "NOT_COVERED"]


def test_legacy_only_bar_is_neither_new_nor_missing(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        market_data_raw=[bronze_row("A", day(0)), bronze_row("A", day(2))],
        market_data_legacy=[bronze_row("A", night(1), ingestion_timestamp=None)],
        price_downloads=[download_row(1, "Date,Close,Volume\n2026-06-02,10,100")],
        watchlist=watchlist_rows("A"),
        market_sessions=weekdays(0, 2),
    )
    assert download_changes(spark, tables_dir).collect() == [("A", 0, 1, 0, 0, None)]
    assert refetch_plan(spark, tables_dir).collect() == []


def test_revisions_classify_alerts_as_confirmed_missed_regraded_or_withdrawn(
    spark, tmp_path
):
    closes_by_symbol = {
        "CONFIRMED": (15.0, 14.0),
        "MISSED": (10.0, 15.0),
        "REGRADED": (15.0, 10.5),
        "WITHDRAWN": (15.0, 10.0),
    }
    rows = []
    for symbol, (original_close, corrected_close) in closes_by_symbol.items():
        rows += history(symbol, [10.0, 10.0, original_close], at=night(2))
        rows.append(bronze_row(symbol, day(2), corrected_close, at=night(3)))
    revisions = alert_revisions(spark, write_tables(tmp_path, market_data_raw=rows))
    assert values(revisions, "verdict", by=["symbol"]) == list(closes_by_symbol)


def test_repaired_ranking_matches_clean_data_ranking(spark, tmp_path):
    growth = {"BEST": 1.01, "SPLIT": 1.005, "SLOW": 1.001, "TICK": 0.999}
    closes = {
        symbol: [50 * rate**n for n in range(40)] for symbol, rate in growth.items()
    }
    clean_rows = [row for symbol in closes for row in history(symbol, closes[symbol])]
    bad_rows = [
        bronze_row(
            "TICK",
            day(39),
            100 * closes["TICK"][39],
            at=night(1),
            open=closes["TICK"][39],
        ),
        *history(
            "SPLIT", [close / 2 for close in closes["SPLIT"][30:]], 30, at=night(1)
        ),
    ]
    clean_dir = write_tables(tmp_path / "undamaged", market_data_raw=clean_rows)
    ranking = repaired_asset_ranking(
        spark, write_tables(tmp_path, market_data_raw=clean_rows + bad_rows)
    )

    columns = ["symbol", "score_final", "rank_position"]
    assert values(ranking, "symbol", by=["raw_rank"]) == [
        "TICK",
        "BEST",
        "SLOW",
        "SPLIT",
    ]
    expected = run_sql("{{current_asset_ranking}}", clean_dir).select(columns)
    assert_same_rows(ranking.select(columns), expected)


def test_repair_preserves_all_assets_in_edge_case_data(spark, awkward_dir):
    ranking = repaired_asset_ranking(spark, awkward_dir)
    expected_sql = (
        "SELECT symbol, score_final AS raw_score FROM ({{current_asset_ranking}})"
    )
    assert_same_rows(
        ranking.select("symbol", "raw_score"), run_sql(expected_sql, awkward_dir)
    )
