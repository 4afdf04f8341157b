"""Tests for bronze data quality audits against hand-calculated results."""

from barlake.quality.coverage import (
    missing_assets_by_day,
    session_gaps,
    stale_assets,
    unlisted_symbols,
)
from barlake.quality.deliveries import duplicate_profile, late_arrivals
from barlake.quality.quarantine import bar_quarantine
from tests.builders import (
    day,
    bronze_row,
    history,
    watchlist_rows,
    night,
    values,
    weekdays,
)


def test_distinguishes_exact_duplicates_from_conflicts(run):
    rows = [
        *[bronze_row("A", day(0))] * 3,
        bronze_row("A", day(1)),
        bronze_row("A", day(1), None),
    ]
    (profile,) = run(
        duplicate_profile, market_data_raw=[*rows, bronze_row("A", None)]
    ).collect()
    assert (profile.row_count, profile.bars, profile.extra_rows) == (6, 3, 3)
    assert (
        profile.duplicate_groups,
        profile.conflicting_groups,
        profile.max_copies,
    ) == (2, 1, 3)


def test_days_missing_counts_ingestion_days_not_calendar_days(run):
    rows = [
        bronze_row(symbol, None, at=night(n)) for symbol, n in zip("aAaa", (0, 1, 5, 9))
    ]
    missing_df = run(
        missing_assets_by_day, market_data_raw=rows, watchlist=watchlist_rows("A")
    )
    assert values(missing_df, "ingestion_date", "last_delivered", "days_missing") == [
        (day(0), None, 1),
        (day(5), day(1), 1),
        (day(9), day(1), 2),
    ]


def test_session_gap_spans_weekend_and_ignores_weekend_bars(run):
    monday_to_tuesday = history("A", [1.0, 1.0, 1.0, None, None, 1.0, None, None, 1.0])
    gaps_df = run(
        session_gaps,
        market_data_raw=monday_to_tuesday,
        watchlist=watchlist_rows("A"),
        market_sessions=weekdays(-7, 20),
    )
    assert values(gaps_df, "gap_start", "gap_end", "missing_sessions") == [
        (day(3), day(7), 3)
    ]


def test_assets_are_stale_after_three_sessions_and_frozen_after_seven_bars(run):
    rows = [
        *history("FRESH", [2.0] * 3 + [1.0] * 6),
        *history("FROZEN", [2.0] * 4 + [1.0] * 7),
        *history("STALE", [1.0] * 8),
    ]
    symbols = ["FRESH", "FROZEN", "NO_DATA", "STALE"]
    tables = {"watchlist": watchlist_rows(*symbols), "market_sessions": weekdays(0, 20)}
    assets_df = run(stale_assets, market_data_raw=rows, **tables)
    assert values(assets_df, "status", by=["symbol"]) == symbols


def test_late_arrivals_exclude_initial_backfill(run):
    rows = [
        *history("A", [1.0, 1.0, None, None], first_day=-1),
        bronze_row("A", day(1), at=night(4)),
        bronze_row("A", day(0), 2.0, at=night(4)),
    ]
    assert sorted(run(late_arrivals, market_data_raw=rows).collect()) == [
        (day(-1), 1, 0, 0, 0, 0, None),
        (day(0), 0, 1, 0, 0, 1, 0),
        (day(1), 0, 0, 1, 0, 0, 3),
        (day(2), 0, 0, 0, 1, 0, None),
    ]


def test_symbol_suggestions_normalize_only_padding_and_ascii_case(run):
    rows = [bronze_row(symbol, day(0)) for symbol in ("SS", "\tss\u00a0", "S S", "ß")]
    unlisted_df = run(
        unlisted_symbols, market_data_raw=rows, watchlist=watchlist_rows("SS")
    )
    suggestions = dict(values(unlisted_df, "symbol", "suggested_symbol"))
    assert suggestions == {"\tss\u00a0": "SS", "S S": None, "ß": None}


def test_quarantined_row_lists_all_failed_rules(run):
    rows = [
        bronze_row("A", day(0), high=None, low=9.0),
        bronze_row(" ", None, 0.0, -1, low=1.0),
    ]
    assert values(run(bar_quarantine, market_data_raw=rows), "reasons") == [
        ["NO_SYMBOL", "NO_DATE", "BAD_PRICE", "BAD_VOLUME", "BAD_RANGE"]
    ]
