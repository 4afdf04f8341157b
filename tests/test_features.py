"""Tests for best-bar selection and features against hand-calculated values."""

from itertools import combinations, product

import pytest
from pytest import approx

from barlake.analytics.feature_variants import sweep_windows
from barlake.functions.scoring import trend_signal
from barlake.operators.bars import (
    best_rows,
    drop_null_keys,
    select_best_bars,
    with_trade_date,
)
from barlake.operators.features import (
    add_features,
    get_latest_features,
    write_feature_history,
)
from barlake.operators.packed_bars import CHUNK_ROWS, best_rows_packed
from barlake.sources.tables import Tables
from tests.builders import day, bronze_row, make_df, history, night, values
from tests.comparison import assert_same_rows


def build_best_bars(spark, bronze_rows):
    return select_best_bars(make_df(spark, "market_data_raw", bronze_rows))


@pytest.fixture(scope="module")
def awkward_bars(spark, awkward_dir):
    return select_best_bars(Tables(spark, awkward_dir).bronze)


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        pytest.param((9.0, 1, 2), (10.0, 5, 1), id="newer"),
        pytest.param((9.0, 1, 1), (None, 5, 2), id="complete though older"),
        pytest.param((None, 1, 2), (10.0, None, 1), id="newer among incomplete"),
        pytest.param((0.0, -1, 2), (10.0, 5, 1), id="bad values count as present"),
        pytest.param((10.0, 1, 1), (9.0, 5, 1), id="higher close in one run"),
        pytest.param((10.0, 5, 1), (10.0, 1, 1), id="then higher volume"),
    ],
)
def test_deduplication_keeps_the_best_row_intact(spark, winner, loser):
    rows = [
        bronze_row("A", day(0), close, volume, night(n))
        for close, volume, n in (loser, winner)
    ]
    best = values(
        build_best_bars(spark, [*rows, rows[0]]),
        "close",
        "volume",
        "ingestion_timestamp",
    )
    assert best == [(*winner[:2], night(winner[2]))]


def test_deduplication_is_idempotent(awkward_bars):
    assert_same_rows(best_rows(awkward_bars.union(awkward_bars)), awkward_bars)


@pytest.mark.parametrize("chunk_rows", [7, CHUNK_ROWS])
def test_packed_deduplication_matches_unpacked_for_any_chunk_size(
    spark, awkward_dir, chunk_rows
):
    bronze = with_trade_date(Tables(spark, awkward_dir).bronze).repartition(5)
    packed = best_rows_packed(bronze, ["open"], chunk_rows)
    assert_same_rows(packed, best_rows(bronze, tie_breakers=["open"]))


def test_packed_deduplication_matches_unpacked_for_any_duplicate_pair(spark):
    candidates = product(
        [None, -1.0, 2.0, float("nan")], [None, 2**62, 2**62 + 1], [None, night(0)]
    )
    rows = [
        bronze_row(
            None, day(n) if n else None, close, volume, ingestion_timestamp=ingested_at
        )
        for n, pair in enumerate(combinations(candidates, 2))
        for close, volume, ingested_at in pair
    ]
    bronze = make_df(spark, "market_data_raw", rows).repartition(3)
    packed, unpacked = (
        select_best_bars(bronze, packed=packed).collect() for packed in (True, False)
    )
    assert sorted(map(repr, packed)) == sorted(map(repr, unpacked))


def test_null_close_propagates_to_returns_but_not_moving_averages(spark):
    features = add_features(
        build_best_bars(spark, history("A", [10.0, 11.0, None, 12.1, 12.1, 11.0]))
    )

    def collect_column(name):
        return values(features, name, by=["trade_date"])

    assert collect_column("return_1d") == approx([None, 0.1, None, None, 0.0, -1 / 11])
    assert collect_column("sma_7") == approx([10.0, 10.5, 10.5, 33.1 / 3, 11.3, 11.24])
    assert collect_column("volatility_7d") == approx(
        [None] * 4 + [0.070711, 0.095491], abs=1e-6
    )


def test_windows_count_bars_rather_than_days(spark):
    weekly_rows = [bronze_row("A", day(7 * n), 100.0 + n) for n in range(32)]
    features = add_features(build_best_bars(spark, weekly_rows))
    assert values(features, "return_30d", by=["trade_date"])[29:] == approx(
        [None, 0.3, 30 / 101]
    )
    assert values(features, "sma_30", by=["trade_date"])[-1] == approx(116.5)


def test_constant_closes_show_no_trend(spark):
    prices = [0.1, 0.7, 19.99, 123456.789]
    rows = [
        row for price in prices for row in history(str(price), [*[price] * 40, None])
    ]
    bars = build_best_bars(spark, rows)
    for features in (add_features(bars), get_latest_features(bars)):
        assert set(values(features.withColumn("trend", trend_signal()), "trend")) == {0}


def test_features_have_no_lookahead_bias(awkward_bars):
    within_cutoff = awkward_bars["trade_date"] <= day(-20)
    as_of_features = add_features(awkward_bars.filter(within_cutoff))
    assert_same_rows(as_of_features, add_features(awkward_bars).filter(within_cutoff))


def test_features_do_not_depend_on_block_size(awkward_bars):
    assert_same_rows(
        add_features(awkward_bars, block_rows=17), add_features(awkward_bars)
    )


def test_null_date_bar_is_latest_only_if_symbol_has_no_dated_bars(spark):
    rows = [
        bronze_row("A", None, 99.0),
        bronze_row("A", day(0), 1.0),
        bronze_row("B", None, 5.0),
    ]
    latest = values(
        get_latest_features(build_best_bars(spark, rows)),
        "symbol",
        "trade_date",
        "sma_7",
    )
    assert latest == [("A", day(0), 1.0), ("B", None, 5.0)]


def test_window_sweep_matches_features_with_the_same_window_size(awkward_bars):
    actual = sweep_windows(awkward_bars, [7]).drop("window_rows")
    features = add_features(drop_null_keys(awkward_bars), short=7, long=7)
    expected = features.select(
        "symbol", "trade_date", "return_7d", "sma_7", "volatility_7d"
    )
    assert_same_rows(actual, expected.toDF(*actual.columns))


def test_feature_history_is_sorted_across_output_files(spark, sample_dir, tmp_path):
    write_feature_history(
        Tables(spark, sample_dir).bronze.dropna(), str(tmp_path / "history")
    )
    files = sorted(map(str, (tmp_path / "history").glob("*.parquet")))
    keys = [row[:2] for file in files for row in spark.read.parquet(file).collect()]
    assert len(files) > 1
    assert keys == sorted(keys)
