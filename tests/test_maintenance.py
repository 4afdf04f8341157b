"""Tests for merge, backfill, compaction and versioning invariants on edge-case tables."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col
from pytest import approx

from barlake.maintenance import compaction
from barlake.maintenance.alert_merge import alert_table, merge_alerts, read_alerts
from barlake.maintenance.backfill import backfill_snapshots, build_daily_snapshots
from barlake.maintenance.bar_merge import (
    bar_table,
    feature_table,
    merge_bars,
    merge_features,
)
from barlake.maintenance.splits import adjust_for_splits, find_restatements
from barlake.maintenance.versions import bars_as_of, build_version_history
from barlake.operators.bars import drop_null_keys, select_best_bars
from barlake.quality.quarantine import quarantine_invalid_bars
from barlake.schemas import SILVER_COLUMNS
from barlake.sources.tables import Tables, split_loads
from barlake.sql_definitions import load_sql_definition
from tests.builders import (
    day,
    bronze_row,
    make_df,
    history,
    night,
    snapshot_row,
    values,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def bronze(spark, awkward_dir):
    return Tables(spark, awkward_dir).bronze


def test_bar_merge_is_order_independent_and_idempotent(
    spark, bronze, awkward_dir, tmp_path
):
    table = bar_table(spark, str(tmp_path))
    for load in reversed(split_loads(bronze, day(20))):
        merge_bars(table, load)

    assert merge_bars(table, bronze).count() == 0
    assert_same_rows(
        table.read().drop("merge_action"), run_sql("{{best_bars}}", awkward_dir)
    )


def test_incremental_features_match_full_recomputation(
    spark, bronze, awkward_dir, tmp_path
):
    table = feature_table(spark, str(tmp_path))
    earlier, later = split_loads(bronze, day(20))
    merge_features(table, earlier)
    merge_features(table, later)

    assert merge_features(table, later).count() == 0
    expected = run_sql("{{market_features}}", awkward_dir)
    assert_same_rows(table.read().select(SILVER_COLUMNS), expected)


def test_correction_affects_only_the_revised_bar_and_next_thirty(spark, tmp_path):
    table = feature_table(spark, str(tmp_path))
    merge_features(table, make_df(spark, "market_data_raw", history("A", [10.0] * 50)))
    updates = [
        bronze_row("A", day(5), 11.0, at=night(1)),
        bronze_row("A", day(45), 10.0, at=night(1)),
    ]
    affected = merge_features(table, make_df(spark, "market_data_raw", updates))
    assert values(affected, "trade_date", "reason") == [
        (day(5), "REVISED"),
        *((day(n), "DEPENDENT") for n in range(6, 36)),
    ]


@pytest.mark.parametrize(
    ("stored", "merge", "months"),
    [
        (bar_table, merge_bars, {"202609"}),
        (alert_table, merge_alerts, {"202609"}),
        (feature_table, merge_features, {"202608", "202609", "202610"}),
    ],
)
def test_merge_prunes_unneeded_month_partitions(spark, tmp_path, stored, merge, months):
    def make_load(day_offsets):
        if merge is merge_alerts:
            return make_df(
                spark, "snapshot_archive", [snapshot_row(dated=n) for n in day_offsets]
            )
        return make_df(
            spark, "market_data_raw", [bronze_row("A", day(n)) for n in day_offsets]
        )

    table = stored(spark, str(tmp_path))
    merge(table, make_load(range(365)))
    with patch.object(table, "upsert", wraps=table.upsert) as upsert:
        merge(table, make_load([100]))

    changes = upsert.call_args.args[0]
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"part=(\d+)", str(changes.inputFiles()))) == months
    assert re.search(r"PartitionFilters: \[[^]]*202609", plan)


def test_features_span_date_gaps_after_interrupted_merge(spark, tmp_path):
    table = feature_table(spark, str(tmp_path / "features"))
    loads = [
        history("A", map(float, range(1, 21)), first_day=200),
        history("A", map(float, range(1, 41))),
        [bronze_row("A", day(500), 7.0)],
        [bronze_row("A", day(100), 9.0)],
    ]
    merge_features(table, make_df(spark, "market_data_raw", loads[0]))
    with patch.object(table, "read_beside", side_effect=OSError), pytest.raises(
        OSError
    ):
        merge_features(table, make_df(spark, "market_data_raw", loads[1]))
    for load in loads[2:]:
        merge_features(table, make_df(spark, "market_data_raw", load))

    data_dir = write_tables(tmp_path, market_data_raw=sum(loads, []))
    assert_same_rows(
        table.read().select(SILVER_COLUMNS), run_sql("{{market_features}}", data_dir)
    )


def test_alert_merge_handles_overlapping_and_out_of_order_loads(
    spark, awkward_dir, tmp_path
):
    snapshots = Tables(spark, awkward_dir).snapshots
    table = alert_table(spark, str(tmp_path))
    earlier, later = split_loads(snapshots, date(2025, 3, 26))
    for load in (later, earlier, snapshots, earlier):
        merge_alerts(table, load)
    assert_same_rows(read_alerts(table), run_sql("{{gold_alerts_upsert}}", awkward_dir))


def test_backfill_rerun_overwrites_only_its_input_dates(spark, tmp_path):
    first = [
        bronze_row("A", day(0), 1.0, at=night(0)),
        bronze_row("A", day(1), 2.0, at=night(1)),
    ]
    second = [bronze_row("A", day(1), 3.0, at=night(1))]
    backfill_snapshots(make_df(spark, "market_data_raw", first), str(tmp_path))
    snapshots = backfill_snapshots(
        make_df(spark, "market_data_raw", second), str(tmp_path)
    )
    assert values(snapshots, "ingestion_date", "close") == [
        (day(0), 1.0),
        (day(1), 3.0),
    ]


@pytest.mark.parametrize("partitions", [1, 4])
def test_daily_snapshots_of_long_histories_match_reference_sql(
    spark, tmp_path, partitions
):
    rows = [
        bronze_row("undated", None),
        bronze_row("undated", None, None, None, night(2)),
    ]
    for symbol in ("A", "", None):
        closes = [float(n) for n in range(1, 161)]
        rows += history(symbol, closes, -160) * 2 + [bronze_row(symbol, None)]
        rows += history(symbol, [2 * close for close in closes], -160, at=night(1))
        rows += history(symbol, closes, -160, at=night(1, minutes=5))
        rows += history(symbol, [None] * 160, -158, at=night(2))
        rows += history(symbol, closes[:40], -65, at=night(3))
    data_dir = write_tables(tmp_path, market_data_raw=rows)

    snapshots = build_daily_snapshots(
        Tables(spark, data_dir).bronze.repartition(partitions)
    )

    assert_same_rows(
        snapshots, run_sql(load_sql_definition("snapshot_backfill"), data_dir)
    )


def test_snapshots_fall_back_to_older_bars_when_first_ingestion_date_is_null(spark):
    rows = history("A", [float(n) for n in range(1, 41)])
    rows += [{**row, "ingestion_date": None} for row in rows[-5:]]
    rows += [bronze_row("A", day(35), 99.0, at=night(1))]
    snapshots = build_daily_snapshots(
        make_df(spark, "market_data_raw", rows).coalesce(1)
    )
    assert values(snapshots, "close", "return_30d", by=["ingestion_date"])[0] == (
        35.0,
        6.0,
    )


def test_compaction_preserves_best_bars(bronze, tmp_path):
    compacted = compaction.compact_bronze(bronze, str(tmp_path / "compact"))
    as_bronze = compacted.withColumnRenamed("last_ingested", "ingestion_timestamp")
    assert_same_rows(select_best_bars(as_bronze), select_best_bars(bronze))
    with pytest.raises(FileExistsError):
        compaction.compact_bronze(bronze, str(tmp_path / "compact"))


def test_compaction_that_loses_rows_is_not_published(bronze, tmp_path):
    incomplete = compaction.collapse_copies(bronze.dropna())
    with (
        patch.object(compaction, "collapse_copies", return_value=incomplete),
        pytest.raises(RuntimeError, match="accounts for"),
    ):
        compaction.compact_bronze(bronze, str(tmp_path / "compact"))
    assert not (tmp_path / "compact").exists()


def test_union_of_valid_and_quarantined_rows_equals_input(bronze, tmp_path):
    valid, quarantined = quarantine_invalid_bars(bronze, str(tmp_path))
    assert_same_rows(valid.union(quarantined.drop("reasons")), bronze)


def test_version_history_supports_point_in_time_queries(bronze):
    columns = ["symbol", "trade_date", "close", "volume"]
    versions = build_version_history(bronze)
    for as_of in (night(0), night(20, minutes=30)):
        expected = drop_null_keys(
            select_best_bars(bronze.filter(col("ingestion_timestamp") <= as_of))
        )
        assert_same_rows(
            bars_as_of(versions, as_of).select(columns), expected.select(columns)
        )


def test_stock_split_is_detected_and_closes_are_adjusted(spark):
    pre_split = history("A", [100.0, 102.0, 104.0, 106.0, 108.0], at=night(4))
    post_split = history("A", [52.0, 53.0, 54.0, 55.0], first_day=2, at=night(5))
    bronze = make_df(spark, "market_data_raw", pre_split + post_split)

    assert values(find_restatements(bronze), "factor", "stale_bars") == [(2.0, 2)]
    adjusted = values(adjust_for_splits(bronze), "adjusted_close", by=["trade_date"])
    assert adjusted == approx([50.0, 51.0, 52.0, 53.0, 54.0, 55.0])
