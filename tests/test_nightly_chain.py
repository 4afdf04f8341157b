"""Tests for daily pipeline stages, reports, retries and restarts, using synthetic downloads."""

import json
import logging
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from barlake.monitoring.chains import find_resume_points
from barlake.monitoring.reports import read_lake_reports
from barlake.operators.alerts import build_gold_alerts
from barlake.operators.ranking import rank_assets
from barlake.plans import daily
from barlake.plans.bronze import run_bronze
from barlake.plans.gold import run_gold
from barlake.plans.history import summarise_partitions
from barlake.plans.publishing import define_gold_tables, refresh_catalog
from barlake.plans.silver import run_silver
from barlake.plans.stage import StageFailed, read_stage_outcome
from barlake.plans.views import register_views
from barlake.quality.validation import (
    count_defects_by_symbol,
    validate_gold,
    validate_silver,
)
from barlake.sources.catalog import CatalogTable, RefreshFailed
from barlake.sources.lake import ALERTS, BRONZE, LAYERS, RANKING, SILVER, Lake, Run
from tests.builders import (
    day,
    bronze_row,
    download_row,
    make_df,
    night,
    snapshot_row,
    values,
    write_tables,
)

PRICES_CSV = "Date,Close,Volume\n2026-05-28,10,5\n2026-05-29,12,5\n2026-06-01,9,5"


@pytest.fixture
def inputs(spark):
    """Return valid downloads for two symbols and a matching watchlist."""
    downloads = make_df(
        spark,
        "price_downloads",
        [download_row(1, PRICES_CSV), download_row(2, PRICES_CSV, "B")],
    )
    return downloads, make_df(spark, "watchlist", [{"symbol": "A"}, {"symbol": "B"}])


def read_report(lake, layer):
    return json.loads(lake.report_path(layer, Run(night(0))).read_text())


def get_file_mtimes(lake):
    root = Path(str(lake.root).removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


def with_snapshots(lake, *rows):
    lake.import_history(SILVER, make_df(lake.spark, "snapshot_archive", rows), "past")
    return lake


def test_daily_runs_append_and_write_reports_for_every_layer(lake, inputs, caplog):
    caplog.set_level(logging.INFO, "barlake")
    daily.run_daily(lake, night(0), *inputs)
    first_run_mtimes = get_file_mtimes(lake)
    catalog = daily.run_daily(lake, night(1), *inputs)

    assert first_run_mtimes.items() <= get_file_mtimes(lake).items()
    assert values(summarise_partitions(lake), "dataset", "row_count") == [
        *[("asset_ranking", 2), ("asset_ranking", 4), ("bronze", 6), ("bronze", 6)],
        *[("market_alerts", 2), ("market_alerts", 4), ("silver", 2), ("silver", 2)],
    ]
    assert (
        values(catalog[ALERTS].read(), "ingestion_date") == [day(0)] * 2 + [day(1)] * 4
    )
    assert {"silver: loaded rows: 12", "silver: deduplicated rows: 6"} <= set(
        caplog.messages
    )
    for layer in LAYERS:
        report = read_report(lake, layer)
        assert (report["layer"], report["status"]) == (layer, "SUCCESS")
        assert report["execution_timestamp"] == "2026-06-01T23:00:00+00:00"
        assert report["date_range"]["max_trade_date"] == "2026-06-01"
    resume_points = find_resume_points(read_lake_reports(lake))
    assert values(resume_points, "night", "resume_from") == [
        (day(0), None),
        (day(1), None),
    ]


def test_interrupted_run_resumes_and_rerun_is_idempotent(lake, inputs):
    interrupt_patch = patch(
        "barlake.plans.silver.validate_silver", side_effect=KeyboardInterrupt
    )
    with interrupt_patch, pytest.raises(KeyboardInterrupt):
        daily.run_daily(lake, night(0), *inputs)
    assert not lake.holds(RANKING)

    daily.run_daily(lake, night(0), *inputs)
    mtimes_before = get_file_mtimes(lake)
    daily.run_daily(lake, night(0), *inputs)

    assert get_file_mtimes(lake) == mtimes_before
    assert values(summarise_partitions(lake), "row_count", by=["dataset"]) == [
        2,
        6,
        2,
        2,
    ]


def test_stage_is_retried_after_first_failure(lake, inputs):
    with (
        patch.object(daily, "run_silver", side_effect=[OSError, {}]),
        patch.object(daily, "run_gold") as mock_gold,
        patch.object(daily, "refresh_catalog") as mock_refresh,
    ):
        daily.run_daily(lake, night(0), *inputs)
    assert (mock_gold.call_count, mock_refresh.call_count) == (1, 1)


def test_pipeline_aborts_when_stage_fails_twice(lake, inputs):
    failure_patch = patch("barlake.plans.silver.select_best_bars", side_effect=OSError)
    with (
        failure_patch as mock_select,
        pytest.raises(StageFailed, match="Bronze data deduplication"),
    ):
        daily.run_daily(lake, night(0), *inputs)

    report = read_report(lake, "silver")
    assert mock_select.call_count == 2
    assert (report["pipeline_status"], report["status"]) == ("FAILED", "FAILED")
    assert "metrics" not in report
    assert not lake.report_folder("gold").exists()


def test_validation_failure_does_not_block_bronze_write(spark, lake, inputs):
    without_volume = make_df(
        spark, "price_downloads", [download_row(1, "Date,Close\n2026-06-01,1")]
    )
    report = run_bronze(lake, night(0), without_volume, inputs[1])

    assert (report["pipeline_status"], report["status"]) == ("SUCCESS", "FAILED")
    assert report["missing_columns"] == ["volume"]
    assert read_stage_outcome(lake, "bronze", night(0)).first()[3:] == (
        "Bronze data exportation",
        ["volume"],
        1,
    )
    assert lake.read(BRONZE).count() == 1


def test_extra_source_column_is_stored_and_reported(spark, lake, inputs):
    download = download_row(1, "Date,Close,Volume,Dividends\n2026-06-01,10,5,0.25")
    report = run_bronze(
        lake, night(0), make_df(spark, "price_downloads", [download]), inputs[1]
    )
    assert report["schema"]["dtypes"]["dividends"] == "double"
    assert values(lake.read(BRONZE), "dividends") == [0.25]


@pytest.mark.parametrize(
    ("layer", "dropped", "step"),
    [
        ("bronze", None, "Market data fetching"),
        ("silver", None, "Bronze data loading"),
        ("silver", "close", "Bronze data deduplication"),
        ("gold", "sma_30", "Silver data loading"),
    ],
)
def test_invalid_input_reports_failed_step(spark, lake, inputs, layer, dropped, step):
    if dropped:
        bronze = make_df(spark, "market_data_raw", [bronze_row("A", day(0))])
        lake.import_history(BRONZE, bronze.drop(dropped), "past")
        silver = make_df(spark, "snapshot_archive", [snapshot_row()])
        lake.import_history(SILVER, silver.drop(dropped), "past")
    failed_downloads = make_df(
        spark,
        "price_downloads",
        [download_row(1, PRICES_CSV, error_message="timed out")],
    )
    stages = {
        "bronze": lambda: run_bronze(lake, night(0), failed_downloads, inputs[1]),
        "silver": lambda: run_silver(lake, night(0)),
        "gold": lambda: run_gold(lake, night(0)),
    }
    with pytest.raises(StageFailed, match=step):
        stages[layer]()
    outcome = read_stage_outcome(lake, layer, night(0)).first()
    assert outcome == (layer, "FAILED", "FAILED", step, None, 0)
    assert "metrics" not in read_report(lake, layer)


def test_second_run_on_same_day_returns_only_its_own_ranking(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables", price_downloads=[download_row(1, PRICES_CSV)]
    )
    first_ranking, second_ranking = (
        daily.daily_lake_run(
            spark, tables_dir, str(tmp_path / "lake"), night(0, minutes=minutes)
        )
        for minutes in (0, 30)
    )
    assert values(first_ranking, "rank_position", "alert_count") == [(1, 1)]
    assert values(second_ranking, "rank_position", "alert_count") == [(1, 2), (2, 2)]


def test_gold_latest_only_excludes_older_snapshots(lake):
    with_snapshots(lake, snapshot_row("OLD", filed=-1), snapshot_row("NEW"))
    run_gold(lake, night(0), latest_only=True)
    assert values(lake.read(RANKING), "symbol") == ["NEW"]


def test_catalog_refresh_registers_partitions_and_rejects_other_lake(
    spark, lake, tmp_path
):
    run_gold(with_snapshots(lake, snapshot_row()), night(0))
    assert define_gold_tables(lake, "one_lake")[RANKING].read().count() == 0
    mtimes_before = get_file_mtimes(lake)

    for _ in range(2):
        assert refresh_catalog(lake, "one_lake")[RANKING].read().count() == 1
    assert get_file_mtimes(lake) == mtimes_before
    with pytest.raises(RefreshFailed, match="lies over"):
        refresh_catalog(Lake(spark, str(tmp_path / "other")), "one_lake")


def test_gold_stays_readable_when_silver_widens_volume_type(spark, lake):
    run_gold(with_snapshots(lake, snapshot_row(volume=5)), night(0))
    refresh_catalog(lake)
    widened_df = make_df(spark, "snapshot_archive", [snapshot_row()]).withColumn(
        "volume", lit(7.0)
    )
    lake.append(SILVER, widened_df, Run(night(1)))
    run_gold(lake, night(1))
    assert values(refresh_catalog(lake)[RANKING].read(), "volume") == [5, 5, 7]


@pytest.mark.parametrize("volume", [7.5, 1e19, 2.0**63])
def test_gold_rejects_lossy_volume_cast(spark, lake, volume):
    run_gold(with_snapshots(lake, snapshot_row(volume=5)), night(0))
    widened_df = make_df(spark, "snapshot_archive", [snapshot_row()]).withColumn(
        "volume", lit(volume)
    )
    lake.append(SILVER, widened_df, Run(night(1)))
    with pytest.raises(StageFailed, match="bigint, which cannot hold"):
        run_gold(lake, night(1))
    assert values(lake.read(RANKING), "volume") == [5]


def test_refresh_warns_about_in_memory_catalog(lake, caplog):
    run_gold(with_snapshots(lake, snapshot_row()), night(0))
    refresh_catalog(lake, "for_other_sessions")
    assert "configure a metastore" in caplog.text


def test_empty_lake_has_no_reports_or_partitions(spark, lake):
    assert register_views(lake) == ["reports"]
    assert spark.table("reports").count() == 0
    with pytest.raises(FileNotFoundError, match="holds no data"):
        summarise_partitions(lake)


def test_refresh_error_includes_cause(spark):
    with pytest.raises(RefreshFailed, match="TABLE_OR_VIEW_NOT_FOUND"):
        CatalogTable(spark, "default", "no_such_table").refresh()


def test_silver_validation_detects_missing_symbols_and_duplicate_bars(spark):
    bronze = make_df(
        spark, "market_data_raw", [bronze_row(symbol, day(0)) for symbol in "CBA"]
    )
    history = make_df(
        spark, "snapshot_archive", [snapshot_row("A", close=1.0, volume=1)] * 3
    )
    result = validate_silver(bronze, count_defects_by_symbol(history), history.limit(1))

    metrics = result.sections["metrics"]
    assert result.status == "WARNING"
    assert (metrics["missing_assets"], metrics["duplicated_trade_records"]) == (
        ["B", "C"],
        1,
    )
    failed_result = validate_silver(
        bronze, count_defects_by_symbol(history), history.drop("sma_7")
    )
    assert (failed_result.status, failed_result.sections) == (
        "FAILED",
        {"missing_columns": ["sma_7"]},
    )


def test_gold_validation_detects_invalid_ranks_and_alerts(spark):
    snapshots = make_df(spark, "snapshot_archive", [snapshot_row(return_30d=0.5)] * 3)
    ranking = rank_assets(snapshots).replace({1: 0, 2: 3}, subset="rank_position")
    alerts = build_gold_alerts(snapshots).replace(
        {"HIGH": None, "STRONG_POSITIVE_RETURN": "OTHER"}
    )
    metrics = validate_gold(ranking, alerts).sections["metrics"]

    assert (metrics["duplicated_ranks"], metrics["invalid_rank_positions"]) == (1, 1)
    assert (metrics["duplicated_alerts"], metrics["invalid_alert_types"]) == (1, 3)
    assert (metrics["null_alert_severity"], metrics["invalid_severity"]) == (3, 0)
    missing_columns = validate_gold(ranking, alerts.drop("severity")).sections[
        "missing_columns"
    ]
    assert missing_columns == {"asset_ranking": [], "market_alerts": ["severity"]}
