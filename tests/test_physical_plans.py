"""Tests for the physical plan properties that drive cost at scale: scans, shuffles and sorts."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit, repeat

from barlake.maintenance.backfill import build_daily_snapshots
from barlake.operators.features import feature_history
from barlake.operators.joins import broadcast_if_small
from barlake.plans.history import import_tables
from barlake.plans.silver import silver_transform
from barlake.queries import table_queries
from barlake.sources.downloads import parse_downloads
from barlake.sources.lake import BRONZE
from barlake.sources.tables import Tables
from barlake.sources.workspace import pin


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count(node, plan):
    return len(re.findall(rf"[+:]- {node}\b", plan))


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_executed_plan(table_queries()[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("market_alerts", 0),
        ("download_outcomes", 0),
        ("ranking_top_20", 0),
        ("approx_score_percentile", 0),
        ("best_bars", 1),
        ("abnormal_moves", 2),
        ("alert_episodes", 2),
        ("asset_profile", 2),
        ("calendar_window_features", 2),
        ("feature_window_sweep", 2),
        ("period_bars", 2),
        ("trend_crossovers", 2),
    ],
)
def test_query_has_single_scan_and_expected_shuffle_count(plan, name, shuffles):
    executed_plan = plan(name)
    assert (count("FileScan", executed_plan), count("Exchange", executed_plan)) == (
        1,
        shuffles,
    )
    assert "SinglePartition" not in executed_plan
    assert "BatchEvalPython" not in executed_plan


def test_duplicate_bars_are_partially_aggregated_before_shuffle(plan):
    _, before_shuffle = plan("best_bars").split("Exchange")
    assert "partial_max" in before_shuffle
    assert "adj_close" not in before_shuffle


def test_silver_avoids_sort_aggregate_and_shuffle_on_bar_key(spark, sample_dir):
    original_conf = spark.conf.getAll
    with patch("barlake.plans.silver.pin", wraps=pin) as mock_pin:
        silver_transform(spark, sample_dir)
    executed_plan = get_executed_plan(mock_pin.call_args.args[0])
    assert "SortAggregate" not in executed_plan
    assert not re.search(
        r"Exchange hashpartitioning\(symbol#\d+, trade_date", executed_plan
    )
    assert spark.conf.getAll == original_conf


def test_price_parsing_avoids_rlike_and_python_udfs(spark, sample_dir):
    executed_plan = get_executed_plan(
        parse_downloads(Tables(spark, sample_dir).downloads).select("close")
    )
    assert "RLIKE" not in executed_plan
    assert "BatchEvalPython" not in executed_plan


def test_all_features_share_one_sort(spark, sample_dir):
    after_shuffles = get_executed_plan(
        feature_history(Tables(spark, sample_dir).bronze)
    ).split("Exchange")[0]
    assert count("Sort", after_shuffles) == 1


def test_alert_filters_are_pushed_down(plan):
    assert "PushedFilters: [Or(Or(GreaterThan(volatility_7d,0.03)" in plan(
        "market_alerts"
    )


def test_top_movers_applies_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan("top_movers"))


def test_backfill_drops_superseded_rows_before_shuffle(spark, sample_dir):
    executed_plan = get_executed_plan(
        build_daily_snapshots(Tables(spark, sample_dir).bronze)
    )
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*dense_rank.*, Partial", executed_plan
    )


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (1000, False)])
def test_join_side_is_broadcast_only_within_size_limit(spark, width, is_broadcast):
    lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), width))
    joined_df = spark.range(10**12).join(
        broadcast_if_small(lookup_df, max_bytes=5000), "id"
    )
    assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast


def test_partition_pruning_applies_to_every_file_schema(spark, lake, sample_dir):
    bronze = import_tables(lake, Tables(spark, sample_dir), BRONZE).read(BRONZE)
    executed_plan = get_executed_plan(
        bronze.filter("ingestion_date = DATE '2026-06-29'")
    )
    assert len(re.findall(r"PartitionFilters: \[[^]]*2026-06-29", executed_plan)) == 2
