"""Tests that skew-handling implementations exactly match their single-task equivalents."""

import math
import statistics
from collections import defaultdict
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from barlake.analytics.comovement import correlate_peers, group_by_comovement
from barlake.maintenance.splits import find_restatements
from barlake.maintenance.versions import build_version_history
from barlake.monitoring.chains import filter_finished_stages, compute_chain_latencies
from barlake.monitoring.drift import find_row_count_anomalies, detect_schema_changes
from barlake.operators.bars import daily_returns
from barlake.operators.components import connected_components
from barlake.operators.numbering import number_rows_overall_and_by_group, number_rows
from barlake.operators.quantiles import (
    select_percentile_candidates,
    exact_median,
    exact_percentile,
)
from barlake.sources.tables import Tables
from barlake.sql_definitions import load_sql_definition
from tests.builders import values
from tests.comparison import assert_same_rows, run_sql

# Use block sizes small enough that skewed groups in the edge-case tables span many blocks.
BLOCKWISE_QUERIES = {
    "bar_version_history": lambda tables: build_version_history(
        tables.bronze, block_rows=20
    ),
    "split_restatements": lambda tables: find_restatements(tables.bronze, block_rows=1),
    "report_row_count_anomalies": lambda tables: find_row_count_anomalies(
        tables.reports, block_rows=5
    ),
    "report_schema_changes": lambda tables: detect_schema_changes(
        tables.reports, block_rows=40
    ),
    "stream_chain_latency": lambda tables: compute_chain_latencies(
        filter_finished_stages(tables.reports, "bronze", "gold"), block_rows=3
    ),
    "peer_correlations": lambda tables: correlate_peers(
        daily_returns(tables.bronze), tables.watchlist, block_members=2
    ),
    "comovement_groups": lambda tables: group_by_comovement(
        daily_returns(tables.bronze), tables.watchlist, block_members=2
    ),
}


@pytest.mark.parametrize("name", BLOCKWISE_QUERIES)
def test_blockwise_queries_match_reference_sql(spark, awkward_dir, name):
    result = BLOCKWISE_QUERIES[name](Tables(spark, awkward_dir))
    assert_same_rows(result, run_sql(load_sql_definition(name), awkward_dir))


@pytest.mark.parametrize("by", [[], ["team"]])
def test_number_rows_matches_window_row_number(spark, by):
    team = when(col("id") % 3 > 0, col("id") % 7).alias("team")
    df = spark.range(500, numPartitions=5).select(
        team, (F.hash("id") % 9).alias("score")
    )
    window = Window.partitionBy(*by)
    expected = df.select(
        "*",
        row_number().over(window.orderBy(desc("score"))).cast("bigint").alias("place"),
        count("*").over(window).alias("size"),
    )
    assert_same_rows(number_rows(df, [desc("score")], "place", by, "size"), expected)


def test_group_and_global_row_numbers_break_ties_consistently(spark):
    team = when(col("id") % 3 > 0, col("id") % 7).alias("team")
    df = spark.range(500, numPartitions=5).select(
        team, (F.hash("id") % 9).alias("score")
    )

    numbered = number_rows_overall_and_by_group(
        df, [desc("score")], "place", ["team"], "team_place"
    )

    global_row_num = row_number().over(Window.orderBy(desc("score"))).cast("bigint")
    group_row_num = (
        row_number().over(Window.partitionBy("team").orderBy("place")).cast("bigint")
    )
    assert_same_rows(
        numbered.drop("team_place"), df.withColumn("place", global_row_num)
    )
    assert_same_rows(numbered, numbered.withColumn("team_place", group_row_num))


def test_identical_sort_keys_are_spread_across_partitions(spark):
    df = spark.range(9000, numPartitions=9).select(lit(0).alias("score"))
    numbered = number_rows(df, ["score"], "place")
    assert max(values(numbered.groupBy(spark_partition_id()).count(), "count")) <= 4000
    assert values(numbered, "place") == list(range(1, 9001))


def test_row_numbers_are_correct_after_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    flaky_df = spark.range(100, numPartitions=3).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    numbered = number_rows(flaky_df, [desc("id")], "place")
    assert values(numbered, "id", "place") == [(n, 100 - n) for n in range(100)]


def test_percentiles_are_exact(spark):
    rng = Random(1)
    groups = {
        None: [rng.gauss(0, 0.05) for _ in range(2000)],
        "mostly tied": [0.0] * 300 + [-0.0] * 300 + [1.0] * 31,
        "extreme": [-1e300, -5e-324, 1e-300, 1e300],
        "single": [7.0],
        "whole numbers": [float(n) for n in range(20)],
    }
    rows = [
        (name, value) for name, samples in groups.items() for value in [*samples, None]
    ]
    df = spark.createDataFrame(rows, "name string, value double")
    grouped = select_percentile_candidates(df, "value", ["name"], [50, 95]).groupBy(
        "name"
    )

    assert set(
        grouped.agg(exact_median("value"), exact_percentile("value", 95)).collect()
    ) == {
        (
            name,
            statistics.median(samples),
            sorted(samples)[math.ceil(95 * len(samples) / 100) - 1],
        )
        for name, samples in groups.items()
    }


def test_connected_components_handles_long_chains(spark):
    nodes = Random(2).sample(range(60), 60)
    chain, star = nodes[:40], nodes[40:]
    edges = [*zip(chain, chain[1:], strict=False), *((star[0], node) for node in star)]

    components = defaultdict(set)
    for node, root in connected_components(spark.createDataFrame(edges)).collect():
        components[root] |= {node, root}
    assert components == {min(chain): set(chain), min(star): set(star)}
