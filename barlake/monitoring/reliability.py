"""Pipeline reliability metrics: run status counts, failing steps and run durations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    row_number,
    trunc,
)

from barlake.functions.times import utc_day
from barlake.monitoring.reports import flatten_reports
from barlake.operators.quantiles import select_percentile_candidates, exact_percentile
from barlake.quality.validation import FAILED, SUCCESS, WARNING
from barlake.sources.tables import Tables
from barlake.sources.workspace import pin

_WEEKLY_KEYS = ["layer", "week_start"]


def summarise_reliability(reports: DataFrame) -> DataFrame:
    """Return status counts, top failed step and exact p50/p95 duration per layer and UTC week."""
    week_start = trunc(utc_day("started_at"), "week").alias("week_start")
    runs = pin(
        flatten_reports(reports).select(
            "layer",
            week_start,
            "is_readable",
            "status",
            "current_step",
            "duration_seconds",
        )
    )
    counts = runs.groupBy(*_WEEKLY_KEYS).agg(
        count("*").alias("runs"),
        count_if(_has_status(SUCCESS)).alias("succeeded"),
        count_if(_has_status(WARNING)).alias("warned"),
        count_if(_has_status(FAILED)).alias("failed"),
        count_if(~col("is_readable")).alias("unreadable"),
    )
    return counts.join(_top_failed_steps(runs), _WEEKLY_KEYS, "left").join(
        _duration_percentiles(runs), _WEEKLY_KEYS, "left"
    )


def run_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly reliability metrics for the archived runs.

    Shows which layer and step most need attention, and whether runs are getting slower.
    """
    return summarise_reliability(Tables(spark, data_dir).reports)


def _has_status(status: str) -> Column:
    return col("status") == status


def _top_failed_steps(runs: DataFrame) -> DataFrame:
    failures = runs.filter(_has_status(FAILED) & isnotnull("current_step"))
    rank_window = Window.partitionBy(*_WEEKLY_KEYS).orderBy(
        desc("count"), "current_step"
    )
    return (
        failures.groupBy(*_WEEKLY_KEYS, "current_step")
        .count()
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") == 1)
        .select(*_WEEKLY_KEYS, col("current_step").alias("top_failed_step"))
    )


def _duration_percentiles(runs: DataFrame) -> DataFrame:
    durations = select_percentile_candidates(
        runs, "duration_seconds", _WEEKLY_KEYS, percents=[50, 95]
    )
    return durations.groupBy(*_WEEKLY_KEYS).agg(
        exact_percentile("duration_seconds", 50).alias("median_seconds"),
        exact_percentile("duration_seconds", 95).alias("p95_seconds"),
    )
