"""Track each feed's nightly job chain (bronze, silver, gold) using its reports."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    floor,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from barlake.functions.times import MICROS_PER_SECOND, utc_day
from barlake.monitoring.reports import (
    REPORT_ID_COLUMNS,
    REPORT_ORDER,
    is_stage_finished,
    parse_reports,
)
from barlake.operators.ordered_groups import (
    BLOCK_ROWS,
    OrderedGroups,
    apply_to_ordered_groups,
)
from barlake.sources.lake import LAYERS
from barlake.sources.tables import Tables

# Chains start at this UTC hour. One that runs past midnight is assigned to the night it started.
CHAIN_START_HOUR = 23


def find_resume_points(reports: DataFrame) -> DataFrame:
    """Find the first stage to rerun for each feed and night; null if the chain is complete.

    A stage is complete if its latest attempt that night succeeded and started no earlier than its
    completed upstream stage. ``stale_gold`` flags a gold run that succeeded on incomplete input.
    """
    attempt = struct(*REPORT_ORDER, is_stage_finished().alias("succeeded"))
    nights = (
        parse_reports(reports, "pipeline_status")
        .select("feed_id", "layer", attempt.alias("attempt"))
        .groupBy(
            "feed_id", utc_day("attempt.started_at", CHAIN_START_HOUR).alias("night")
        )
        .agg(
            count("*").alias("reports"),
            *(
                F.max(when(col("layer") == layer, col("attempt"))).alias(layer)
                for layer in LAYERS
            ),
        )
    )
    resume_from = (
        when(~_succeeded("bronze"), "bronze")
        .when(~_succeeded_after("silver", "bronze"), "silver")
        .when(~_succeeded_after("gold", "silver"), "gold")
    )
    stale_gold = _succeeded("gold") & resume_from.isNotNull()
    return _fill_missing_nights(
        nights.select(
            "feed_id", "night", _state(col("reports"), resume_from, stale_gold)
        )
    )


def filter_finished_stages(reports: DataFrame, *layers: str) -> DataFrame:
    """Return the reports of completed stages in the given layers."""
    parsed = parse_reports(
        reports.filter(col("layer").isin(*layers)), "pipeline_status"
    )
    return parsed.filter(is_stage_finished()).select(*REPORT_ID_COLUMNS)


def compute_chain_latencies(
    stages: DataFrame, max_minutes: int = 60, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Match each finished bronze stage to the feed's next gold stage within ``max_minutes``.

    A single backward pass over each feed's stages finds the match, avoiding a self-join.
    """
    latest_first = [desc("started_at"), desc("layer"), desc("report_path")]
    match = partial(_match_next_gold, max_minutes=max_minutes)
    return apply_to_ordered_groups(stages, ["feed_id"], latest_first, match, block_rows)


def chain_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resume point for each feed and night in the archived reports.

    This tells operators which stages to rerun, and which gold outputs are stale until then.
    """
    return find_resume_points(Tables(spark, data_dir).reports)


def _succeeded(layer: str) -> Column:
    return col(layer)["succeeded"].eqNullSafe(True)


def _succeeded_after(layer: str, upstream: str) -> Column:
    return _succeeded(layer) & (col(layer)["started_at"] >= col(upstream)["started_at"])


def _state(report_count: Column, resume_from: Column, stale_gold: Column) -> Column:
    return struct(
        report_count.alias("reports"),
        resume_from.alias("resume_from"),
        stale_gold.alias("stale_gold"),
    ).alias("state")


def _fill_missing_nights(nights: DataFrame) -> DataFrame:
    """Add a row for each night with no reports between a feed's first and last night."""
    next_night = lead("night").over(Window.partitionBy("feed_id").orderBy("night"))
    range_end = coalesce(date_sub(next_night, 1), "night")
    no_reports_state = _state(lit(0), lit("bronze"), lit(False))
    return (
        nights.withColumn("nights", sequence("night", range_end))
        .select("feed_id", "state", posexplode("nights").alias("nights_later", "night"))
        .withColumn(
            "state",
            when(col("nights_later") == 0, col("state")).otherwise(no_reports_state),
        )
        .select("feed_id", "night", "state.*")
    )


def _match_next_gold(
    stages: DataFrame, feeds: OrderedGroups, max_minutes: int
) -> DataFrame:
    start_micros = unix_micros("started_at")
    negated_gold_start = when(col("layer") == "gold", -start_micros)
    matched = feeds.with_running_max(stages, "earliness", negated_gold_start)
    latency_micros = -col("earliness") - start_micros
    latency_micros = when(
        latency_micros <= max_minutes * 60 * MICROS_PER_SECOND, latency_micros
    )
    return matched.filter(col("layer") == "bronze").select(
        "report_path",
        "feed_id",
        "started_at",
        timestamp_micros(start_micros + latency_micros).alias("gold_started_at"),
        floor(latency_micros / MICROS_PER_SECOND).alias("latency_seconds"),
    )
