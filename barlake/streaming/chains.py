"""Measure each feed's bronze-to-gold latency from a stream of run reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    floor,
    inline,
    lit,
    struct,
    unix_date,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from barlake.functions.times import SECONDS_PER_DAY, utc_day
from barlake.monitoring.chains import filter_finished_stages, compute_chain_latencies
from barlake.sources.keyed_table import KeyedTable
from barlake.sources.tables import Tables
from barlake.sources.workspace import scratch_folder
from barlake.streaming.sinks import checkpointed_writer, run_available_now, upsert_once


def latency_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the output table of ``monitor_chains``."""
    schema = """
        report_path string, feed_id bigint, started_at timestamp, gold_started_at timestamp,
        latency_seconds bigint"""
    return KeyedTable(
        spark, f"{job_dir}/latencies", schema, ["report_path"], _start_day()
    )


def monitor_chains(
    reports_df: DataFrame, job_dir: str, max_minutes: int = 60
) -> DataStreamWriter:
    """Match each finished bronze stage to its feed's next gold stage, regardless of arrival order.

    A stream-stream outer join would need a watermark, drop late reports and delay the latest
    unmatched ones. Instead, stages are persisted and each batch recomputes the matches for stages
    that are close in time to its own.
    """
    spark = reports_df.sparkSession
    schema = "report_path string, feed_id bigint, layer string, started_at timestamp"
    stage_table = KeyedTable(
        spark, f"{job_dir}/stages", schema, ["report_path"], _start_day()
    )
    output_table = latency_table(spark, job_dir)

    def recompute_latencies(batch_df: DataFrame) -> DataFrame:
        margin_days = 1 + 2 * 60 * (max_minutes + 1) // SECONDS_PER_DAY
        days = [day for (day,) in batch_df.select(_start_day()).distinct().collect()]
        scan_days = {
            day + offset
            for day in days
            for offset in range(-margin_days, margin_days + 1)
        }
        stored_df = stage_table.read(partitions=scan_days)
        return compute_chain_latencies(
            _find_affected_stages(batch_df, stored_df, max_minutes), max_minutes
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_once(stage_table, batch_id, lambda: batch_df)
        upsert_once(output_table, batch_id, lambda: recompute_latencies(batch_df))

    return checkpointed_writer(
        filter_finished_stages(reports_df, "bronze", "gold"), job_dir
    ).foreachBatch(process_batch)


def stream_chain_latency(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the archived reports and return each ingestion's bronze-to-gold latency.

    Latency is null when no gold stage matches. A persistent null indicates prices that were
    ingested but never reached the gold tables.
    """
    job_dir = target or scratch_folder(spark, "chain_latency")
    run_available_now(
        monitor_chains(Tables(spark, data_dir).stream("run_reports"), job_dir)
    )
    return latency_table(spark, job_dir).read()


def _start_day() -> Column:
    """Return the partition expression for the stage and latency tables.

    A report's path determines its start time, so a key never moves between partitions.
    """
    return unix_date(utc_day("started_at"))


def _find_affected_stages(
    batch_df: DataFrame, stored_df: DataFrame, max_minutes: int
) -> DataFrame:
    """Return the bronze stages whose match the batch may change, and their candidate gold stages.

    Time buckets are slightly longer than ``max_minutes``, so a match is at most one bucket ahead.
    """
    time_bucket = floor(unix_seconds("started_at") / (60 * (max_minutes + 1)))
    offsets_by_layer = {"bronze": (-1, 0), "gold": (-1, 0, 1)}
    candidate_buckets = (
        struct(lit(layer).alias("layer"), (time_bucket + offset).alias("period"))
        for layer, offsets in offsets_by_layer.items()
        for offset in offsets
    )
    keys_df = batch_df.select("feed_id", inline(array(*candidate_buckets))).distinct()
    return stored_df.withColumn("period", time_bucket).join(
        keys_df, keys_df.columns, "left_semi"
    )
