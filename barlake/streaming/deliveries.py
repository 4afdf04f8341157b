"""Monitor the bronze stream: hourly row and null counts, and per-symbol outages."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    isnotnull,
    isnull,
    struct,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from barlake.functions.times import MICROS_PER_SECOND
from barlake.quality.validation import SUCCESS, WARNING
from barlake.sources.keyed_table import SYMBOL_BUCKETS, KeyedTable, symbol_bucket
from barlake.sources.tables import Tables
from barlake.sources.workspace import scratch_folder
from barlake.streaming.sinks import run_available_now, merge_batches, publish_aggregate

_NULL_COUNTS = {
    "null_symbol": "symbol",
    "null_trade_date": "date",
    "null_close": "close",
    "null_volume": "volume",
}


def quality_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the output table of ``monitor_quality``."""
    schema = """
        window_start timestamp, window_end timestamp, row_count bigint, null_symbol bigint,
        null_trade_date bigint, null_close bigint, null_volume bigint, bad_rows bigint,
        status string"""
    return KeyedTable(spark, f"{job_dir}/windows", schema, ["window_start"])


def delivery_session_table(
    spark: SparkSession, job_dir: str, num_buckets: int = SYMBOL_BUCKETS
) -> KeyedTable:
    """Return the output table of ``track_delivery_sessions``.

    All sessions for a symbol are stored in one row so that an upsert can merge them.
    """
    session_schema = "spell_start timestamp, spell_end timestamp, row_count bigint"
    schema = f"symbol string, spells array<struct<{session_schema}>>"
    return KeyedTable(
        spark, f"{job_dir}/spells", schema, ["symbol"], symbol_bucket(num_buckets)
    )


def monitor_quality(
    bronze_df: DataFrame,
    job_dir: str,
    duration: str = "1 hour",
    slide: str = "15 minutes",
) -> DataStreamWriter:
    """Count rows and nulls in sliding windows of ingestion time. Late rows update their windows."""
    has_null = reduce(operator.or_, map(isnull, _NULL_COUNTS.values()))
    counts_df = bronze_df.groupBy(window("ingestion_timestamp", duration, slide)).agg(
        count("*").alias("row_count"),
        *(
            count_if(isnull(column)).alias(name)
            for name, column in _NULL_COUNTS.items()
        ),
        count_if(has_null).alias("bad_rows"),
    )
    quality_df = counts_df.withColumns(
        {
            "window_start": col("window.start"),
            "window_end": col("window.end"),
            "status": when(col("bad_rows") > 0, WARNING).otherwise(SUCCESS),
        }
    )
    return publish_aggregate(
        quality_df, job_dir, quality_table(bronze_df.sparkSession, job_dir)
    )


def track_delivery_sessions(
    bronze_df: DataFrame,
    job_dir: str,
    max_gap_hours: int = 36,
    num_buckets: int = SYMBOL_BUCKETS,
) -> DataStreamWriter:
    """Sessionize each symbol's deliveries, splitting on gaps longer than ``max_gap_hours``.

    Deliveries in the same gap-sized time bucket always share a session, so each batch is
    pre-aggregated to one interval per symbol and time bucket. A late delivery can merge two stored
    sessions. Each batch reads only the table buckets that contain its symbols.
    """
    table = delivery_session_table(bronze_df.sparkSession, job_dir, num_buckets)
    max_gap_micros = max_gap_hours * 3600 * MICROS_PER_SECOND

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        time_bucket = floor(unix_micros("ingestion_timestamp") / max_gap_micros)
        new_df = batch_df.groupBy("symbol", time_bucket).agg(
            F.min("ingestion_timestamp").alias("spell_start"),
            F.max("ingestion_timestamp").alias("spell_end"),
            count("*").alias("row_count"),
        )
        symbols_df = batch_df.select("symbol").distinct()
        stored_df = table.read_beside(batch_df).join(symbols_df, "symbol", "left_semi")
        existing_df = stored_df.select("symbol", inline("spells"))
        sessions_df = _merge_intervals(
            existing_df.unionByName(new_df.select(*existing_df.columns)), max_gap_micros
        )
        session_struct = struct("spell_start", "spell_end", "row_count")
        return sessions_df.groupBy("symbol").agg(
            collect_list(session_struct).alias("spells")
        )

    deliveries_df = bronze_df.filter(isnotnull("symbol")).select(
        "symbol", "ingestion_timestamp"
    )
    return merge_batches(deliveries_df, job_dir, table, compute_updates)


def stream_quality_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the bronze table and return metrics for one-hour windows sliding every 15 minutes.

    A source that starts sending nulls is detected within minutes, while runs can still be stopped.
    """
    job_dir = target or scratch_folder(spark, "quality_windows")
    run_available_now(
        monitor_quality(Tables(spark, data_dir).stream("market_data_raw"), job_dir)
    )
    return quality_table(spark, job_dir).read()


def stream_delivery_spells(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the bronze table and return one row per symbol and delivery session.

    A gap between consecutive sessions is an outage for that symbol.
    """
    job_dir = target or scratch_folder(spark, "delivery_spells")
    run_available_now(
        track_delivery_sessions(
            Tables(spark, data_dir).stream("market_data_raw"), job_dir
        )
    )
    return (
        delivery_session_table(spark, job_dir).read().select("symbol", inline("spells"))
    )


def _merge_intervals(intervals_df: DataFrame, max_gap_micros: int) -> DataFrame:
    symbol_window = Window.partitionBy("symbol").orderBy("spell_start")
    prev_max_end = F.max("spell_end").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        unix_micros("spell_start") - unix_micros(prev_max_end) > max_gap_micros
    )
    return (
        intervals_df.withColumn("after_outage", exceeds_gap)
        .withColumn("spell", count_if("after_outage").over(symbol_window))
        .groupBy("symbol", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("row_count").alias("row_count"),
        )
    )
