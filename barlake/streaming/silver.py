"""Maintain deduplicated bars and the latest features from the bronze stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, count, inline, struct
from pyspark.sql.streaming import DataStreamWriter

from barlake.operators.bars import best_rows, drop_null_keys, with_trade_date
from barlake.operators.features import get_latest_features
from barlake.schemas import BAR_KEY, BAR_SCHEMA, FEATURE_SCHEMA
from barlake.sources.keyed_table import (
    SYMBOL_BUCKETS,
    KeyedTable,
    symbol_bucket,
    trade_month,
)
from barlake.sources.tables import Tables
from barlake.sources.workspace import scratch_folder
from barlake.streaming.sinks import run_available_now, merge_batches, publish_aggregate

_BAR_FIELDS = ["trade_date", "close", "volume", "ingestion_timestamp"]


def live_bars(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the output table of ``maintain_best_bars``."""
    schema = f"{BAR_SCHEMA}, deliveries bigint"
    return KeyedTable(spark, f"{job_dir}/bars", schema, BAR_KEY, trade_month())


def live_snapshot(
    spark: SparkSession, job_dir: str, num_buckets: int = SYMBOL_BUCKETS
) -> KeyedTable:
    """Return the output table of ``maintain_snapshot``: each symbol's features and input bars."""
    bar_schema = (
        "trade_date date, close double, volume bigint, ingestion_timestamp timestamp"
    )
    schema = f"{FEATURE_SCHEMA}, recent_bars array<struct<{bar_schema}>>"
    return KeyedTable(
        spark, f"{job_dir}/snapshot", schema, ["symbol"], symbol_bucket(num_buckets)
    )


def maintain_best_bars(bronze_df: DataFrame, job_dir: str) -> DataStreamWriter:
    """Deduplicate bars and count their deliveries. Each batch upserts only the bars it contains."""
    bars_df = best_rows(with_trade_date(bronze_df), deliveries=count("*"))
    return publish_aggregate(
        bars_df, job_dir, live_bars(bronze_df.sparkSession, job_dir)
    )


def maintain_snapshot(
    bronze_df: DataFrame, job_dir: str, num_buckets: int = SYMBOL_BUCKETS
) -> DataStreamWriter:
    """Update each symbol's latest features as new, late and corrected bars arrive.

    Features have a 31-bar lookback and bars are never deleted, so the state only needs the latest
    31 bars per symbol. Each batch reads only the table buckets that contain its symbols.
    """
    table = live_snapshot(bronze_df.sparkSession, job_dir, num_buckets)

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        symbols_df = batch_df.select("symbol").distinct()
        stored_df = table.read_beside(batch_df).join(symbols_df, "symbol", "left_semi")
        bars_df = best_rows(
            stored_df.select("symbol", inline("recent_bars")).unionByName(batch_df)
        )
        return get_latest_features(
            bars_df, recent_bars=collect_list(struct(*_BAR_FIELDS))
        )

    deliveries_df = drop_null_keys(with_trade_date(bronze_df)).select(
        "symbol", *_BAR_FIELDS
    )
    return merge_batches(deliveries_df, job_dir, table, compute_updates)


def stream_best_bars(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the bronze table and return the deduplicated bars.

    Readers get current prices without scanning bronze.
    """
    job_dir = target or scratch_folder(spark, "live_bars")
    run_available_now(
        maintain_best_bars(Tables(spark, data_dir).stream("market_data_raw"), job_dir)
    )
    return live_bars(spark, job_dir).read()


def stream_latest_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the bronze table and return the latest feature snapshot.

    Features are updated incrementally on each delivery, at a cost independent of history length.
    """
    job_dir = target or scratch_folder(spark, "live_snapshot")
    run_available_now(
        maintain_snapshot(Tables(spark, data_dir).stream("market_data_raw"), job_dir)
    )
    return live_snapshot(spark, job_dir).read().drop("recent_bars")
