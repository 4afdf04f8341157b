"""Maintain alert notifications and a leaderboard from a stream of silver snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import DataStreamWriter

from barlake.functions.alert_rules import STANDARD_RULES, AlertRules
from barlake.functions.scoring import score_order, standing, unpack_ranking_columns
from barlake.operators.alerts import evaluate_alert_rules
from barlake.operators.joins import null_safe_join
from barlake.operators.numbering import top_n_rows
from barlake.schemas import BAR_KEY
from barlake.sources.keyed_table import KeyedTable, trade_month
from barlake.sources.tables import Tables
from barlake.sources.workspace import scratch_folder
from barlake.streaming.sinks import run_available_now, merge_batches, publish_aggregate


def notification_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the output table of ``notify_new_alerts``.

    A row's version is the ID of the batch that first raised the alert.
    """
    schema = "symbol string, trade_date date, alert_type string, severity string"
    keys = [*BAR_KEY, "alert_type", "severity"]
    return KeyedTable(spark, f"{job_dir}/notified", schema, keys, trade_month())


def leaderboard_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the output table of ``maintain_leaderboard``."""
    schema = """
        rank_position bigint, symbol string, ingestion_date date, trade_date date,
        score_final double"""
    return KeyedTable(spark, f"{job_dir}/board", schema, ["rank_position"])


def notify_new_alerts(
    snapshots_df: DataFrame, job_dir: str, rules: AlertRules = STANDARD_RULES
) -> DataStreamWriter:
    """Log each alert once per severity, dropping duplicates no matter how late they arrive.

    A streaming ``dropDuplicates`` would shuffle all copies of an alert to one task. Instead, each
    batch is deduplicated with map-side aggregation and anti-joined against the log.
    """
    log_table = notification_table(snapshots_df.sparkSession, job_dir)

    def find_new_alerts(batch_df: DataFrame) -> DataFrame:
        return null_safe_join(
            batch_df.distinct(),
            log_table.read_beside(batch_df),
            log_table.keys,
            "left_anti",
        )

    return merge_batches(
        evaluate_alert_rules(snapshots_df, rules).select(*log_table.keys),
        job_dir,
        log_table,
        find_new_alerts,
    )


def maintain_leaderboard(
    snapshots_df: DataFrame, job_dir: str, top_n: int = 20
) -> DataStreamWriter:
    """Publish the ``top_n`` assets after each batch, scoring each on its latest snapshot.

    State is kept for every symbol, because any of them can re-enter when a leader's score drops.
    """
    latest_df = (
        snapshots_df.filter(isnotnull("symbol"))
        .groupBy("symbol")
        .agg(F.max(standing("ingestion_date", "trade_date")).alias("newest"))
        .select(
            "symbol",
            "newest.ingestion_date",
            "newest.trade_date",
            *unpack_ranking_columns("newest"),
        )
    )
    return publish_aggregate(
        latest_df,
        job_dir,
        leaderboard_table(snapshots_df.sparkSession, job_dir),
        digest=lambda assets_df: top_n_rows(
            assets_df, score_order(), top_n, "rank_position"
        ),
    )


def stream_new_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the archived snapshots and return the notification log.

    Weekends and reruns repeat snapshots, which must not trigger duplicate notifications.
    """
    job_dir = target or scratch_folder(spark, "notifications")
    run_available_now(
        notify_new_alerts(Tables(spark, data_dir).stream("snapshot_archive"), job_dir)
    )
    return notification_table(spark, job_dir).read()


def stream_leaderboard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the archived snapshots and return the most recently published top 20.

    Intended for live dashboards that cannot wait for the nightly ranking.
    """
    job_dir = target or scratch_folder(spark, "leaderboard")
    run_available_now(
        maintain_leaderboard(
            Tables(spark, data_dir).stream("snapshot_archive"), job_dir
        )
    )
    return leaderboard_table(spark, job_dir).read()
