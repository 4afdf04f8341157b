"""Deduplicate alerts across nightly loads.

Snapshots repeat a bar on weekends and in re-runs, so gold raises duplicate alerts and never
withdraws any. This table keeps one row per alert, counts the days raised and tracks withdrawals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_position,
    col,
    collect_set,
    explode,
    inline_outer,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
)

from barlake.functions.alert_rules import SEVERITIES, STANDARD_RULES, AlertRules
from barlake.operators.bars import drop_null_keys
from barlake.schemas import BAR_KEY
from barlake.sources.keyed_table import KeyedTable, trade_month
from barlake.sources.tables import Tables, split_loads
from barlake.sources.workspace import scratch_folder

_ALERT_KEY = [*BAR_KEY, "alert_type"]

_SCHEMA = """
    symbol string, trade_date date, alert_type string, severity string, raised_on array<date>,
    withdrawn boolean"""


def alert_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of alerts and the ingestion dates on which they were raised.

    A row with a null alert type holds the dates on which its bar raised no alert. Dates are stored
    as sets, so loads may overlap, repeat or arrive out of order.
    """
    return KeyedTable(spark, folder, _SCHEMA, _ALERT_KEY, trade_month())


def merge_alerts(
    table: KeyedTable, snapshots: DataFrame, rules: AlertRules = STANDARD_RULES
) -> None:
    """Upsert a snapshot batch's alerts, reading only its trade months and writing only its bars."""
    batch = drop_null_keys(snapshots)
    observations = batch.select(
        *BAR_KEY, "ingestion_date", inline_outer(array_compact(rules.verdicts()))
    )
    stored = table.read_beside(batch).join(
        batch.select(*BAR_KEY).distinct(), BAR_KEY, "left_semi"
    )
    # Only the latest day's severity is stored, but earlier severities are never used.
    history = stored.select(
        *_ALERT_KEY, "severity", explode("raised_on").alias("ingestion_date")
    )
    table.upsert(_aggregate_observations(observations.unionByName(history)))


def read_alerts(table: KeyedTable) -> DataFrame:
    """Return all alerts, marked withdrawn if the bar's latest snapshot no longer raises them."""
    alerts = table.read().filter(isnotnull("alert_type"))
    return alerts.select(
        *_ALERT_KEY,
        "severity",
        array_min("raised_on").alias("first_raised"),
        array_max("raised_on").alias("last_raised"),
        size("raised_on").cast("bigint").alias("days_raised"),
        "withdrawn",
    )


def gold_alerts_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    new_from: date = date(2025, 4, 1),
) -> DataFrame:
    """Load the snapshots archived before ``new_from``, merge the rest, and return the alerts.

    Consumers see each alert once and can tell when a correction has withdrawn it.
    """
    table = alert_table(spark, target or scratch_folder(spark, "alerts"))
    for batch in split_loads(Tables(spark, data_dir).snapshots, new_from):
        merge_alerts(table, batch)
    return read_alerts(table)


def _aggregate_observations(observations: DataFrame) -> DataFrame:
    """Aggregate observations into one row per bar and alert type.

    Even a heavily duplicated bar has only a few distinct observations per day.
    """
    severity_rank = array_position(lit(SEVERITIES), col("severity")).alias("gravity")
    observation = struct("ingestion_date", severity_rank, "severity", "alert_type")
    same_type = F.filter(
        "seen", lambda x: x["alert_type"].eqNullSafe(col("alert_type"))
    )
    last_seen = array_max("seen.ingestion_date")
    last_raised = array_max("own.ingestion_date")
    return (
        observations.groupBy(*BAR_KEY)
        .agg(collect_set(observation).alias("seen"))
        .withColumn("alert_type", explode(array_distinct("seen.alert_type")))
        .withColumn("own", same_type)
        .select(
            *_ALERT_KEY,
            array_max("own")["severity"].alias("severity"),
            sort_array(array_distinct("own.ingestion_date")).alias("raised_on"),
            (last_seen > last_raised).alias("withdrawn"),
        )
    )
