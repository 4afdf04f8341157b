"""Reconcile nightly alerts with those recomputed after late-arriving and corrected bars."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_union,
    col,
    explode,
    map_from_entries,
    map_keys,
    min_by,
    when,
)

from barlake.functions.alert_rules import STANDARD_RULES, AlertRules
from barlake.maintenance.backfill import build_daily_snapshots
from barlake.operators.features import feature_history
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables


def compare_alerts(
    snapshots: DataFrame, features: DataFrame, rules: AlertRules = STANDARD_RULES
) -> DataFrame:
    """Compare alerts from each bar's first snapshot with those from its current ``features``.

    ``verdict`` is CONFIRMED if the alert is unchanged, REGRADED if its severity changed, WITHDRAWN
    if it is no longer raised, and MISSED if it is only raised now. ``snapshots`` must have at most
    one row per bar and ingestion date.
    """
    first_snapshots = snapshots.groupBy(*BAR_KEY).agg(
        F.min("ingestion_date").alias("published_on"),
        *(
            min_by(name, "ingestion_date").alias(name)
            for name in ("volatility_7d", "return_30d")
        ),
    )
    published = first_snapshots.select(
        *BAR_KEY, "published_on", _severity_by_alert_type(rules).alias("then")
    )
    bars = published.join(
        features.select(*BAR_KEY, _severity_by_alert_type(rules).alias("now")), BAR_KEY
    )

    old_severity, new_severity = (
        col(name)[col("alert_type")] for name in ("then", "now")
    )
    verdict = (
        when(new_severity.isNull(), "WITHDRAWN")
        .when(old_severity.isNull(), "MISSED")
        .when(old_severity == new_severity, "CONFIRMED")
        .otherwise("REGRADED")
    )
    alert_types = array_union(map_keys("then"), map_keys("now"))
    return (
        bars.withColumn("alert_type", explode(alert_types))
        .withColumns(
            {
                "published_severity": old_severity,
                "final_severity": new_severity,
                "verdict": verdict,
            }
        )
        .drop("then", "now")
    )


def alert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bronze table's point-in-time nightly alerts with those from its current data."""
    bronze = Tables(spark, data_dir).bronze
    return compare_alerts(build_daily_snapshots(bronze), feature_history(bronze))


def _severity_by_alert_type(rules: AlertRules) -> Column:
    """Return a map from each alert type that a row raises to its severity."""
    return map_from_entries(array_compact(rules.verdicts()))
