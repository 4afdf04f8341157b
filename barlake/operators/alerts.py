"""Rule-based alerts, evaluated in a single pass over the feature rows without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from barlake.functions.alert_rules import STANDARD_RULES, AlertRules, alert_description
from barlake.schemas import ALERT_COLUMNS
from barlake.sources.tables import Tables


def evaluate_alert_rules(
    features: DataFrame, rules: AlertRules = STANDARD_RULES
) -> DataFrame:
    """Return one row per input row and matching rule, with ``alert_type`` and ``severity``."""
    rule_results = features.filter(rules.any_raised()).select(
        "*", inline(rules.verdicts())
    )
    return rule_results.filter(col("alert_type").isNotNull())


def build_gold_alerts(
    features: DataFrame, rules: AlertRules = STANDARD_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Build alerts in the gold schema, with descriptions and the extra ``keep`` columns."""
    alerts = evaluate_alert_rules(features, rules).withColumn(
        "alert_description", alert_description()
    )
    return alerts.select(*ALERT_COLUMNS, *keep)


def market_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for all archived snapshot rows.

    This is the gold layer's second output. It flags assets with high volatility or large moves.
    """
    return build_gold_alerts(Tables(spark, data_dir).snapshots)
