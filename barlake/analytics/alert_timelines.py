"""Group consecutive alerts into episodes and throttle notifications with a cooldown."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    element_at,
    get,
    lead,
    lit,
    max_by,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    when,
)

from barlake.functions.alert_rules import HIGH_VOLATILITY, STANDARD_RULES, AlertRules
from barlake.operators.alerts import evaluate_alert_rules
from barlake.operators.bars import symbol_date_window, drop_null_keys
from barlake.operators.features import feature_history
from barlake.sources.tables import Tables


def find_episodes(features: DataFrame, rules: AlertRules = STANDARD_RULES) -> DataFrame:
    """Group a symbol's consecutive bars that raise the same alert type into one episode.

    ``peak_value`` is the alert metric's value with the largest magnitude. An episode is open if
    it includes the symbol's latest bar.
    """
    bars = features.withColumns(
        {
            "bar_number": row_number().over(symbol_date_window()),
            "is_last": lead("trade_date").over(symbol_date_window()).isNull(),
        }
    )
    alert_window = Window.partitionBy("symbol", "alert_type").orderBy("trade_date")
    episode_id = col("bar_number") - row_number().over(alert_window)
    is_volatility = col("alert_type") == HIGH_VOLATILITY
    metric = when(is_volatility, col("volatility_7d")).otherwise(col("return_30d"))
    return (
        evaluate_alert_rules(bars, rules)
        .withColumn("episode", episode_id)
        .groupBy("symbol", "alert_type", "episode")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            count("*").alias("bars"),
            max_by(metric, F.abs(metric)).alias("peak_value"),
            bool_or("is_last").alias("is_open"),
        )
        .drop("episode")
    )


def apply_cooldown(alerts: DataFrame, days: int = 7) -> DataFrame:
    """Throttle alerts to one notification per asset and type every ``days`` calendar days.

    Each decision depends on the previous notification, which a window function cannot express,
    so this folds over each asset's sorted distinct dates. ``suppressed`` counts the alerts
    skipped after each notification.
    """
    dates = col("dates")
    notified = col("notified")

    def append_if_due(acc: Column, index: Column) -> Column:
        elapsed_days = datediff(get(dates, index), get(dates, element_at(acc, -1)))
        return when(elapsed_days >= days, array_append(acc, index)).otherwise(acc)

    initial = array(lit(0)).cast("array<int>")
    next_notified = coalesce(get(notified, col("before") + 1), size(dates))
    return (
        alerts.select("symbol", "alert_type", "trade_date")
        .distinct()
        .groupBy("symbol", "alert_type")
        .agg(sort_array(collect_list("trade_date")).alias("dates"))
        .withColumn(
            "notified",
            aggregate(sequence(lit(0), size(dates) - 1), initial, append_if_due),
        )
        .select("*", posexplode_outer(notified).alias("before", "index"))
        .select(
            "symbol",
            "alert_type",
            get(dates, col("index")).alias("trade_date"),
            (col("before") + 1).alias("notification_number"),
            (next_notified - col("index") - 1).cast("bigint").alias("suppressed"),
        )
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alert episodes over the full history of the bronze table.

    A condition that lasts three weeks is reported as one event instead of fifteen alerts.
    """
    return find_episodes(feature_history(Tables(spark, data_dir).bronze))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alerts from the archived snapshots to one a week per asset and type.

    This prevents alert fatigue from repeating the same notification every night.
    """
    return apply_cooldown(
        evaluate_alert_rules(drop_null_keys(Tables(spark, data_dir).snapshots))
    )
