"""Alert count aggregations for the dashboard and for threshold tuning."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    grouping,
    grouping_id,
    inline,
    isnotnull,
    least,
    lit,
    rint,
    struct,
    trunc,
    when,
)

from barlake.functions.alert_rules import (
    ALERT_TYPES,
    HIGH_VOLATILITY,
    SEVERITIES,
    STRONG_NEGATIVE_RETURN,
    STRONG_POSITIVE_RETURN,
)
from barlake.functions.arithmetic import total
from barlake.operators.alerts import evaluate_alert_rules
from barlake.operators.joins import stack
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables

_DIMENSIONS = ["trade_month", "market", "alert_type", "severity"]

_COUNT_COLUMNS = ["alert_rows", "distinct_alerts", "assets"]


def summarise_alerts(alerts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Build a cube of row, distinct alert and asset counts by month, market, type and severity.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null values: a bitmask
    (8, 4, 2, 1) of the rolled-up dimensions. The cube expands its input 16 times, so alerts are
    pre-aggregated by asset and month.
    """
    asset_counts = _count_by_asset_and_month(alerts).join(watchlist, "symbol", "left")
    distinct_alerts = when(grouping("severity") == 1, F.sum("counted_once"))
    cube = asset_counts.cube(*_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("alert_rows").alias("alert_rows"),
        distinct_alerts.otherwise(F.sum("alerts")).alias("distinct_alerts"),
        count_distinct("symbol").alias("assets"),
    )
    return cube.select("rolled_up", *_DIMENSIONS, *_COUNT_COLUMNS)


def sweep_thresholds(snapshots: DataFrame, max_pct: int = 30) -> DataFrame:
    """Count alert rows, distinct alerts and assets at each integer percentage threshold.

    A value that exceeds a threshold also exceeds all lower ones, so each row, bar and asset is
    counted once at its highest exceeded threshold. A descending cumulative sum gives the totals.
    """
    exceeded = snapshots.select(*BAR_KEY, inline(_highest_threshold_exceeded(max_pct)))
    rows = exceeded.filter(col("threshold_pct") >= 1)
    max_threshold = F.max("threshold_pct").alias("threshold_pct")
    bars = rows.groupBy(*BAR_KEY, "alert_type").agg(max_threshold)
    assets = (
        rows.filter(isnotnull("symbol"))
        .groupBy("symbol", "alert_type")
        .agg(max_threshold)
    )

    group_keys = ["alert_type", "threshold_pct"]
    threshold_grid = (
        snapshots.sparkSession.range(1, max_pct + 1, numPartitions=1)
        .select(col("id").cast("int").alias("threshold_pct"))
        .withColumn("alert_type", explode(lit(ALERT_TYPES)))
    )
    indicator_dfs = (
        df.select(*group_keys, lit(1).alias(name))
        for name, df in zip(_COUNT_COLUMNS, (rows, bars, assets), strict=True)
    )
    cumulative_window = Window.partitionBy("alert_type").orderBy(desc("threshold_pct"))
    return (
        stack([threshold_grid, *indicator_dfs])
        .groupBy(*group_keys)
        .agg(*(total(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _COUNT_COLUMNS}
        )
    )


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's alert cube from the archived snapshots.

    Distinct counts are not additive, so every subtotal is precomputed for the BI tool.
    """
    tables = Tables(spark, data_dir)
    return summarise_alerts(evaluate_alert_rules(tables.snapshots), tables.watchlist)


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts in the archived snapshots for thresholds from 1 to 30 percent.

    Use this to estimate how noisy a rule would be before changing its threshold.
    """
    return sweep_thresholds(Tables(spark, data_dir).snapshots)


def _count_by_asset_and_month(alerts: DataFrame) -> DataFrame:
    """Pre-aggregate alerts into counts that are additive across every dimension.

    A correction can raise the same alert at two severities. ``counted_once`` counts it only at
    its lowest severity, to avoid double counting when severity is rolled up.
    """
    severity_counts = alerts.groupBy(*BAR_KEY, "alert_type").agg(
        *(
            count_if(col("severity") == severity).alias(severity)
            for severity in SEVERITIES
        )
    )
    min_severity = coalesce(
        *(when(col(severity) > 0, severity) for severity in SEVERITIES)
    )
    return (
        severity_counts.withColumn("mildest", min_severity)
        .unpivot(
            [*BAR_KEY, "alert_type", "mildest"], SEVERITIES, "severity", "alert_rows"
        )
        .filter(col("alert_rows") > 0)
        .withColumn("trade_month", trunc("trade_date", "month"))
        .groupBy("symbol", "trade_month", "alert_type", "severity")
        .agg(
            F.sum("alert_rows").alias("alert_rows"),
            count("*").alias("alerts"),
            count_if(col("severity") == col("mildest")).alias("counted_once"),
        )
    )


def _highest_threshold_exceeded(max_pct: int) -> Column:
    """Return the highest percentage threshold that the row strictly exceeds, per alert type."""
    metrics = {
        HIGH_VOLATILITY: col("volatility_7d"),
        STRONG_NEGATIVE_RETURN: -col("return_30d"),
        STRONG_POSITIVE_RETURN: col("return_30d"),
    }

    def build_threshold_struct(alert_type: str, metric: Column) -> Column:
        # Scaling can add floating-point error, so compare the raw metric to the nearest threshold.
        nearest_pct = greatest(least(rint(metric * 100), lit(max_pct)), lit(0))
        threshold_pct = nearest_pct.cast("int") - (metric <= nearest_pct / 100).cast(
            "int"
        )
        return struct(
            lit(alert_type).alias("alert_type"), threshold_pct.alias("threshold_pct")
        )

    return array(*(build_threshold_struct(*item) for item in metrics.items()))
