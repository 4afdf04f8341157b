"""Backfill point-in-time silver snapshots from bronze.

Running silver once per day would scan bronze once per day. Instead, bronze is read once and each
bar is reduced to its successive states with validity intervals. A state is replicated only to the
days on which it was valid and could still be among its symbol's latest bars.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    dense_rank,
    explode,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    size,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from barlake.operators.bars import best_rows, dedup_priority, with_trade_date
from barlake.operators.calendars import ingestion_days
from barlake.operators.features import FEATURE_SPAN, get_latest_features
from barlake.schemas import BAR_KEY, SILVER_COLUMNS
from barlake.sources.tables import Tables, replace_partitions
from barlake.sources.workspace import scratch_folder


def build_daily_snapshots(bronze: DataFrame) -> DataFrame:
    """Build a snapshot for each ingestion date from the rows ingested on or before it."""
    states = _expire_outdated_states(_build_bar_states(bronze)).withColumn(
        "days", ingestion_days(bronze)
    )
    start = array_position("days", col("known_from"))
    end = coalesce(array_position("days", col("known_until")), size("days") + 1)
    valid_days = F.slice(
        "days", start.cast("int"), greatest(end - start, lit(0)).cast("int")
    )
    bars = states.select(
        *BAR_KEY, "close", "volume", explode(valid_days).alias("ingestion_date")
    )
    snapshots = get_latest_features(bars, keys=["symbol", "ingestion_date"])
    return snapshots.select("ingestion_date", *SILVER_COLUMNS)


def backfill_snapshots(bronze: DataFrame, folder: str) -> DataFrame:
    """Write snapshots to ``folder``, overwriting only the ingestion dates present in bronze."""
    return replace_partitions(build_daily_snapshots(bronze), folder, "ingestion_date")


def snapshot_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild and store the snapshot for every ingestion date in the bronze table.

    This restores lost silver partitions without introducing look-ahead bias into backtests.
    """
    target = target or scratch_folder(spark, "snapshots")
    return backfill_snapshots(Tables(spark, data_dir).bronze, target)


def _select_recent_deliveries(bronze: DataFrame) -> DataFrame:
    """Return the latest bars, deduplicated per symbol, ingestion date and input partition.

    A row ingested with a full feature span of later bars never appears in a snapshot, so Spark
    drops it before the shuffle. Ranking per input partition mitigates skew from hot symbols.
    """
    batch_keys = ["symbol", "known_from", "origin"]
    recent = (
        with_trade_date(bronze)
        .withColumnRenamed("ingestion_date", "known_from")
        .withColumn("origin", spark_partition_id())
        # Unlike a descending date, this lets the ranking and the aggregate share one sort.
        .withColumn("age", -unix_date("trade_date"))
        .withColumn(
            "recency", dense_rank().over(Window.partitionBy(*batch_keys).orderBy("age"))
        )
    )
    # A row with a null ingestion date can mask its bar, in which case older bars are needed too.
    if bronze.filter(isnull("ingestion_date")).isEmpty():
        # Null trade dates sort first and may take up one rank.
        recent = recent.filter(col("recency") <= FEATURE_SPAN + 1)
    deduplicated = best_rows(recent, [*batch_keys, "age"])
    return deduplicated.withColumn("trade_date", date_from_unix_date(-col("age")))


def _build_bar_states(bronze: DataFrame) -> DataFrame:
    """Build the change history of each bar's best close and volume, with validity intervals."""
    # States are later exploded to many days, so AQE must not coalesce partitions by size here.
    n_partitions = int(bronze.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_day = Window.partitionBy(*BAR_KEY).orderBy("known_from")
    values = struct("best.close", "best.volume")
    return (
        _select_recent_deliveries(bronze)
        .repartition(n_partitions, "symbol")
        .withColumn("best", F.max(dedup_priority()).over(by_day))
        .withColumn("is_change", ~values.eqNullSafe(lag(values).over(by_day)))
        .filter("is_change")
        .select(*BAR_KEY, "best.close", "best.volume", "known_from")
        .withColumn("known_until", lead("known_from").over(by_day))
    )


def _expire_outdated_states(states: DataFrame) -> DataFrame:
    """Expire a bar's states once a full feature span of later bars has been ingested."""
    bars = states.groupBy(*BAR_KEY).agg(
        F.min("known_from").alias("first_known"),
        collect_list(struct("close", "volume", "known_from", "known_until")).alias(
            "states"
        ),
    )
    window = (
        Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(1, FEATURE_SPAN)
    )
    expiry = when(
        count("*").over(window) == FEATURE_SPAN, F.max("first_known").over(window)
    )
    return (
        bars.withColumn("outdated", expiry)
        .select(*BAR_KEY, "outdated", inline("states"))
        .withColumn("known_until", least("known_until", "outdated"))
    )
