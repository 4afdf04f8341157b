"""Incrementally upsert bars and features from new bronze rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    when,
)

from barlake.functions.arithmetic import total
from barlake.operators.bars import symbol_date_window, dedup_priority, with_trade_date
from barlake.operators.features import LONG_WINDOW, add_features
from barlake.operators.joins import null_safe_join, stack
from barlake.operators.ordered_groups import cumulative_window
from barlake.schemas import BAR_KEY, BAR_SCHEMA, FEATURE_SCHEMA, SILVER_COLUMNS
from barlake.sources.keyed_table import KeyedTable, trade_month
from barlake.sources.tables import Tables, split_loads
from barlake.sources.workspace import scratch_folder

# The first ingestion date of the input tables' last week.
DEFAULT_INCREMENT_START = date(2026, 6, 23)

_BAR_VALUE_COLUMNS = ["close", "volume", "ingestion_timestamp"]


def bar_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of deduplicated bars, each with the merge action that wrote it."""
    return KeyedTable(
        spark, folder, f"{BAR_SCHEMA}, merge_action string", BAR_KEY, trade_month()
    )


def feature_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of bars and features. Storing both in one row keeps them consistent."""
    schema = f"{FEATURE_SCHEMA}, ingestion_timestamp timestamp, reason string"
    return KeyedTable(spark, folder, schema, BAR_KEY, trade_month())


def merge_bars(table: KeyedTable, bronze: DataFrame) -> DataFrame:
    """Upsert bronze rows that are new or outrank the stored bar, and return the rows written.

    ``merge_action`` is INSERTED for a new bar, UPDATED for changed values, and CONFIRMED when the
    same values were redelivered. The merge is idempotent: repeating it writes nothing. Only the
    trade months present in the bronze rows are read.
    """
    deliveries = with_trade_date(bronze)
    incoming = deliveries.groupBy(*BAR_KEY).agg(F.max(dedup_priority()).alias("best"))
    stored = table.read_beside(deliveries).select(
        *BAR_KEY, dedup_priority().alias("stored")
    )
    updates = null_safe_join(incoming, stored, BAR_KEY, "left").filter(_is_replaced())
    action = _change_label(new="INSERTED", revised="UPDATED").otherwise("CONFIRMED")
    return table.upsert(
        updates.select(*BAR_KEY, "best.*", action.alias("merge_action"))
    )


def merge_features(table: KeyedTable, bronze: DataFrame) -> DataFrame:
    """Merge bronze rows into the stored history and return the affected rows.

    ``reason`` is NEW for a new bar, REVISED for one whose close or volume changed, and DEPENDENT
    for one with a new or revised bar in its lookback windows. Only incoming symbols are recomputed,
    each from its first replaced bar, and only affected rows and re-confirmed bars are written. A
    small table of bar counts per symbol and month determines which month partitions to read.
    """
    deliveries = with_trade_date(bronze)
    counts_table = _get_bar_counts_table(table)
    months = (
        _find_affected_months(counts_table.read(), deliveries)
        if table.version >= 0
        else []
    )

    row_num = col("place")
    is_affected = isnotnull("reason")
    last_change = F.max(when(isnotnull("touch"), row_num)).over(
        cumulative_window(symbol_date_window())
    )
    unbounded_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    change_columns = {
        "reason": coalesce(
            "touch", when(row_num - last_change <= LONG_WINDOW, "DEPENDENT")
        ),
        "first_replaced": F.min(when(col("is_replaced"), row_num)).over(
            unbounded_window
        ),
    }
    bars = (
        _apply_deliveries(table.read(partitions=months), deliveries)
        .withColumn("place", row_number().over(symbol_date_window()))
        .withColumns(change_columns)
        .filter(row_num >= col("first_replaced") - LONG_WINDOW)
    )
    history = add_features(bars, keep=["ingestion_timestamp", "is_replaced", "reason"])
    written = table.upsert(history.filter(is_affected | col("is_replaced")))
    bars_to_recount = table.read_beside(written.filter(col("reason") == "NEW"))
    counts_table.upsert(_count_bars(bars_to_recount), table.version)
    return written.filter(is_affected).select(*SILVER_COLUMNS, "reason")


def bars_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    new_from: date = DEFAULT_INCREMENT_START,
) -> DataFrame:
    """Store the bars ingested before ``new_from``, merge the rest, and return the table.

    Bars unchanged by the merge have the ``merge_action`` KEPT.
    """
    table = bar_table(spark, target or scratch_folder(spark, "bars"))
    for batch in split_loads(Tables(spark, data_dir).bronze, new_from):
        merge_bars(table, batch)
    action = when(col("version") == table.version, col("merge_action")).otherwise(
        "KEPT"
    )
    return (
        table.read(version_column="version")
        .withColumn("merge_action", action)
        .drop("version")
    )


def features_incremental(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    new_from: date = DEFAULT_INCREMENT_START,
) -> DataFrame:
    """Store the history ingested before ``new_from``, merge the rest, and return affected rows.

    A nightly load changes few bars, and downstream consumers need only those changes.
    """
    table = feature_table(spark, target or scratch_folder(spark, "features"))
    initial_load, incremental_load = split_loads(
        Tables(spark, data_dir).bronze, new_from
    )
    merge_features(table, initial_load)
    return merge_features(table, incremental_load)


def _get_bar_counts_table(table: KeyedTable) -> KeyedTable:
    """Return bar counts per symbol and month, rebuilt if an interrupted merge left them stale."""
    schema = "symbol string, month int, bars bigint"
    keys = ["symbol", "month"]
    counts_table = KeyedTable(
        table.spark, f"{table.folder}/_census", schema, keys, col("month")
    )
    if counts_table.version < table.version:
        counts_table.replace(_count_bars(table.read()), table.version)
    return counts_table


def _count_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", trade_month().alias("month")).agg(
        count("*").alias("bars")
    )


def _find_affected_months(bar_counts: DataFrame, deliveries: DataFrame) -> list[int]:
    """Return the months within ``LONG_WINDOW`` bars of an incoming month for the same symbol."""
    delivery_counts = _count_bars(deliveries).withColumnRenamed("bars", "deliveries")
    months = stack([bar_counts, delivery_counts]).groupBy("symbol", "month")
    months = months.agg(
        total("bars").alias("bars"), (total("deliveries") > 0).alias("delivered")
    )

    asc_window = Window.partitionBy("symbol").orderBy("month")
    desc_window = Window.partitionBy("symbol").orderBy(desc("month"))
    end = col("end")
    start = col("end") - col("bars")
    bars_between = least(
        start - F.max(when(col("delivered"), end)).over(asc_window),
        F.min(when(col("delivered"), start)).over(desc_window) - end,
    )
    offsets = months.withColumn("end", F.sum("bars").over(asc_window))
    affected = offsets.withColumn("between", bars_between).filter(
        col("between") < LONG_WINDOW
    )
    return [month for (month,) in affected.select("month").distinct().collect()]


def _apply_deliveries(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge deliveries into their symbols' history and label each bar with its change type."""
    deliveries = deliveries.select(*BAR_KEY, dedup_priority().alias("row"))
    symbols = deliveries.select("symbol").distinct()
    stored = null_safe_join(history, symbols, ["symbol"], "left_semi").select(
        *BAR_KEY, dedup_priority().alias("row"), lit(True).alias("is_stored")
    )
    return (
        stored.unionByName(deliveries, allowMissingColumns=True)
        .groupBy(*BAR_KEY)
        .agg(
            F.max("row").alias("best"),
            F.max(when(col("is_stored"), col("row"))).alias("stored"),
        )
        .select(
            *BAR_KEY,
            *(f"best.{name}" for name in _BAR_VALUE_COLUMNS),
            _is_replaced().alias("is_replaced"),
            _change_label(new="NEW", revised="REVISED").alias("touch"),
        )
    )


def _is_replaced() -> Column:
    return isnull("stored") | (col("best") > col("stored"))


def _change_label(new: str, revised: str) -> Column:
    """Label how ``best`` differs from ``stored``. Chain ``otherwise`` to label unchanged rows."""
    best, stored = col("best"), col("stored")
    is_unchanged = best["close"].eqNullSafe(stored["close"]) & best[
        "volume"
    ].eqNullSafe(stored["volume"])
    return when(stored.isNull(), new).when(~is_unchanged, revised)
