"""Reconcile bars between the current and legacy bronze writers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from barlake.operators.bars import drop_null_keys, select_best_bars
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables


def reconcile_writers(bronze: DataFrame, legacy: DataFrame) -> DataFrame:
    """Count matched bars, bars unique to each writer and value mismatches per symbol.

    Each side is deduplicated first, which also partitions both for the join.
    """
    joined = _prepare_join_side(bronze, "raw").join(
        _prepare_join_side(legacy, "legacy"), BAR_KEY, "full"
    )
    raw_bar = col("raw")
    legacy_bar = col("legacy")
    matched = raw_bar.isNotNull() & legacy_bar.isNotNull()
    return joined.groupBy("symbol").agg(
        count_if(matched).alias("matched"),
        count_if(legacy_bar.isNull()).alias("only_raw"),
        count_if(raw_bar.isNull()).alias("only_legacy"),
        count_if(matched & ~raw_bar["close"].eqNullSafe(legacy_bar["close"])).alias(
            "close_differs"
        ),
        count_if(
            matched & ~_equals_exactly(raw_bar["volume"], legacy_bar["volume"])
        ).alias("volume_differs"),
        F.max(F.abs(raw_bar["close"] - legacy_bar["close"])).alias("max_close_gap"),
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bronze table with the legacy bronze table.

    The result shows what would be lost or changed if either writer's files were retired.
    """
    tables = Tables(spark, data_dir)
    return reconcile_writers(tables.bronze, tables.legacy_bronze)


def _prepare_join_side(deliveries: DataFrame, alias: str) -> DataFrame:
    bars = drop_null_keys(select_best_bars(deliveries))
    return bars.select(*BAR_KEY, struct("close", "volume").alias(alias))


def _equals_exactly(bigint_col: Column, double_col: Column) -> Column:
    """Check exact null-safe equality; comparing only as doubles loses precision on large integers."""
    return bigint_col.eqNullSafe(double_col) & bigint_col.eqNullSafe(
        double_col.try_cast("bigint")
    )
