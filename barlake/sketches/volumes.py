"""Bronze volume monitoring with fixed-size sketches. Only sketches are shuffled, never rows."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    unix_date,
    when,
    xxhash64,
)

from barlake.sources.tables import Tables


def estimate_distinct_bars(bronze: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct bars, alongside the exact row count.

    Builds one HyperLogLog sketch per ingestion day and unions them for the longer windows. The
    standard error is about 0.6 percent at the default precision.
    """
    bar_hash = when(isnotnull("symbol") & isnotnull("date"), xxhash64("symbol", "date"))
    daily_sketches = bronze.groupBy("ingestion_date").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(bar_hash, precision_bits).alias("bars"),
    )

    # The unpartitioned window runs in a single task, but has only one row per calendar day.
    def rolling_estimate(start_offset: int) -> Column:
        window = Window.orderBy(unix_date("ingestion_date")).rangeBetween(
            start_offset, 0
        )
        return hll_sketch_estimate(hll_union_agg("bars").over(window))

    return daily_sketches.select(
        "ingestion_date",
        "row_count",
        hll_sketch_estimate("bars").alias("bars_day"),
        rolling_estimate(-6).alias("bars_week"),
        rolling_estimate(Window.unboundedPreceding).alias("bars_total"),
    )


def estimate_heavy_symbols(bronze: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find symbols whose estimated share of an ingestion day's rows is at least ``min_share``.

    Rows with a null symbol are excluded. A frequent-items sketch bounds the error of every count
    by a tenth of ``min_share``.
    """
    k = math.ceil(2 / min_share)
    top_symbols = expr(f"approx_top_k(symbol, {k}, {20 * k})")
    return (
        bronze.filter(isnotnull("symbol"))
        .groupBy("ingestion_date")
        .agg(count("*").alias("day_rows"), top_symbols.alias("heaviest"))
        .select("*", inline("heaviest").alias("symbol", "estimated_rows"))
        .filter(col("estimated_rows") >= min_share * col("day_rows"))
        .select("ingestion_date", "symbol", "day_rows", "estimated_rows")
    )


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bronze table's growth in distinct bars with its row count, including re-fetches.

    A widening gap between rows and distinct bars means storage is being spent on duplicates.
    """
    return estimate_distinct_bars(Tables(spark, data_dir).bronze)


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in bronze: all symbols above 2% of a day's rows, and none below 1%.

    These symbols are fetched more often than needed, and are hot keys that can cause data skew.
    """
    return estimate_heavy_symbols(Tables(spark, data_dir).bronze)
