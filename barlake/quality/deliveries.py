"""Audits of bar deliveries: duplicates, conflicting values and late-arriving data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    format_string,
    greatest,
    isnotnull,
    when,
)

from barlake.functions.times import utc_day, format_utc_timestamp
from barlake.operators.bars import is_complete, with_trade_date
from barlake.quality.validation import (
    BAR_DEFECTS,
    SUCCESS,
    WARNING,
    count_defects_by_symbol,
    defect_totals,
)
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables


def profile_duplicates(bronze: DataFrame) -> DataFrame:
    """Count duplicated bars per symbol, and how many have conflicting closes or volumes."""
    bars = bronze.groupBy("symbol", "date").agg(
        count("*").alias("copies"),
        (_has_multiple_values("close") | _has_multiple_values("volume")).alias(
            "conflicting"
        ),
    )
    copies = col("copies")
    return bars.groupBy("symbol").agg(
        F.sum(copies).alias("row_count"),
        count("*").alias("bars"),
        count_if(copies > 1).alias("duplicate_groups"),
        F.sum(copies - 1).alias("extra_rows"),
        count_if("conflicting").alias("conflicting_groups"),
        F.max(copies).alias("max_copies"),
    )


def audit_runs(bronze: DataFrame) -> DataFrame:
    """Return the quality metrics and expected report path for each ingestion run."""
    defect_counts = count_defects_by_symbol(
        with_trade_date(bronze), by=["ingestion_timestamp"]
    )
    runs = defect_counts.groupBy("ingestion_timestamp").agg(
        *defect_totals("rows_ingested", "extra_rows")
    )
    return runs.select(
        "ingestion_timestamp",
        when(greatest(*BAR_DEFECTS) > 0, WARNING).otherwise(SUCCESS).alias("status"),
        *runs.columns[1:],
        format_string(
            "bronze/validation/ingestion_date=%s/ingestion_report_%s.json",
            utc_day("ingestion_timestamp").cast("string"),
            format_utc_timestamp("ingestion_timestamp"),
        ).alias("report_path"),
    )


def measure_lateness(bronze: DataFrame) -> DataFrame:
    """Measure the arrival delay of complete bars and count revised closes per trade date.

    The result indicates how much history each run must re-fetch. Bars dated before a symbol's
    first delivery were backfilled, so they are excluded from the delay metrics.
    """
    deliveries = with_trade_date(bronze).filter(isnotnull("symbol"))
    bars = deliveries.groupBy(*BAR_KEY).agg(
        F.min("ingestion_date").alias("first_seen"),
        F.min(when(is_complete(), col("ingestion_date"))).alias("first_complete"),
        (F.min("close") != F.max("close")).alias("revised"),
    )
    first_ingestion_date = F.min("first_seen").over(Window.partitionBy("symbol"))
    is_live = col("live")
    delay_days = when(is_live, datediff("first_complete", "trade_date"))
    return (
        bars.withColumn("live", col("trade_date") >= first_ingestion_date)
        .filter(isnotnull("trade_date"))
        .groupBy("trade_date")
        .agg(
            count_if(~is_live).alias("backfilled"),
            count_if(delay_days <= 0).alias("on_time"),
            count_if(delay_days > 0).alias("late"),
            count_if(is_live & delay_days.isNull()).alias("never_complete"),
            count_if("revised").alias("revised"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate and conflict counts per symbol in the bronze table.

    Duplicates show the cost of re-fetching; conflicts show where the deduplication rule matters.
    """
    return profile_duplicates(Tables(spark, data_dir).bronze)


def bronze_quality_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics per ingestion run in the bronze table.

    Use it in place of lost reports, or to find when a defect first appeared.
    """
    return audit_runs(Tables(spark, data_dir).bronze)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arrival and revision metrics per trade date in the bronze table.

    Use it to choose how many days each run re-fetches.
    """
    return measure_lateness(Tables(spark, data_dir).bronze)


def _has_multiple_values(col_name: str) -> Column:
    """Check if a group's values differ, counting null as a value; far cheaper than a distinct count."""
    non_null_count = count(col_name)
    return (non_null_count > 0) & (
        (non_null_count < count("*")) | (F.min(col_name) != F.max(col_name))
    )
