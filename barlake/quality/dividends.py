"""Infer dividends from adjusted closes, since the current writer no longer records them.

The source scales down every adjusted close before an ex-dividend date. So within one delivery, the
ratio of adjusted close to close is constant between dividends and steps up on each ex-dividend date.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from barlake.operators.bars import (
    drop_null_keys,
    filter_positive_close,
    with_trade_date,
)
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables

# Smaller steps in the ratio are treated as price rounding noise.
_MIN_YIELD = 1e-5


def infer_dividends(bronze: DataFrame) -> DataFrame:
    """Infer each ex-dividend bar's dividend per share and yield from the latest run that shows them.

    A step counts only if the ratio is constant on both sides, where the delivery has adjacent bars.
    This distinguishes a dividend from a single corrected close, where the ratio immediately reverts.
    """
    deliveries = filter_positive_close(with_trade_date(bronze)).filter(
        col("adj_close") > 0
    )
    bars = deliveries.groupBy(*BAR_KEY, "ingestion_timestamp").agg(
        F.max("close").alias("close"),
        (F.max("adj_close") / F.max("close")).alias("ratio"),
    )
    run_window = Window.partitionBy("symbol", "ingestion_timestamp").orderBy(
        "trade_date"
    )
    step = col("step")
    max_adjacent_step = greatest(
        *(F.abs(shift(step).over(run_window)) for shift in (lag, lead)), lit(0)
    )
    return (
        bars.withColumn("step", 1 - try_divide(lag("ratio").over(run_window), "ratio"))
        .withColumns(
            {
                "cash": step * lag("close").over(run_window),
                "nearby_step": max_adjacent_step,
            }
        )
        .filter((step >= _MIN_YIELD) & (col("nearby_step") < _MIN_YIELD))
        .groupBy(*BAR_KEY)
        .agg(
            _latest_value("step").alias("dividend_yield"),
            _latest_value("cash").alias("implied_dividend"),
        )
    )


def reconcile_dividends(
    bronze: DataFrame,
    legacy: DataFrame,
    tolerance: float = 0.1,
    max_plausible_yield: float = 0.25,
) -> DataFrame:
    """Reconcile implied dividends with those recorded by the legacy writer.

    ``status`` is AGREED if the two differ by at most ``tolerance`` times the recorded amount,
    DIFFERENT if by more, and RECORDED_ONLY if none is implied. An unrecorded implied dividend is
    IMPLAUSIBLE above ``max_plausible_yield``, which suggests a bad tick or a split. Otherwise it is
    IMPLIED_ONLY if the legacy table has the bar, and NOT_COVERED if it does not.
    """
    legacy_by_bar = drop_null_keys(with_trade_date(legacy)).groupBy(*BAR_KEY)
    payment = when(col("dividends") > 0, struct("ingestion_timestamp", "dividends"))
    legacy_dividends = legacy_by_bar.agg(
        F.max(payment)["dividends"].alias("recorded_dividend"),
        lit(True).alias("is_covered"),
    )
    implied = col("implied_dividend")
    recorded = col("recorded_dividend")
    unrecorded_status = (
        when(col("dividend_yield") > max_plausible_yield, "IMPLAUSIBLE")
        .when(col("is_covered"), "IMPLIED_ONLY")
        .otherwise("NOT_COVERED")
    )
    status = (
        when(recorded.isNull(), unrecorded_status)
        .when(implied.isNull(), "RECORDED_ONLY")
        .when(F.abs(implied - recorded) <= tolerance * recorded, "AGREED")
        .otherwise("DIFFERENT")
    )
    joined = (
        infer_dividends(bronze)
        .join(legacy_dividends, BAR_KEY, "full")
        .withColumn("status", status)
    )
    return joined.filter(implied.isNotNull() | recorded.isNotNull()).drop("is_covered")


def dividend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dividends implied by the bronze table with those in the legacy table."""
    tables = Tables(spark, data_dir)
    return reconcile_dividends(tables.bronze, tables.legacy_bronze)


def _latest_value(col_name: str) -> Column:
    return F.max(struct("ingestion_timestamp", col_name))[col_name]
