"""Date arrays. Their size depends only on the date range, so they fit in any task's memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_list, collect_set, sort_array

from barlake.operators.joins import broadcast_if_small


def ingestion_days(df: DataFrame) -> Column:
    """Return a scalar subquery for the distinct ingestion dates, as an ascending array."""
    dates = df.select("ingestion_date").distinct()
    return dates.agg(sort_array(collect_list("ingestion_date"))).scalar()


def latest_trade_date(bronze: DataFrame) -> Column:
    """Return a scalar subquery for the latest date in bronze."""
    return bronze.agg(F.max("date")).scalar()


def with_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``sessions``, an ascending array of the trading days for each row's ``market``."""
    calendars = sessions.groupBy("market").agg(
        sort_array(collect_set("session_date")).alias("sessions")
    )
    joined = df.join(broadcast_if_small(calendars), "market", "left")
    return joined.withColumn("sessions", coalesce("sessions", array()))
