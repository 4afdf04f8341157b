"""UTC date and timestamp expressions, independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_diff,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def utc_day(timestamp: Column | str, day_start_hour: int = 0) -> Column:
    """Return the UTC date of a timestamp, for days that begin at ``day_start_hour``."""
    seconds = unix_seconds(timestamp) - day_start_hour * 3600
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` in UTC, for use in file names."""
    second_of_day = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    return format_string(
        "%s_%02d%02d%02d",
        date_format(utc_day(timestamp), "yyyyMMdd"),
        floor(second_of_day / 3600),
        floor(second_of_day % 3600 / 60),
        second_of_day % 60,
    )


def as_utc_date(df: DataFrame, column_name: str) -> Column:
    """Convert a date, timestamp or string column to a UTC date."""
    if isinstance(df.schema[column_name].dataType, TimestampType):
        return utc_day(column_name)
    return col(column_name).try_cast("date")


def as_timestamp(df: DataFrame, column_name: str) -> Column:
    """Convert a date or timestamp column to ``TimestampType``, treating naive values as UTC."""
    data_type = df.schema[column_name].dataType
    if isinstance(data_type, DateType):
        return timestamp_seconds(
            unix_date(column_name).cast("bigint") * SECONDS_PER_DAY
        )
    if isinstance(data_type, TimestampNTZType):
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        return timestamp_micros(timestamp_diff("MICROSECOND", epoch, col(column_name)))
    return col(column_name)
