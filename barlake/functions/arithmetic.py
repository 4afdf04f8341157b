"""Numeric column expressions with explicit handling of nulls, zeros and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    get,
    lit,
    regexp_replace,
    shiftright,
    try_divide,
    when,
)

# Doubles of at least this magnitude use scientific notation when cast to string.
_SCIENTIFIC_NOTATION_THRESHOLD = 1e7

# Maximum relative error from summing several hundred equal doubles.
_ROUNDING_TOLERANCE = 1e-13


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return ``value / base - 1``, or null if either input is null or the base is 0."""
    return try_divide(value, base) - 1


def snap_to_price(mean: Column, price: Column) -> Column:
    """Return ``price`` if ``mean`` is within rounding tolerance of it, otherwise ``mean``.

    The floating-point means of 7 and of 30 equal prices can differ in the last bit, producing a
    false trend signal. Snapping both to the latest price makes them exactly equal.
    """
    return when(
        F.abs(mean - price) <= _ROUNDING_TOLERANCE * F.abs(price), price
    ).otherwise(mean)


def median_of_sorted(values: Column) -> Column:
    """Return the median of an ascending array without nulls, or null if it is empty."""
    size = F.size(values)
    lower = get(values, shiftright(size - 1, 1)).cast("double")
    upper = get(values, shiftright(size, 1)).cast("double")
    return (lower + upper) / 2


def clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Clamp ``value`` to the given bounds, preserving nulls."""
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage with one or two decimals, such as ``5.0`` or ``-12.35``.

    Scaling to hundredths and rounding to an integer rounds the binary value itself; Spark's
    ``round(x, 2)`` would round its decimal representation instead.
    """
    percent = F.round(fraction * 100 * 100, 0) / 100
    fixed_point = regexp_replace(format_string("%.2f", percent), "0$", "")
    return when(
        F.abs(percent) >= _SCIENTIFIC_NOTATION_THRESHOLD, fixed_point
    ).otherwise(percent.cast("string"))
