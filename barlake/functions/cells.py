"""Strict parsers for cells in downloaded price data; invalid values become null.

Spark's casts alone are too lenient: they accept ``NaN``, ``12d`` and ``2026-06``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    substring,
    translate,
    when,
    zeroifnull,
)

_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}"
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_SHORT_DECIMAL_PATTERN = r"^\d{1,20}+\.\d++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_DECIMAL_PARTS_PATTERN = r"^([+-]?)(\d*+)\.?(\d*+)[eE]?(.*)"
_BIGINT_DIGITS = 19


def column_name(header_cell: Column) -> Column:
    """Normalise a header cell: trim it, lowercase it and replace spaces with underscores."""
    trimmed = regexp_replace(header_cell, r"(?U)^\s+|\s+\z", "")
    return translate(lower(trimmed), " ", "_")


def parse_date_cell(cell: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any trailing time or offset."""
    is_date = cell.rlike(_DATE_PATTERN) & ~cell.startswith("0000")
    return when(is_date, substring(cell, 1, 10).try_cast("date"))


def parse_price_cell(cell: Column) -> Column:
    """Parse a finite decimal number, with or without an exponent, as a double."""
    number = cell.try_cast("double")
    # Fast path: nearly all prices are too short to overflow, which avoids parsing them twice.
    is_finite = cell.rlike(_SHORT_DECIMAL_PATTERN) | (
        cell.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf"))
    )
    return when(is_finite, number)


def parse_volume_cell(cell: Column) -> Column:
    """Parse a 64-bit integer, also accepting forms such as ``1200.0`` and ``1.2e3``."""
    integer_case = when(cell.rlike(_INTEGER_PATTERN), cell)
    return integer_case.when(
        cell.rlike(_DECIMAL_PATTERN), _to_integer_string(cell)
    ).try_cast("bigint")


def _to_integer_string(decimal: Column) -> Column:
    """Convert a decimal string to an integer string; null if fractional or too large to expand.

    Uses string operations because casts round away small fractions and throw on huge exponents.
    """
    sign, integer_part, fractional_part, exponent = (
        regexp_extract(decimal, _DECIMAL_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    right_trimmed = rtrim(concat(integer_part, fractional_part), lit("0"))
    significant_digits = ltrim(right_trimmed, lit("0"))
    trailing_zeros = (
        zeroifnull(exponent.try_cast("double"))
        + length(integer_part)
        - length(right_trimmed)
    )
    return when(significant_digits == "", "0").when(
        trailing_zeros.between(0, _BIGINT_DIGITS),
        concat(
            sign, significant_digits, repeat(lit("0"), trailing_zeros.try_cast("int"))
        ),
    )
