"""Typed JSON field accessors that return null on a type mismatch instead of coercing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse top-level ``fields`` into a struct of variants; null unless ``text`` is one object.

    Spark ignores trailing content after the first object. To detect it, the text is wrapped in a
    JSON array and is valid only if the second element is a sentinel derived from the text's hash.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"_end":"'), sentinel, lit('"}]'))
    fields_ddl = "".join(f"`{field}`: variant, " for field in fields)
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}_end: string>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(items: Column) -> Column:
        return when(get(items, 1)["_end"] == sentinel, get(items, 0))

    # Bind the parsed array to a lambda variable so the optimiser cannot re-parse it for each use.
    return get(transform(array(parsed), unwrap_if_valid), 0)


def get_field(parent: Column, name: str) -> Column:
    """Return a field of a JSON object as a variant."""
    return try_variant_get(parent, f"$.{name}", "variant")


def is_object(value: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return schema_of_variant(value).startswith("OBJECT")


def as_text(value: Column) -> Column:
    """Extract a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Extract a JSON number that is written without a fractional part and fits in 64 bits."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Extract any JSON number as a double."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def as_date(value: Column) -> Column:
    """Extract a date from a JSON string in strict ``yyyy-MM-dd`` format."""
    text = as_text(value)
    return when(text.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def as_text_list(value: Column) -> Column:
    """Extract a JSON array of strings, which may be empty."""
    is_string_array = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return when(is_string_array, value.try_cast("array<string>"))
