"""Tokenisation, shingling and array prefix scans using built-in Spark expressions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)


def bind(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda function for every array element.
    A column passed by name is already computed, so it is used directly, avoiding a lambda function
    that would exclude its operator from whole-stage code generation.
    """
    if isinstance(value, str):
        return func(col(value))
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, using ``lower`` as a fast path for pure ASCII text."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regular expression, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def map_ngrams(words: Column, width: int, func: Callable[..., Column]) -> Column:
    """Apply ``func`` to every n-gram of ``width`` words.

    A shorter non-empty array yields one null-padded n-gram. Indexing individual words is about
    twice as fast as slicing the array.
    """

    def transform_ngrams(bound_words: Column) -> Column:
        def apply_to_ngram(first_word: Column, i: Column) -> Column:
            return func(
                first_word,
                *(get(bound_words, i + offset) for offset in range(1, width))
            )

        first_words = F.slice(
            bound_words, 1, greatest(size(bound_words) - (width - 1), lit(1))
        )
        return transform(first_words, apply_to_ngram)

    return bind(words, transform_ngrams)


def shingle_hashes(words: Column, width: int) -> Column:
    """Return the 64-bit hash of every ``width``-word shingle, preserving order and duplicates."""
    return map_ngrams(words, width, xxhash64)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    The stride doubles with each pass, so n values take O(n log n) steps. Appending to an
    accumulator would copy it n times.
    """

    def apply_pass(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def scan(bound_values: Column) -> Column:
        passes = sequence(lit(0), log2(size(bound_values) + 1).cast("int"))
        strides = transform(passes, lambda exponent: F.pow(2, exponent).cast("int"))
        return aggregate(strides, bound_values, apply_pass)

    return bind(values, scan)
