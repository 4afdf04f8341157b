"""Vectorised parsing of downloaded data lines into cells.

Spark's string functions decode a cell again for every split, regex and cast, which dominates the
cost of price ingestion. Arrow performs the same operations directly on the bytes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    greatest,
    lit,
    make_valid_utf8,
    size,
    transform,
)
from pyspark.sql.types import ArrayType, DoubleType, StringType

from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

_DOWNLOADS_PER_BATCH = 500

# The format that ``parse_price_cell`` accepts, in Arrow's regex syntax.
_DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def parse_data_lines(
    downloads: DataFrame,
    keep_cols: Sequence[str],
    data_cols: Sequence[str],
    price_cols: Sequence[str],
) -> DataFrame:
    """Parse each ``body`` into one row per data line, with ``keep_cols`` and ``data_cols``.

    Cells are trimmed strings, or doubles for ``price_cols``, and null if the column is missing from
    ``column_names``. ``extra_values`` holds the cells for ``extra_names``. A download produces no
    rows if any of its lines has more or fewer cells than ``column_names``.
    """

    def column_index(name: Column | str) -> Column:
        return array_position("column_names", name) - 1

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _DOWNLOADS_PER_BATCH):
                cells = _extract_cells(
                    batch.slice(offset, _DOWNLOADS_PER_BATCH), keep_cols, data_cols
                )
                yield pa.record_batch(
                    cells | {name: _parse_prices(cells[name]) for name in price_cols}
                )

    schema = downloads.select(*keep_cols).schema.toNullable()
    for name in data_cols:
        schema.add(name, DoubleType() if name in price_cols else StringType())
    parser_input = downloads.select(
        *keep_cols,
        make_valid_utf8(coalesce("body", lit(""))).alias("body"),
        greatest("header_lines", lit(1)).alias("header_lines"),
        size("column_names").alias("width"),
        *(column_index(name).alias(name) for name in data_cols),
        transform("extra_names", column_index).alias("extra_places"),
    )
    return parser_input.mapInArrow(
        parse_batches, schema.add("extra_values", ArrayType(StringType()))
    )


def _extract_cells(
    batch: pa.RecordBatch, keep_cols: Sequence[str], data_cols: Sequence[str]
) -> dict[str, pa.Array]:
    lines, download_indices = _extract_data_lines(batch)
    records = pc.split_pattern(lines, ",")
    is_malformed = _list_lengths(records) != batch["width"].to_numpy()[download_indices]
    is_loaded = ~np.isin(download_indices, download_indices[is_malformed])
    download_indices, offsets = (
        download_indices[is_loaded],
        records.offsets.to_numpy()[:-1][is_loaded],
    )

    def take_cells(line_offsets: np.ndarray, col_indices: np.ndarray) -> pa.Array:
        cells = records.values.take(
            pa.array(line_offsets + col_indices, mask=col_indices < 0)
        )
        return pc.ascii_trim(cells, " ")

    extra_indices = batch["extra_places"].take(download_indices)
    extra_values = take_cells(
        np.repeat(offsets, _list_lengths(extra_indices)),
        extra_indices.flatten().to_numpy(),
    )
    return {
        **{name: batch[name].take(download_indices) for name in keep_cols},
        **{
            name: take_cells(offsets, batch[name].to_numpy()[download_indices])
            for name in data_cols
        },
        "extra_values": pa.ListArray.from_arrays(extra_indices.offsets, extra_values),
    }


def _extract_data_lines(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Drop empty lines, then headers, and return the remaining lines and their download indices."""
    bodies = pc.split_pattern(pc.replace_substring(batch["body"], "\r\n", "\n"), "\n")
    lines = bodies.flatten()
    non_empty = np.flatnonzero(pc.binary_length(lines).to_numpy())
    download_indices = np.repeat(np.arange(len(batch)), _list_lengths(bodies))[
        non_empty
    ]
    line_numbers = np.arange(len(download_indices)) - np.searchsorted(
        download_indices, download_indices
    )
    is_data = line_numbers >= batch["header_lines"].to_numpy()[download_indices]
    return lines.take(non_empty[is_data]), download_indices[is_data]


def _parse_prices(cells: pa.Array) -> pa.Array:
    decimals = pc.if_else(
        pc.match_substring_regex(cells, _DECIMAL_PATTERN), cells, None
    )
    numbers = decimals.cast(pa.float64())
    return pc.if_else(pc.is_finite(numbers), numbers, None)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy()
