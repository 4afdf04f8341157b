"""Arrow-based bar deduplication for bronze data partitioned by ingestion date.

In this layout duplicates are spread across files, so map-side aggregation removes few rows and
nearly every row is sorted on both sides of the shuffle. Instead, each task here emits one row of
arrays per symbol. The arrays hold each date once, which shrinks skewed symbols before the shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from barlake.schemas import BAR_KEY
from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

# Approximate number of rows a task deduplicates at a time, regardless of partition size.
CHUNK_ROWS = 100_000

# With any lower byte limit, Spark recomputes the Arrow batch size after every row, which is slower
# than filling the batch. Bar rows are narrow, so the row limit is enough to keep batches small.
NARROW_ROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

# Dates are signed 32-bit integers, so this value cannot collide with a real date.
_NULL_DATE_SENTINEL = 1 << 31


def best_rows_packed(
    rows: DataFrame, tie_breakers: Sequence[str] = (), chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Deduplicate by symbol and trade date, using the same priority as ``best_rows``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, chunk_rows):
            yield _pack(_deduplicate_batch(chunk, tie_breakers))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in _coalesce_batches(_unpack(batches, chunk_rows), chunk_rows):
            bars = _deduplicate_batch(
                pa.concat_batches([*pending, chunk]), tie_breakers
            )
            # Buffer the last symbol, since its rows may continue in the next chunk.
            last_symbol_start = _run_starts(_encode_symbols(bars))[-1]
            pending = [bars.slice(last_symbol_start)]
            yield bars.slice(0, last_symbol_start)
        yield from pending

    rows = rows.select(
        *BAR_KEY, "close", "volume", "ingestion_timestamp", *tie_breakers
    )
    symbol, *fields = schema = rows.schema.toNullable()
    packed_schema = StructType(
        [symbol, *(StructField(f.name, ArrayType(f.dataType)) for f in fields)]
    )
    by_symbol = (
        rows.mapInArrow(pack, packed_schema)
        .repartition("symbol")
        .sortWithinPartitions("symbol")
    )
    return by_symbol.mapInArrow(merge, schema)


def _deduplicate_batch(
    rows: pa.RecordBatch, tie_breakers: Sequence[str]
) -> pa.RecordBatch:
    """Return the highest-priority row per bar, grouped by symbol in order of first appearance."""
    days = (
        rows["trade_date"]
        .cast(pa.int32())
        .cast(pa.int64())
        .fill_null(_NULL_DATE_SENTINEL)
        .to_numpy()
    )
    bar_ids = (_encode_symbols(rows) << 33) + days
    keys = {
        "bar": -bar_ids,
        "complete": pc.and_(rows["close"].is_valid(), rows["volume"].is_valid()),
    }
    for name in ("ingestion_timestamp", "close", "volume", *tie_breakers):
        if pa.types.is_floating(rows[name].type):
            # Match Spark, which sorts NaN above every number; Arrow sorts it next to nulls.
            keys[f"{name}_is_nan"] = pc.is_nan(rows[name])
        keys[name] = rows[name]
    sort_order = [(name, "descending") for name in keys]
    sorted_indices = pc.sort_indices(
        pa.record_batch(keys), sort_keys=sort_order
    ).to_numpy()
    return rows.take(sorted_indices[_run_starts(bar_ids[sorted_indices])])


def _pack(bars: pa.RecordBatch) -> pa.RecordBatch:
    starts = _run_starts(_encode_symbols(bars))
    offsets = pa.array(np.append(starts, len(bars)), pa.int32())
    arrays = {
        name: pa.ListArray.from_arrays(offsets, bars[name])
        for name in _value_column_names(bars)
    }
    return pa.record_batch({"symbol": bars["symbol"].take(starts), **arrays})


def _unpack(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for packed in batches:
        symbols = packed["symbol"].take(pc.list_parent_indices(packed["trade_date"]))
        values = {name: packed[name].flatten() for name in _value_column_names(packed)}
        yield from pa.table({"symbol": symbols, **values}).to_batches(max_rows)


def _value_column_names(rows: pa.RecordBatch) -> list[str]:
    return [name for name in rows.column_names if name != "symbol"]


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def _encode_symbols(rows: pa.RecordBatch) -> np.ndarray:
    """Dictionary-encode symbols, including null, as integers in order of first appearance."""
    return (
        rows["symbol"]
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype("i8")
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))
