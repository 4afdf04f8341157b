"""Time series packed into array columns, for recurrences, matrix products and long windows.

Each symbol's series is one row, which stays small because there is only one bar per day. Python
workers receive hundreds of complete series per batch and process them with vectorized operations.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

# Large enough to amortize Python overhead while keeping a kernel's arrays small.
BARS_PER_BATCH = 100_000


def pack_series(bars: DataFrame, *columns: str) -> DataFrame:
    """Collect ``trade_date`` and ``columns`` into date-ordered arrays, one row per symbol."""
    history = sort_array(collect_list(struct("trade_date", *columns))).alias("history")
    packed = bars.groupBy("symbol").agg(history)
    return packed.select(
        "symbol", *(f"history.{name}" for name in ("trade_date", *columns))
    )


@dataclass(frozen=True)
class SeriesBatch:
    """A batch of packed series, concatenated into flat arrays with one element per bar."""

    rows: pa.RecordBatch
    lengths: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        lengths = batch["trade_date"].value_lengths().to_numpy().astype(np.int64)
        series_indices = np.repeat(np.arange(len(lengths)), lengths)
        return cls(batch, lengths, np.cumsum(lengths) - lengths, series_indices)

    def __len__(self) -> int:
        return len(self.lengths)

    def values(self, column: str) -> np.ndarray:
        """Flatten a column to one value per bar, converting null to NaN."""
        return self.rows[column].flatten().to_numpy(zero_copy_only=False)

    def days(self) -> np.ndarray:
        """Return each bar's trade date as days since the Unix epoch."""
        return self.rows["trade_date"].flatten().cast(pa.int32()).to_numpy()

    def matrix(self, column: str, days: np.ndarray | None = None) -> np.ndarray:
        """Pivot a column into a series-by-date matrix, with NaN for missing bars.

        ``days`` must be sorted ascending and include every date in the batch. It defaults to the
        batch's distinct dates.
        """
        batch_days = self.days()
        days = np.unique(batch_days) if days is None else days
        matrix = np.full((len(self), len(days)), np.nan)
        matrix[self.owners, np.searchsorted(days, batch_days)] = self.values(column)
        return matrix

    def lag(self, values: np.ndarray, offset: int, fill: float = np.nan) -> np.ndarray:
        """Lag per-bar ``values`` by ``offset`` bars within each series, padding with ``fill``."""
        position = np.arange(len(self.owners)) - self.starts[self.owners]
        return np.where(position >= offset, np.roll(values, offset, axis=-1), fill)

    def steps(self) -> Iterator[np.ndarray]:
        """Yield the flat indices of each time step across all series, from the second bar on."""
        for position in range(1, self.lengths.max(initial=0)):
            yield self.starts[self.lengths > position] + position

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-bar ``values`` within each series."""
        return np.add.reduceat(values, self.starts, axis=0)

    def unpack(self, **columns: np.ndarray) -> pa.RecordBatch:
        """Explode to one row per bar with symbol, trade date and ``columns``; NaN becomes null."""
        return pa.record_batch(
            {
                "symbol": self.rows["symbol"].take(self.owners),
                "trade_date": self.rows["trade_date"].flatten(),
                **{
                    name: pa.array(values, from_pandas=True)
                    for name, values in columns.items()
                },
            }
        )


def iter_series_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[SeriesBatch]:
    """Yield batches of about ``BARS_PER_BATCH`` bars without splitting any series."""
    for batch in batches:
        max_length = batch["trade_date"].value_lengths().to_numpy().max(initial=1)
        series_per_batch = max(1, BARS_PER_BATCH // max_length)
        for offset in range(0, len(batch), series_per_batch):
            yield SeriesBatch.of(batch.slice(offset, series_per_batch))
