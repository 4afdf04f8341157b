"""Window functions over skewed groups that may be too large for a single task.

Every feed delivers the benchmark's bars, and a single feed may write most reports. These groups
grow with the lake, and a regular window would sort each in one task. Write a transformation once
against ``OrderedGroups``, and ``apply_to_ordered_groups`` runs it with regular windows on small
groups and in blocks on large ones. Both strategies return the same rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, sequence

from barlake.operators.joins import broadcast_if_small, null_safe_join
from barlake.operators.numbering import number_rows

BLOCK_ROWS = 250_000

# Expected number of sampled rows for a group the size of one block.
_SAMPLES_PER_BLOCK = 100

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations on groups that each fit in one task. ``order`` must be unique per group."""

    keys: Sequence[str]
    order: Sequence[Column | str]

    def cluster(self, df: DataFrame) -> DataFrame:
        """Repartition by the group keys, where safe, so later per-group steps share one shuffle."""
        return df.repartition(*self.keys)

    def with_neighbours(
        self,
        df: DataFrame,
        build_columns: WindowColumns,
        before: int = 0,
        after: int = 0,
        position: str | None = None,
    ) -> DataFrame:
        """Add window columns that look at most ``before`` rows back and ``after`` rows ahead.

        If set, ``position`` names an extra column with the 1-based row number within each group.
        """
        window = self._window()
        position_cols = (
            {position: F.row_number().over(window).cast("bigint")} if position else {}
        )
        return df.withColumns({**build_columns(window), **position_cols})

    def with_running_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running maximum of ``value`` within each group, including the current row."""
        return df.withColumn(name, F.max(value).over(cumulative_window(self._window())))

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)


@dataclass(frozen=True)
class BlockedGroups(OrderedGroups):
    """Window operations on groups of any size, in blocks of ``block_rows`` consecutive rows."""

    block_rows: int = BLOCK_ROWS

    def cluster(self, df: DataFrame) -> DataFrame:
        return df

    def with_neighbours(
        self,
        df: DataFrame,
        build_columns: WindowColumns,
        before: int = 0,
        after: int = 0,
        position: str | None = None,
    ) -> DataFrame:
        """Add window columns, temporarily replicating boundary rows to blocks that need them."""
        row_number = col("_place")
        block_ids = sequence(
            self._block(row_number - after), self._block(row_number + before)
        )
        blocks = self._numbered(df).withColumn("_block", explode(block_ids))
        position_cols = {position: row_number} if position else {}
        return (
            blocks.withColumns(
                {**build_columns(self._window("_block")), **position_cols}
            )
            .filter(col("_block") == self._block(row_number))
            .drop("_place", "_block")
        )

    def with_running_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running maximum, seeding each block with the maximum of all preceding blocks."""
        block_keys = [*self.keys, "_block"]
        blocks = self._numbered(df).withColumn("_block", self._block(col("_place")))
        preceding_window = Window.partitionBy(*self.keys).orderBy("_block")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_max = (
            blocks.groupBy(*block_keys)
            .agg(F.max(value).alias("_carried"))
            .withColumn("_carried", F.max("_carried").over(preceding_window))
        )
        block_running_max = F.max(value).over(cumulative_window(self._window("_block")))
        return (
            null_safe_join(blocks, broadcast_if_small(preceding_max), block_keys)
            .withColumn(name, greatest("_carried", block_running_max))
            .drop("_place", "_block", "_carried")
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        return number_rows(df, self.order, "_place", by=self.keys)

    def _block(self, row_number: Column) -> Column:
        return floor((row_number - 1) / self.block_rows)


def apply_to_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``transform`` to ``df``, in blocks for groups larger than about ``block_rows``.

    Group sizes are estimated from a sample. The estimate only selects each group's execution
    strategy; every row is processed either way.
    """
    unblocked = OrderedGroups(keys, order)
    blocked = BlockedGroups(keys, order, block_rows)
    skewed_keys = _find_large_groups(df, keys, block_rows)
    if not skewed_keys.take(1):
        return transform(df, unblocked)
    skewed_keys = broadcast_if_small(skewed_keys)
    regular_df = null_safe_join(df, skewed_keys, keys, "left_anti")
    skewed_df = null_safe_join(df, skewed_keys, keys, "left_semi")
    return transform(regular_df, unblocked).unionByName(transform(skewed_df, blocked))


def _find_large_groups(
    df: DataFrame, keys: Sequence[str], block_rows: int
) -> DataFrame:
    fraction = min(1.0, _SAMPLES_PER_BLOCK / block_rows)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return sample_counts.filter(col("count") > block_rows * fraction).select(*keys)
