"""Helpers for size-checked broadcasts, null-safe joins and unions by name."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, struct

from barlake.functions.arithmetic import total
from barlake.sources.workspace import pin

MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialise ``rows`` and hint a broadcast join if small enough, or a sort-merge join if not.

    Adaptive query execution (AQE) would also broadcast a small table, but only after shuffling the
    large side. In a sort-merge join, AQE splits the large side's skewed keys across tasks.
    """
    materialised = pin(rows)
    row_bytes = 8 * len(rows.columns) + octet_length(struct("*").cast("string"))
    estimated_bytes = materialised.agg(total(row_bytes)).first()[0]
    return (
        broadcast(materialised)
        if estimated_bytes <= max_bytes
        else materialised.hint("merge")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
