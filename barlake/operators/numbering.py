"""Exact, distributed row numbering for data of any size.

``row_number`` over a window sorts each group in a single task, or the whole table if the window is
unpartitioned. Here each task sorts one range partition, and only partition sizes are exchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from barlake.operators.joins import broadcast_if_small, null_safe_join
from barlake.sources.workspace import pin


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    by: Sequence[str] = (),
    size_name: str | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number ``name`` within each ``by`` group, sorted by ``order``.

    Tied rows get consecutive numbers. If set, ``size_name`` adds a column with the group size.
    Skewed groups and ties are safe: a group can span range partitions, and ties are split by
    input partition ID, which is stable across task retries.
    Sampling the range bounds recomputes the last stage of ``df``, so ``pin`` expensive inputs.
    """
    partitioned = pin(_range_partition_and_sort(df, [*by, *order]))
    return _ids_to_row_numbers(partitioned, name, by, size_name).drop("_range")


def number_rows_overall_and_by_group(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    by: Sequence[str],
    within_name: str,
) -> DataFrame:
    """Add a global row number ``name`` and a row number ``within_name`` for each ``by`` group.

    Groups preserve the global order, so each partition is only re-sorted locally and the table is
    shuffled once. Both row numbers break ties the same way.
    """
    sorted_by_group = _range_partition_and_sort(df, order).sortWithinPartitions(
        *by, "_id"
    )
    partitioned = pin(
        sorted_by_group.withColumn("_id_within", monotonically_increasing_id())
    )
    numbered = _ids_to_row_numbers(partitioned, name).withColumnRenamed(
        "_id_within", "_id"
    )
    return _ids_to_row_numbers(numbered, within_name, by).drop("_range")


def top_n_rows(df: DataFrame, order: Sequence[Column], n: int, name: str) -> DataFrame:
    """Return the top ``n`` rows by ``order``, numbered from 1. Each task keeps at most ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).withColumn(name, row_number.cast("bigint"))


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, adding partition ID ``_range`` and an ``_id`` consecutive in it.

    Both columns are only stable once the result is materialised with ``pin``.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
        .drop("_origin")
    )


def _ids_to_row_numbers(
    df: DataFrame, name: str, by: Sequence[str] = (), size_name: str | None = None
) -> DataFrame:
    """Replace ``_id``, which is consecutive per group and partition, with the row number."""
    stats = df.groupBy(*by, "_range").agg(
        count("*").alias("_rows"), F.min("_id").alias("_first")
    )
    with_offsets = (
        _with_group_offsets(df, stats, by) if by else _with_offsets(df, stats)
    )
    size_cols = {size_name: col("_size")} if size_name else {}
    numbered = with_offsets.withColumns(
        {name: col("_id") + col("_offset"), **size_cols}
    )
    return numbered.drop("_id", "_offset", "_size")


def _with_offsets(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the offsets that map IDs to row numbers. ``stats`` has one row per shuffle partition."""
    partitions = sorted(stats.collect())
    offsets = [0] * (partitions[-1]["_range"] + 1 if partitions else 0)
    total_rows = 0
    for partition_id, row_count, first_id in partitions:
        offsets[partition_id] = total_rows - first_id + 1
        total_rows += row_count
    offset = get(lit(offsets).cast("array<bigint>"), col("_range"))
    return df.withColumns({"_offset": offset, "_size": lit(total_rows).cast("bigint")})


def _with_group_offsets(
    df: DataFrame, stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the offsets that map IDs to row numbers within each group.

    ``stats`` has at most one row per group and partition, so the windows stay small.
    """
    group_window = Window.partitionBy(*by)
    rows_before = F.sum("_rows").over(group_window.orderBy("_range")) - col("_rows")
    offsets = stats.select(
        *by,
        "_range",
        (rows_before - col("_first") + 1).alias("_offset"),
        F.sum("_rows").over(group_window).alias("_size"),
    )
    return null_safe_join(df, broadcast_if_small(offsets), [*by, "_range"])
