"""Column-level profiling of stored tables."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, isnotnull, lit, struct

from barlake.functions.arithmetic import total
from barlake.sources.tables import Tables

_PROFILED_TABLES = ["market_data_raw", "market_data_legacy", "snapshot_archive"]

_COLUMN_KEY = ["table_name", "column_position"]


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's data type and its exact row, null and distinct counts.

    ``type_conflict`` flags columns whose type differs between tables. Such a schema mismatch
    breaks a direct read of both tables' files together.
    """
    types_by_column = defaultdict(set)
    for df in tables.values():
        for name, data_type in df.dtypes:
            types_by_column[name].add(data_type)
    type_conflicts = {name for name, types in types_by_column.items() if len(types) > 1}

    metadata_dfs = [_describe(name, df, type_conflicts) for name, df in tables.items()]
    data_types = sorted(set().union(*types_by_column.values()))
    value_counts = reduce(
        DataFrame.unionByName, (_count_values(tables, t) for t in data_types)
    )
    column_counts = value_counts.groupBy(*_COLUMN_KEY).agg(
        total("count").alias("filled"), count("*").alias("distinct_count")
    )
    profile = (
        reduce(DataFrame.unionByName, metadata_dfs)
        .join(column_counts, _COLUMN_KEY, "left")
        .fillna(0)
    )
    return profile.select(
        "table_name",
        "column_name",
        "column_position",
        "data_type",
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
        "distinct_count",
        "type_conflict",
    )


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the bronze and silver tables using their stored column names and types.

    Use it to explore unfamiliar data, or to check schemas before combining different writers' tables.
    """
    tables = Tables(spark, data_dir)
    return profile_columns(
        {n: spark.read.parquet(tables.path(n)) for n in _PROFILED_TABLES}
    )


def _describe(table_name: str, df: DataFrame, type_conflicts: set[str]) -> DataFrame:
    def build_metadata(position: int, name: str, data_type: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(data_type).alias("data_type"),
            lit(name in type_conflicts).alias("type_conflict"),
        )

    columns = [
        build_metadata(position, *column)
        for position, column in enumerate(df.dtypes, 1)
    ]
    table_stats = df.agg(
        count("*").alias("row_count"), lit(table_name).alias("table_name")
    )
    return table_stats.select("*", inline(array(*columns)))


def _count_values(tables: Mapping[str, DataFrame], data_type: str) -> DataFrame:
    """Count occurrences of each non-null value in every column of the given type.

    Unpivoting by type reads every column once and keeps the rows narrow; a distinct count per
    column would copy each whole row once per column.
    """
    unpivoted_dfs = []
    for table_name, df in tables.items():
        value_structs = [
            struct(lit(position).alias("column_position"), df[name].alias("value"))
            for position, (name, column_type) in enumerate(df.dtypes, 1)
            if column_type == data_type
        ]
        if value_structs:
            table_label = lit(table_name).alias("table_name")
            unpivoted_dfs.append(df.select(table_label, inline(array(*value_structs))))
    values = reduce(DataFrame.unionByName, unpivoted_dfs).filter(isnotnull("value"))
    return values.groupBy(*_COLUMN_KEY, "value").count().drop("value")
