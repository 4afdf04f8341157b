"""Bootstrap a lake from the input tables and compute partition statistics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import StructType

from barlake.concurrency import run_in_parallel
from barlake.operators.bars import with_trade_date
from barlake.operators.joins import stack
from barlake.sources.lake import (
    BRONZE,
    DATASETS,
    PARTITION_COLUMN,
    SILVER,
    Dataset,
    Lake,
)
from barlake.sources.tables import Tables
from barlake.sources.workspace import scratch_folder

# Input tables containing each dataset's historical data.
_HISTORY_TABLES = {
    BRONZE: ["market_data_raw", "market_data_legacy"],
    SILVER: ["snapshot_archive"],
}

_UNIFIED_BRONZE_SCHEMA = """
    symbol string, trade_date date, open double, high double, low double, close double,
    adj_close double, volume double, dividends double, ingestion_timestamp timestamp,
    ingestion_date date"""


def open_lake(spark: SparkSession, lake_dir: str | None = None) -> Lake:
    """Open the lake at ``lake_dir``, or a new empty lake in the shared scratch directory."""
    return Lake(spark, lake_dir or scratch_folder(spark, "lake"))


def attach_tables(lake: Lake, tables: Tables, *datasets: Dataset) -> Lake:
    """Attach the historical input tables to the datasets without copying any data."""
    for dataset in datasets:
        for name in _HISTORY_TABLES[dataset]:
            lake.attach_history(dataset, tables.path(name), name)
    return lake


def import_tables(lake: Lake, tables: Tables, *datasets: Dataset) -> Lake:
    """Copy the historical input tables into the datasets' partitions, preserving each schema."""
    import_tasks = [
        partial(lake.import_history, dataset, tables.read(name), name)
        for dataset in datasets
        for name in _HISTORY_TABLES[dataset]
    ]
    run_in_parallel(lake.spark, import_tasks)
    return lake


def summarise_partitions(lake: Lake) -> DataFrame:
    """Return the row count, asset count and trade date range per dataset and ingestion date."""

    def read_keys(dataset: Dataset) -> DataFrame:
        df = (
            with_trade_date(lake.read(dataset))
            if dataset == BRONZE
            else lake.read(dataset)
        )
        label = lit(dataset.name).alias("dataset")
        return df.select(label, PARTITION_COLUMN, "symbol", "trade_date")

    key_dfs = [read_keys(dataset) for dataset in DATASETS if lake.holds(dataset)]
    if not key_dfs:
        raise FileNotFoundError(f"{lake.root} holds no data")
    return (
        stack(key_dfs)
        .groupBy("dataset", PARTITION_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count_distinct("symbol").alias("assets"),
            F.min("trade_date").alias("min_trade_date"),
            F.max("trade_date").alias("max_trade_date"),
        )
    )


def bronze_union_by_name(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Import the current and legacy tables into one bronze directory and read it as one table.

    Writer schemas evolve over time, and old files must remain readable alongside new ones.
    """
    lake = import_tables(open_lake(spark, lake_dir), Tables(spark, data_dir), BRONZE)
    return with_trade_date(lake.read(BRONZE)).to(
        StructType.fromDDL(_UNIFIED_BRONZE_SCHEMA)
    )
