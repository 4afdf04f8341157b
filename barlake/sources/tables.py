"""Readers for the input tables and writers for plain Parquet output."""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlake.schemas import TABLE_SCHEMAS
from barlake.sources.files import StoragePath, escape_glob


@dataclass(frozen=True)
class Tables:
    """Reader for input tables, each a ``<name>.parquet`` file or directory under ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def bronze(self) -> DataFrame:
        """Raw market data, one row per bar and delivery."""
        return self.read("market_data_raw")

    @property
    def legacy_bronze(self) -> DataFrame:
        """Deliveries from the legacy writer, which used a different schema."""
        return self.read("market_data_legacy")

    @property
    def downloads(self) -> DataFrame:
        """Source responses not yet ingested into bronze, one row per request."""
        return self.read("price_downloads")

    @property
    def snapshots(self) -> DataFrame:
        """Archived silver snapshots."""
        return self.read("snapshot_archive")

    @property
    def reports(self) -> DataFrame:
        """Archived JSON quality reports, one row per file."""
        return self.read("run_reports")

    @property
    def watchlist(self) -> DataFrame:
        """The expected symbols, with their market and feed."""
        return self.read("watchlist")

    @property
    def sessions(self) -> DataFrame:
        """The trading days of each market."""
        return self.read("market_sessions")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            escape_glob(self.path(name))
        )

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a table as a file stream using its declared schema."""
        pattern = escape_glob(self.path(name))
        if StoragePath(self.spark, self.path(name)).is_file():
            # The streaming file source accepts a directory or a glob, but not a single file path.
            pattern = f"{pattern[:-1]}[{pattern[-1]}]"
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def write_table(rows: DataFrame, folder: object) -> DataFrame:
    """Write ``rows`` as Parquet and read the table back. ``folder`` must not already exist."""
    rows.write.parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))


def replace_partitions(rows: DataFrame, folder: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full table.

    All new files are staged before any partition is swapped. Replaced partitions are kept under
    ``_replaced``, which readers ignore, so a bad run can be rolled back.
    """
    table_path = StoragePath(rows.sparkSession, folder)
    write_id = uuid.uuid4().hex
    staging_dir = table_path / "_staging" / write_id
    rows.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(
        str(staging_dir)
    )
    for partition in staging_dir.names():
        if partition.startswith(f"{partition_col}="):
            if (table_path / partition).exists():
                (table_path / partition).move_to(
                    table_path / "_replaced" / write_id / partition
                )
            (staging_dir / partition).move_to(table_path / partition)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))
    return stored_df.select(*rows.columns)


def split_loads(rows: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those ingested before ``cutoff_date`` and those on or after it."""
    is_new = col("ingestion_date") >= cutoff_date
    return rows.filter(~is_new), rows.filter(is_new)
