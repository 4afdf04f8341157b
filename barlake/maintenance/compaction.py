"""Compact bronze's per-run files into a deduplicated table that keeps every distinct value."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barlake.functions.arithmetic import total
from barlake.schemas import PRICE_COLUMNS
from barlake.sources.files import StoragePath, escape_glob
from barlake.sources.tables import Tables, write_table
from barlake.sources.workspace import scratch_folder


def collapse_copies(bronze: DataFrame) -> DataFrame:
    """Deduplicate identical bars, recording their count and first and last ingestion times.

    With ``last_ingested`` as the ingestion time, the result yields the same best bars as bronze.
    """
    return bronze.groupBy("symbol", "date", *PRICE_COLUMNS, "volume").agg(
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
        count("*").alias("copies"),
    )


def compact_bronze(bronze: DataFrame, folder: str) -> DataFrame:
    """Stage the compacted table and move it to a new folder once the row counts reconcile.

    Rows are hash-partitioned on all their values, so hot symbols do not skew file sizes, and Spark
    coalesces small partitions. Each file is sorted by symbol and date for compression and pruning.
    """
    spark = bronze.sparkSession
    target = StoragePath(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    compacted = collapse_copies(bronze).sortWithinPartitions("symbol", "date")
    staging_path = target.parent / f"_unchecked-{uuid.uuid4().hex}"
    written = write_table(compacted, staging_path)

    total_copies = written.agg(total("copies")).first()[0]
    source_count = bronze.count()
    if total_copies != source_count:
        raise RuntimeError(
            f"{staging_path} accounts for {total_copies} rows of {source_count}"
        )
    staging_path.move_to(target)
    return spark.read.schema(written.schema).parquet(escape_glob(folder))


def bronze_compaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compact the bronze table and return the stored result.

    Most bronze rows are duplicates, so the result is much cheaper to store and scan.
    """
    target = target or scratch_folder(spark, "compact_bronze")
    return compact_bronze(Tables(spark, data_dir).bronze, target)
