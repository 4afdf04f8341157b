"""Streaming ingestion of downloads into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barlake.functions.times import utc_day
from barlake.schemas import TABLE_SCHEMAS
from barlake.sources.downloads import parse_downloads
from barlake.sources.tables import Tables
from barlake.sources.workspace import scratch_folder
from barlake.streaming.sinks import checkpointed_writer, run_available_now


def land_downloads(downloads_df: DataFrame, job_dir: str) -> DataStreamWriter:
    """Append parsed downloads to bronze, using the fetch time as the ingestion timestamp.

    Invalid downloads are skipped. Spark's file sink logs the files of each committed batch, so
    restarts do not create duplicates.
    """
    df = parse_downloads(downloads_df).withColumnRenamed(
        "fetched_at", "ingestion_timestamp"
    )
    writer = checkpointed_writer(
        df.withColumn("ingestion_date", utc_day("ingestion_timestamp")), job_dir
    )
    return (
        writer.format("parquet")
        .partitionBy("ingestion_date")
        .option("path", f"{job_dir}/bronze")
    )


def read_landed(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the rows committed by ``land_downloads``."""
    schema = f"download_id bigint, {TABLE_SCHEMAS['market_data_raw']}"
    return spark.read.schema(schema).parquet(f"{job_dir}/bronze")


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the download table into bronze and return the ingested rows.

    Prices become available as they are fetched, instead of after the nightly run.
    """
    job_dir = target or scratch_folder(spark, "landed_downloads")
    run_available_now(
        land_downloads(Tables(spark, data_dir).stream("price_downloads"), job_dir)
    )
    return read_landed(spark, job_dir)
