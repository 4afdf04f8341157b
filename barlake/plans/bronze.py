"""Bronze stage: append the raw nightly downloads, with the run time as ingestion timestamp."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barlake.plans.history import open_lake
from barlake.plans.stage import (
    TABLES_RUN_TIME,
    Report,
    Stage,
    StageFailed,
    read_metrics,
)
from barlake.quality.validation import ValidationResult, validate_bronze
from barlake.schemas import REQUIRED_DOWNLOAD_COLUMNS, TABLE_SCHEMAS
from barlake.sources.downloads import NoUsableDownloads, landed_prices
from barlake.sources.lake import BRONZE, PARTITION_COLUMN, Lake, Run
from barlake.sources.tables import Tables

_METRICS_SCHEMA = """
    rows_ingested bigint, expected_assets bigint, assets_processed bigint,
    missing_assets array<string>, null_symbol bigint, null_trade_date bigint, null_close bigint,
    null_volume bigint, duplicated_trade_records bigint"""


def run_bronze(
    lake: Lake,
    run_time: datetime,
    downloads: DataFrame,
    watchlist: DataFrame,
    parse: Callable[[DataFrame], DataFrame] = landed_prices,
) -> Report:
    """Append the usable downloads to bronze, then validate the written rows.

    Failed, empty and malformed downloads are skipped; the stage fails only if none is usable.
    ``parse`` converts the downloads to price rows; override it to support another source format.
    """
    stage = Stage(lake, "bronze", run_time)

    def run_steps() -> ValidationResult:
        stage.enter("Market data fetching")
        prices = parse(downloads).withColumn("ingestion_timestamp", lit(stage.run.time))
        stage.enter("Bronze data exportation")
        written_df = lake.append(BRONZE, prices, stage.run)
        return validate_bronze(written_df.drop(PARTITION_COLUMN), watchlist)

    return stage.execute(run_steps)


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = TABLES_RUN_TIME,
) -> DataFrame:
    """Ingest the downloads table into a lake and return the bronze rows written by the run."""
    tables = Tables(spark, data_dir)
    lake = open_lake(spark, lake_dir)
    run_bronze(lake, run_time, tables.downloads, tables.watchlist)
    schema = StructType.fromDDL(TABLE_SCHEMAS["market_data_raw"])
    return lake.read_run(BRONZE, Run(run_time)).to(schema)


def bronze_quality_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = TABLES_RUN_TIME,
) -> DataFrame:
    """Ingest the downloads table into a lake and return the stored quality report as one row."""
    tables = Tables(spark, data_dir)
    lake = open_lake(spark, lake_dir)
    try:
        report = run_bronze(lake, run_time, tables.downloads, tables.watchlist)
        missing_names = report.get("missing_columns", [])
    except StageFailed as error:
        if not isinstance(error.__cause__, NoUsableDownloads):
            raise
        missing_names = REQUIRED_DOWNLOAD_COLUMNS
    missing_columns = lit(missing_names).cast("array<string>").alias("missing_columns")
    return read_metrics(lake, "bronze", run_time, _METRICS_SCHEMA, missing_columns)
