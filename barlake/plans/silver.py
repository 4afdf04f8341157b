"""Silver stage: compute each symbol's latest bar and features from the full bronze history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from barlake.functions.arithmetic import total
from barlake.operators.bars import select_best_bars
from barlake.operators.features import get_latest_features
from barlake.operators.joins import null_safe_join
from barlake.operators.packed_bars import NARROW_ROW_SETTINGS
from barlake.plans.history import attach_tables, open_lake
from barlake.plans.stage import TABLES_RUN_TIME, Report, Stage, read_metrics
from barlake.quality.validation import (
    ValidationResult,
    count_defects_by_symbol,
    validate_silver,
)
from barlake.schemas import BAR_KEY, REQUIRED_BRONZE_COLUMNS, SILVER_COLUMNS
from barlake.session import temporary_settings
from barlake.sources.lake import BRONZE, PARTITION_COLUMN, SILVER, Lake, Run
from barlake.sources.tables import Tables
from barlake.sources.workspace import pin

_METRICS_SCHEMA = """
    rows_processed bigint, expected_assets bigint, assets_processed bigint,
    missing_assets array<string>, snapshot_rows bigint, null_symbol bigint,
    null_trade_date bigint, null_close bigint, null_volume bigint,
    duplicated_trade_records bigint"""


def run_silver(lake: Lake, run_time: datetime) -> Report:
    """Append the run's snapshot to silver, then validate it and the underlying history.

    Bronze is scanned twice: first only the symbol column, for reconciliation counts, and then the
    bars. Silver stores volume as a double, the common supertype across all writer schemas.
    """
    stage = Stage(lake, "silver", run_time)

    def run_steps() -> ValidationResult:
        stage.enter("Bronze data loading")
        bronze = lake.read(BRONZE)
        bronze_counts = pin(stage.require(bronze, ["symbol"]).groupBy("symbol").count())
        stage.log_rows(loaded=bronze_counts.agg(total("count")).first()[0])

        stage.enter("Bronze data deduplication")
        raw_bars = stage.require(bronze, REQUIRED_BRONZE_COLUMNS)
        raw_bars = raw_bars.withColumn("volume", col("volume").cast("double"))
        bars = select_best_bars(raw_bars, packed=True)

        stage.enter("Market_features creation")
        with temporary_settings(lake.spark, NARROW_ROW_SETTINGS):
            symbol_summary = pin(_summarise_symbols(bars))
        bar_rows, feature_rows = symbol_summary.agg(
            total("row_count"), count("*")
        ).first()
        stage.log_rows(deduplicated=bar_rows, features=feature_rows)

        stage.enter("Silver data exportation")
        snapshot = lake.append(
            SILVER, symbol_summary.select(*SILVER_COLUMNS), stage.run
        )
        return validate_silver(
            bronze_counts, symbol_summary, snapshot.drop(PARTITION_COLUMN)
        )

    return stage.execute(run_steps)


def silver_transform(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = TABLES_RUN_TIME,
) -> DataFrame:
    """Run the silver stage on both bronze tables and return the snapshot written by the run."""
    lake = attach_tables(open_lake(spark, lake_dir), Tables(spark, data_dir), BRONZE)
    run_silver(lake, run_time)
    return lake.read_run(SILVER, Run(run_time))


def silver_quality_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = TABLES_RUN_TIME,
) -> DataFrame:
    """Run the silver stage on both bronze tables and return its stored report as one row."""
    lake = attach_tables(open_lake(spark, lake_dir), Tables(spark, data_dir), BRONZE)
    run_silver(lake, run_time)
    return read_metrics(lake, "silver", run_time, _METRICS_SCHEMA)


def _summarise_symbols(bars: DataFrame) -> DataFrame:
    """Return one row per symbol with its latest features and full-history data quality counts.

    Both sides of the join reuse one shuffle, and features are computed only for the latest bar.
    """
    bars = bars.select(*BAR_KEY, "close", "volume").repartition("symbol")
    return null_safe_join(
        get_latest_features(bars), count_defects_by_symbol(bars), ["symbol"]
    )
