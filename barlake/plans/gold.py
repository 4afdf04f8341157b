"""Gold stage: compute the asset ranking and market alerts from the silver snapshots."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barlake.concurrency import run_in_parallel
from barlake.functions.alert_rules import STANDARD_RULES, AlertRules
from barlake.operators.alerts import build_gold_alerts
from barlake.operators.ranking import rank_assets
from barlake.plans.history import attach_tables, open_lake
from barlake.plans.stage import TABLES_RUN_TIME, Report, Stage, read_metrics
from barlake.quality.validation import ValidationResult, validate_gold
from barlake.schemas import SILVER_COLUMNS
from barlake.sources.lake import (
    ALERTS,
    GOLD_DATASETS,
    PARTITION_COLUMN,
    RANKING,
    SILVER,
    Lake,
    Run,
)
from barlake.sources.tables import Tables

_METRICS_SCHEMA = """
    ranking_rows bigint, ranking_assets bigint, alert_rows bigint, assets_with_alert bigint,
    null_ranking_symbol bigint, null_ranking_trade_date bigint, null_ranking_score bigint,
    null_ranking_position bigint, duplicated_ranks bigint, invalid_rank_positions bigint,
    null_alert_symbol bigint, null_alert_trade_date bigint, null_alert_type bigint,
    null_alert_severity bigint, invalid_alert_types bigint, invalid_severity bigint,
    duplicated_alerts bigint"""


def run_gold(
    lake: Lake,
    run_time: datetime,
    rules: AlertRules = STANDARD_RULES,
    latest_only: bool = False,
) -> Report:
    """Append the run's ranking and alerts to gold, then validate the written rows.

    By default all historical snapshots are ranked, so an asset has one rank per nightly snapshot.
    With ``latest_only``, only snapshots from the latest ingestion date are used.
    """
    stage = Stage(lake, "gold", run_time)

    def run_steps() -> ValidationResult:
        stage.enter("Silver data loading")
        snapshots = lake.read(SILVER)
        if latest_only:
            latest_date = snapshots.agg(F.max(PARTITION_COLUMN)).first()[0]
            snapshots = snapshots.filter(col(PARTITION_COLUMN) == latest_date)
        snapshots = stage.require(snapshots, SILVER_COLUMNS)
        stage.log_rows(loaded=snapshots.count())

        stage.enter("Asset Ranking creation")
        ranking = _align_volume_type(lake, rank_assets(snapshots))

        stage.enter("Market Alerts creation")
        alerts = build_gold_alerts(snapshots, rules)

        stage.enter("Gold data exportation")
        append_tasks = [
            partial(lake.append, RANKING, ranking, stage.run),
            partial(lake.append, ALERTS, alerts, stage.run),
        ]
        written_dfs = run_in_parallel(lake.spark, append_tasks)
        validation = validate_gold(*(df.drop(PARTITION_COLUMN) for df in written_dfs))
        if metrics := validation.sections.get("metrics"):
            stage.log_rows(
                ranking=metrics["ranking_rows"], alerts=metrics["alert_rows"]
            )
        return validation

    return stage.execute(run_steps)


def gold_transform(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = TABLES_RUN_TIME,
) -> DataFrame:
    """Run the gold stage on the archived snapshots and return the union of both gold datasets."""
    lake = attach_tables(open_lake(spark, lake_dir), Tables(spark, data_dir), SILVER)
    run_gold(lake, run_time)
    ranking, alerts = (
        lake.read_run(dataset, Run(run_time)).select(
            lit(dataset.name).alias("dataset"), "*"
        )
        for dataset in GOLD_DATASETS
    )
    union_df = ranking.unionByName(alerts, allowMissingColumns=True)
    return union_df.select(*union_df.drop(PARTITION_COLUMN).columns, PARTITION_COLUMN)


def gold_quality_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = TABLES_RUN_TIME,
) -> DataFrame:
    """Run the gold stage on the archived snapshots and return its stored report as one row."""
    lake = attach_tables(open_lake(spark, lake_dir), Tables(spark, data_dir), SILVER)
    run_gold(lake, run_time)
    return read_metrics(lake, "gold", run_time, _METRICS_SCHEMA)


def _align_volume_type(lake: Lake, ranking: DataFrame) -> DataFrame:
    """Cast volume to its existing gold type, as the catalog reads all partitions with one schema.

    Raises ``ValueError``, failing the stage, if the cast would be lossy for any row.
    """
    source_type = ranking.schema["volume"].dataType
    target_type = (
        lake.latest_schema(RANKING)["volume"].dataType
        if lake.holds(RANKING)
        else source_type
    )
    if target_type == source_type:
        return ranking
    volume = col("volume")
    converted = volume.try_cast(target_type)
    # 2**63 is a valid double but overflows bigint, which the round-trip cast does not detect.
    is_lossy = ~converted.try_cast(source_type).eqNullSafe(volume) | (volume >= 2.0**63)
    if invalid_row := ranking.filter(is_lossy).first():
        raise ValueError(
            f"gold stores volume as {target_type.simpleString()}, which cannot hold {invalid_row.volume} "
            f"of {invalid_row.symbol}; publish this ranking in a new lake, or correct the snapshot"
        )
    return ranking.withColumn("volume", converted)
