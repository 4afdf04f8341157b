"""Nightly pipeline: run bronze, silver, gold and the catalog refresh with a shared run time."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from barlake.operators.joins import null_safe_join
from barlake.plans.bronze import run_bronze
from barlake.plans.gold import run_gold
from barlake.plans.history import attach_tables, open_lake
from barlake.plans.publishing import refresh_catalog
from barlake.plans.silver import run_silver
from barlake.plans.stage import TABLES_RUN_TIME
from barlake.schemas import BAR_KEY, RANKING_COLUMNS
from barlake.sources.catalog import CatalogTable
from barlake.sources.lake import ALERTS, BRONZE, RANKING, SILVER, Dataset, Lake, Run
from barlake.sources.tables import Tables

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


def run_daily(
    lake: Lake,
    run_time: datetime,
    downloads: DataFrame,
    watchlist: DataFrame,
    database: str | None = None,
    retries: int = 1,
) -> dict[Dataset, CatalogTable]:
    """Run the stages in order, each on the previous stage's output, and return the gold tables.

    The pipeline aborts if a stage exhausts its ``retries``. Rerunning with the same ``run_time``
    resumes at the first incomplete stage; a completed run is left unchanged.
    """
    _run_with_retries(
        partial(run_bronze, lake, run_time, downloads, watchlist), retries
    )
    _run_with_retries(partial(run_silver, lake, run_time), retries)
    _run_with_retries(partial(run_gold, lake, run_time), retries)
    return _run_with_retries(partial(refresh_catalog, lake, database), retries)


def with_alert_counts(ranking: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add the alert count for each ranking row's symbol and trade date."""
    counts = alerts.groupBy(*BAR_KEY).agg(count("*").alias("alert_count"))
    return null_safe_join(ranking, counts, BAR_KEY, "left").fillna({"alert_count": 0})


def daily_lake_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = TABLES_RUN_TIME,
) -> DataFrame:
    """Run the pipeline with the historical tables attached and return the published ranking."""
    tables = Tables(spark, data_dir)
    lake = attach_tables(open_lake(spark, lake_dir), tables, BRONZE, SILVER)
    catalog = run_daily(lake, run_time, tables.downloads, tables.watchlist)

    def read_current_run(dataset: Dataset) -> DataFrame:
        return catalog[dataset].read().filter(lake.is_from_run(dataset, Run(run_time)))

    ranking = read_current_run(RANKING).select(*RANKING_COLUMNS)
    ranking = ranking.withColumn("volume", col("volume").cast("double"))
    return with_alert_counts(ranking, read_current_run(ALERTS))


def _run_with_retries(stage: Callable[[], Result], retries: int) -> Result:
    for _ in range(retries):
        try:
            return stage()
        except Exception:
            logger.exception("a stage failed and is tried again")
    return stage()
