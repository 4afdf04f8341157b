"""Publish the gold datasets to the SQL catalog.

The stages write files rather than tables, so new partitions appear only after a catalog refresh.
"""

import hashlib
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from barlake.concurrency import run_in_parallel
from barlake.operators.alerts import build_gold_alerts
from barlake.operators.joins import stack
from barlake.operators.ranking import rank_assets
from barlake.plans.history import open_lake
from barlake.sources.catalog import CatalogTable, create_database
from barlake.sources.lake import (
    ALERTS,
    GOLD_DATASETS,
    PARTITION_COLUMN,
    RANKING,
    Dataset,
    Lake,
)
from barlake.sources.tables import Tables
from barlake.sources.workspace import pin

logger = logging.getLogger(__name__)


def define_gold_tables(
    lake: Lake, database: str | None = None
) -> dict[Dataset, CatalogTable]:
    """Return the ranking and alerts catalog tables, creating them if they do not exist.

    ``database`` defaults to a name derived from the lake's path, to avoid collisions between lakes.
    """
    database = (
        database
        or f"barlake_{hashlib.sha256(str(lake.root).encode()).hexdigest()[:12]}"
    )
    create_database(database, lake.root / "_catalog")
    tables = {
        dataset: CatalogTable(lake.spark, database, dataset.name)
        for dataset in GOLD_DATASETS
    }
    for dataset, table in tables.items():
        if table.exists():
            table.check_location(lake.path(dataset))
        else:
            table.create(lake.path(dataset), lake.latest_schema(dataset))
    return tables


def refresh_catalog(
    lake: Lake, database: str | None = None
) -> dict[Dataset, CatalogTable]:
    """Register all gold partitions in the catalog: ranking first, then alerts.

    An explicit ``database`` is meant for other sessions, so warn if the catalog is only in memory.
    """
    if (
        database
        and lake.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        logger.warning(
            "the catalog is in memory, so the tables of %s end with this session; "
            "configure a metastore to keep them",
            database,
        )
    tables = define_gold_tables(lake, database)
    for dataset, table in tables.items():
        lake.finish_loads(dataset)
        table.refresh()
    return tables


def backfill_gold(lake: Lake, snapshots: DataFrame, label: str) -> None:
    """Backfill the ranking and alerts independently for each ingestion date in ``snapshots``."""
    ranking = rank_assets(snapshots, by=[PARTITION_COLUMN])
    alerts = build_gold_alerts(snapshots, keep=[PARTITION_COLUMN])
    import_tasks = [
        partial(lake.import_history, RANKING, ranking, label, in_day_order=True),
        partial(lake.import_history, ALERTS, alerts, label),
    ]
    run_in_parallel(lake.spark, import_tasks)


def refresh_gold_partitions(
    spark: SparkSession, data_dir: str, known_before: date = date(2025, 4, 1)
) -> DataFrame:
    """Count the visible rows per gold table and partition before and after a catalog refresh.

    Gold is backfilled from the archived snapshots. Initially, only partitions earlier than
    ``known_before`` are registered in the catalog.
    """
    lake = open_lake(spark)
    backfill_gold(lake, Tables(spark, data_dir).snapshots, "snapshot_archive")
    catalog = define_gold_tables(lake)
    for dataset, table in catalog.items():
        table.add_partitions([day for day in lake.days(dataset) if day < known_before])

    before = pin(_count_visible_rows(list(catalog.values()), "rows_before"))
    after = _count_visible_rows(list(refresh_catalog(lake).values()), "rows_after")
    return before.join(after, ["table_name", PARTITION_COLUMN], "right").fillna(
        {"rows_before": 0}
    )


def _count_visible_rows(tables: Sequence[CatalogTable], count_col: str) -> DataFrame:
    dfs = (
        t.read().select(lit(t.name).alias("table_name"), PARTITION_COLUMN)
        for t in tables
    )
    return (
        stack(dfs)
        .groupBy("table_name", PARTITION_COLUMN)
        .agg(count("*").alias(count_col))
    )
