"""Bar version history (SCD Type 2) for point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, struct

from barlake.operators.bars import drop_null_keys, dedup_priority, with_trade_date
from barlake.operators.ordered_groups import (
    BLOCK_ROWS,
    OrderedGroups,
    apply_to_ordered_groups,
)
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables, write_table
from barlake.sources.workspace import scratch_folder


def build_version_history(bronze: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return one row per change in a bar's deduplicated close or volume, with its validity period.

    ``valid_to`` is null for the current version. Re-ingesting the same values adds no version.
    """
    deliveries = drop_null_keys(with_trade_date(bronze))
    return apply_to_ordered_groups(
        deliveries, BAR_KEY, ["valid_from"], _compute_versions, block_rows
    )


def bars_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each bar that was valid at ``as_of``."""
    still_valid = isnull("valid_to") | (col("valid_to") > as_of)
    return versions.filter((col("valid_from") <= as_of) & still_valid)


def bar_version_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the version history of every bar in the bronze table.

    Use with ``bars_as_of`` to audit a past ranking or alert against the prices known at the time.
    """
    target = target or scratch_folder(spark, "bar_versions")
    return write_table(build_version_history(Tables(spark, data_dir).bronze), target)


def _compute_versions(deliveries: DataFrame, bars: OrderedGroups) -> DataFrame:
    best_per_run = (
        bars.cluster(deliveries)
        .groupBy(*BAR_KEY, col("ingestion_timestamp").alias("valid_from"))
        .agg(F.max(dedup_priority()).alias("offer"))
    )
    states = bars.with_running_max(best_per_run, "best", col("offer")).select(
        *BAR_KEY, "valid_from", struct("best.close", "best.volume").alias("state")
    )
    with_previous = bars.with_neighbours(
        states, lambda window: {"previous": lag("state").over(window)}, before=1
    )
    changes = with_previous.filter(~col("state").eqNullSafe(col("previous"))).drop(
        "previous"
    )
    versions = bars.with_neighbours(
        changes,
        lambda window: {"valid_to": lead("valid_from").over(window)},
        after=1,
        position="version",
    )
    return versions.select(
        *BAR_KEY, col("version").cast("int"), "state.*", "valid_from", "valid_to"
    )
