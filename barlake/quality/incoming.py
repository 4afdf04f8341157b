"""A dry run of the nightly ingestion, to catch bad source data before it is written to bronze.

Bronze is append-only and newer rows take precedence, so a bad batch cannot be undone by deleting it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, struct, when

from barlake.functions.arithmetic import relative_change
from barlake.operators.bars import (
    union_deliveries,
    drop_null_keys,
    is_complete,
    select_best_bars,
)
from barlake.schemas import BAR_KEY
from barlake.sources.downloads import parse_downloads
from barlake.sources.tables import Tables

_CHANGE_COUNT_COLUMNS = ["new_bars", "confirmed_bars", "revised_bars", "ignored_bars"]


def preview_changes(downloads: DataFrame, bronze: DataFrame) -> DataFrame:
    """Summarise how ingestion would change each downloaded symbol's deduplicated bars.

    An incomplete bar is ignored if the lake has a complete one. ``largest_revision`` is the
    greatest relative change of a close.
    """
    batch = parse_downloads(downloads).withColumn(
        "ingestion_timestamp", current_timestamp()
    )
    bars = _select_bar_values(batch, "offered").join(
        _select_bar_values(bronze, "stored"), BAR_KEY, "left"
    )
    incoming = col("offered")
    stored = col("stored")
    change_type = (
        when(stored.isNull(), "new_bars")
        .when(incoming == stored, "confirmed_bars")
        .when(stored["complete"] & ~incoming["complete"], "ignored_bars")
        .otherwise("revised_bars")
    )
    revision = F.abs(relative_change(incoming["close"], stored["close"]))
    return (
        bars.withColumn("effect", change_type)
        .groupBy("symbol")
        .agg(
            *(
                count_if(col("effect") == name).alias(name)
                for name in _CHANGE_COUNT_COLUMNS
            ),
            F.max(when(col("effect") == "revised_bars", revision)).alias(
                "largest_revision"
            ),
        )
    )


def download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the bars the download table would add or revise across current and legacy bronze."""
    tables = Tables(spark, data_dir)
    return preview_changes(
        tables.downloads, union_deliveries(tables.bronze, tables.legacy_bronze)
    )


def _select_bar_values(deliveries: DataFrame, alias: str) -> DataFrame:
    values = struct(is_complete().alias("complete"), "close", "volume")
    bars = select_best_bars(union_deliveries(deliveries))
    return drop_null_keys(bars).select(*BAR_KEY, values.alias(alias))
