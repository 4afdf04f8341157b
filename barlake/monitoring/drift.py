"""Detect row count anomalies and bronze schema drift across a feed's consecutive reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    lag,
    map_keys,
    size,
    sort_array,
    when,
)

from barlake.functions.json_fields import is_object, get_field
from barlake.monitoring.reports import (
    REPORT_ID_COLUMNS,
    REPORT_ORDER,
    reported_row_count,
    parse_reports,
)
from barlake.operators.ordered_groups import (
    BLOCK_ROWS,
    OrderedGroups,
    apply_to_ordered_groups,
)
from barlake.sources.tables import Tables

# Must be odd so that the median is one of the observed row counts.
BASELINE_REPORTS = 7


def find_row_count_anomalies(
    reports: DataFrame, tolerance: float = 0.25, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return runs whose row count deviates from the baseline by more than ``tolerance``.

    ``tolerance`` is a fraction of the baseline. The baseline is the median of the previous seven
    runs for the same feed and layer, which makes it robust to a single bad run.
    """
    compare = partial(_compare_row_counts, tolerance=tolerance)
    return apply_to_ordered_groups(
        reports, ["feed_id", "layer"], REPORT_ORDER, compare, block_rows
    )


def detect_schema_changes(
    reports: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return bronze columns ADDED, DROPPED or RETYPED since the feed's last report with dtypes."""
    bronze = reports.filter(col("layer") == "bronze")
    return apply_to_ordered_groups(
        bronze, ["feed_id"], REPORT_ORDER, _compare_types, block_rows
    )


def report_row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived runs with anomalous row counts.

    A partial load still reports success, so it can only be detected against earlier runs.
    """
    return find_row_count_anomalies(Tables(spark, data_dir).reports)


def report_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema drift recorded in the archived bronze reports.

    Shows when the source schema changed without reading any data files.
    """
    return detect_schema_changes(Tables(spark, data_dir).reports)


def _compare_row_counts(
    reports: DataFrame, series: OrderedGroups, tolerance: float
) -> DataFrame:
    counts = parse_reports(reports, "metrics").withColumn(
        "row_count", reported_row_count()
    )
    with_history = series.with_neighbours(
        counts.drop("report").dropna(subset="row_count"),
        lambda window: {
            "past": collect_list("row_count").over(
                window.rowsBetween(-BASELINE_REPORTS, -1)
            )
        },
        before=BASELINE_REPORTS,
    )
    deviation = col("row_count").cast("decimal(20)") - col("baseline")
    return (
        with_history.filter(size("past") == BASELINE_REPORTS)
        .withColumn("baseline", get(sort_array("past"), BASELINE_REPORTS // 2))
        .filter(F.abs(deviation) > col("baseline") * tolerance)
        .withColumn("direction", when(deviation < 0, "LOW").otherwise("HIGH"))
        .drop("past")
    )


def _compare_types(reports: DataFrame, feeds: OrderedGroups) -> DataFrame:
    dtypes = get_field(col("report.schema"), "dtypes")
    schemas = (
        parse_reports(reports, "schema")
        .filter(is_object(dtypes))
        .select(*REPORT_ID_COLUMNS, dtypes.try_cast("map<string, string>").alias("new"))
    )
    schema_pairs = feeds.with_neighbours(
        schemas, lambda window: {"old": lag("new").over(window)}, before=1
    )
    old = col("old")
    new = col("new")
    column_name = col("column_name")
    change_type = (
        when(~array_contains(map_keys(old), column_name), "ADDED")
        .when(~array_contains(map_keys(new), column_name), "DROPPED")
        .when(~old[column_name].eqNullSafe(new[column_name]), "RETYPED")
    )
    column_names = array_union(map_keys(old), map_keys(new))
    column_diffs = schema_pairs.withColumn("column_name", explode(column_names)).select(
        "report_path",
        "feed_id",
        "started_at",
        column_name,
        change_type.alias("change_type"),
        old[column_name].alias("old_type"),
        new[column_name].alias("new_type"),
    )
    return column_diffs.filter(isnotnull("change_type"))
