"""Parse JSON quality reports of every layer and structure into flat, typed columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    lit,
    map_entries,
    regexp_extract,
    sort_array,
    transform,
    try_to_timestamp,
    when,
)

from barlake.concurrency import repartition_for_parsing
from barlake.functions.json_fields import (
    as_date,
    as_integer,
    as_number,
    as_text,
    as_text_list,
    is_object,
    get_field,
    parse_object,
)
from barlake.sources.files import escape_glob
from barlake.sources.lake import LAYERS, Lake
from barlake.sources.tables import Tables, write_table
from barlake.sources.workspace import scratch_folder

UNREADABLE = "UNREADABLE"

REPORT_ID_COLUMNS = ["report_path", "feed_id", "layer", "started_at"]

# Sort order for a feed's reports; the path breaks ties on start time.
REPORT_ORDER = ["started_at", "report_path"]

# The metric that holds each layer's row count.
_ROW_METRICS = {
    "bronze": "rows_ingested",
    "silver": "rows_processed",
    "gold": "ranking_rows",
}

_REPORT_PATH_PATTERN = r"/(\w+)/validation/[^/]+/ingestion_report_(\d{8}_\d{6})\.json$"


def read_lake_reports(lake: Lake, feed_id: int = 0) -> DataFrame:
    """Read a lake's report files into the input schema shared by all monitoring jobs."""
    folders = [
        escape_glob(folder)
        for folder in map(lake.report_folder, LAYERS)
        if folder.exists()
    ]
    files = lake.spark.read.text(folders, wholetext=True, recursiveFileLookup=True)
    path = col("_metadata.file_path")
    layer, timestamp_str = (
        regexp_extract(path, _REPORT_PATH_PATTERN, group) for group in (1, 2)
    )
    started_at = try_to_timestamp(
        concat(timestamp_str, lit("Z")), lit("yyyyMMdd_HHmmssX")
    )
    return files.filter(started_at.isNotNull()).select(
        path.alias("report_path"),
        lit(feed_id).cast("bigint").alias("feed_id"),
        layer.alias("layer"),
        started_at.alias("started_at"),
        col("value").alias("body"),
    )


def parse_reports(reports: DataFrame, *fields: str) -> DataFrame:
    """Replace ``body`` with ``report``, holding the given top-level fields or null if unreadable.

    Spark cannot push a filter on ``report`` below the ``explode`` that generates it, so each
    body is parsed only once, regardless of how many fields are used.
    """
    parsed = parse_object(col("body"), fields)
    return reports.select(*REPORT_ID_COLUMNS, explode(array(parsed)).alias("report"))


def is_stage_finished() -> Column:
    """Return whether the report marks its stage as completed. Requires ``pipeline_status``."""
    return as_text(col("report.pipeline_status")).eqNullSafe("SUCCESS")


def reported_row_count() -> Column:
    """Return the number of rows the stage processed. Requires ``metrics``."""
    layer = col("layer")
    counts = (
        when(layer == name, _metric(metric)) for name, metric in _ROW_METRICS.items()
    )
    return as_integer(coalesce(*counts))


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten each report into one typed row. Missing or wrongly typed fields become null.

    Reports whose body is not a single complete JSON object are kept with status UNREADABLE.
    """
    fields = ["pipeline_status", "status", "current_step", "metrics", "date_range"]
    report = col("report")
    return parse_reports(
        repartition_for_parsing(reports), *fields, "missing_columns"
    ).select(
        *REPORT_ID_COLUMNS,
        as_text(report["pipeline_status"]).alias("run_status"),
        when(report.isNull(), UNREADABLE)
        .otherwise(as_text(report["status"]))
        .alias("status"),
        as_text(report["current_step"]).alias("current_step"),
        reported_row_count().alias("row_count"),
        as_number(_metric("ingestion_duration_seconds")).alias("duration_seconds"),
        as_text_list(_metric("missing_assets")).alias("missing_assets"),
        _missing_columns(report["missing_columns"]).alias("missing_columns"),
        as_date(get_field(report["date_range"], "max_trade_date")).alias(
            "max_trade_date"
        ),
        report.isNotNull().alias("is_readable"),
    )


def report_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the flattened table of all archived reports.

    Makes the history queryable in SQL without opening thousands of JSON files.
    """
    history = flatten_reports(Tables(spark, data_dir).reports).drop("is_readable")
    return write_table(history, target or scratch_folder(spark, "report_history"))


def _metric(name: str) -> Column:
    return get_field(col("report.metrics"), name)


def _missing_columns(field: Column) -> Column:
    """Return a list as is, or flatten gold's map of lists to sorted ``dataset.column`` entries."""

    def qualify_columns(dataset: Column) -> Column:
        columns = as_text_list(dataset["value"])
        return transform(columns, lambda column: concat_ws(".", dataset["key"], column))

    datasets = map_entries(field.try_cast("map<string, variant>"))
    qualified_names = sort_array(flatten(transform(datasets, qualify_columns)))
    return when(is_object(field), qualified_names).otherwise(as_text_list(field))
