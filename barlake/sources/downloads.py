"""Parsing of price downloads, one CSV body per request, into typed rows.

Headers vary between downloads, so each body is split and mapped to columns by its own header
inside Spark. No step needs a shuffle, and all except ``landed_prices`` also support streaming.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    regexp_extract,
    replace,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from barlake.concurrency import repartition_for_parsing
from barlake.functions.cells import (
    column_name,
    parse_date_cell,
    parse_price_cell,
    parse_volume_cell,
)
from barlake.schemas import PRICE_COLUMNS, REQUIRED_DOWNLOAD_COLUMNS
from barlake.sources.data_lines import parse_data_lines
from barlake.sources.tables import Tables

_KNOWN_COLUMNS = ["date", *PRICE_COLUMNS, "volume"]

# Maximum number of extra source columns promoted to bronze columns in one run.
MAX_EXTRA_COLUMNS = 100

_EXTRA_CELLS = "extra_cells"
_RESERVED_COLUMNS = [
    "symbol",
    "trade_date",
    "ingestion_timestamp",
    "ingestion_date",
    _EXTRA_CELLS,
]
_VALID_NAME_PATTERN = r"^[a-z][a-z0-9_]{0,63}\z"
# Strings that sources use for missing values.
_NULL_TOKENS = ["", "null", "nan", "n/a"]


class NoUsableDownloads(ValueError):
    """Raised when every download failed, was empty or was malformed."""


def read_landing_folder(
    spark: SparkSession, folder: str, header_lines: int = 1
) -> DataFrame:
    """Read CSV files laid out as ``symbol=<ticker>/<file>`` into a downloads DataFrame.

    Pass ``header_lines=2`` for files in which a ticker line follows the column names.
    """
    files = spark.read.schema("value string, symbol string").text(
        folder, wholetext=True
    )
    return files.select(
        xxhash64("_metadata.file_path").alias("download_id"),
        "symbol",
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(None).cast("string").alias("error_message"),
        lit(header_lines).alias("header_lines"),
        col("value").alias("body"),
    )


def inspect_downloads(downloads: DataFrame) -> DataFrame:
    """Add each download's ``column_names``, its data lines as ``records`` and its ``outcome``.

    The outcome is FAILED after an error, EMPTY without data lines, MALFORMED if a line has more
    or fewer fields than the header, and LOADED otherwise.
    """
    text = replace(coalesce("body", lit("")), lit("\r\n"), lit("\n"))
    line_count = size("lines")
    header_count = least(greatest("header_lines", lit(1)), line_count)
    names = transform(split(get("lines", 0), ","), column_name)
    data_lines = F.slice("lines", header_count + 1, line_count)
    is_malformed = exists(
        "records", lambda record: size(record) != size("column_names")
    )
    return (
        downloads.withColumn("lines", array_remove(split(text, "\n"), ""))
        .withColumn("column_names", coalesce(names, array()))
        .withColumn("records", transform(data_lines, lambda line: split(line, ",")))
        .withColumn(
            "outcome",
            when(col("error_message").isNotNull(), "FAILED")
            .when(size("records") == 0, "EMPTY")
            .when(is_malformed, "MALFORMED")
            .otherwise("LOADED"),
        )
        .drop("lines", "body")
    )


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Return one typed row per data line of each LOADED download, with nulls for missing columns.

    ``extra_cells`` maps extra column names to their string values, and is null if there are none.
    """
    return _parse(repartition_for_parsing(downloads))


def landed_prices(downloads: DataFrame) -> DataFrame:
    """Return the price rows to ingest in a bronze run.

    A required column missing from every usable download is dropped rather than filled with nulls,
    so that validation can distinguish schema drift from missing values.

    Extra source columns, such as dividends, are preserved. The most frequent ones with valid names
    are promoted to columns: strings if most of their values are non-numeric, otherwise doubles.
    Values that do not fit those columns stay in ``extra_cells``.
    """
    missing_cols = _columns_missing_from_all(downloads)
    prices = parse_downloads(downloads).drop("download_id", "fetched_at", *missing_cols)
    extras = _find_extra_columns(downloads)
    cells = col(_EXTRA_CELLS)
    promoted = sorted(row for row in extras[:MAX_EXTRA_COLUMNS] if row.is_plain)
    text_cols = {
        row.name: cells[row.name] for row in promoted if row.texts > row.numbers
    }
    numeric_cols = {
        row.name: parse_price_cell(cells[row.name])
        for row in promoted
        if row.name not in text_cols
    }
    prices = prices.withColumns(numeric_cols | text_cols)
    if all(
        row.name in text_cols or (row.name in numeric_cols and not row.texts)
        for row in extras
    ):
        return prices.drop(_EXTRA_CELLS)
    remaining_cells = map_filter(
        cells,
        lambda name, cell: ~name.isin([*text_cols])
        & (~name.isin([*numeric_cols]) | _is_text(cell)),
    )
    return prices.withColumn(_EXTRA_CELLS, remaining_cells)


def download_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's outcome, data line count, header and missing required columns.

    Bronze skips bad downloads silently; this report shows which were skipped and why.
    """
    return inspect_downloads(Tables(spark, data_dir).downloads).select(
        "download_id",
        "symbol",
        "outcome",
        size("records").cast("bigint").alias("data_lines"),
        "column_names",
        _missing_columns().alias("missing_columns"),
    )


def _parse(downloads: DataFrame) -> DataFrame:
    id_cols = ["download_id", "fetched_at", "symbol"]
    successful = (
        downloads.filter(col("error_message").isNull())
        .withColumn("column_names", _header_names())
        .withColumn("extra_names", _extra_names(col("column_names")))
    )
    cells = parse_data_lines(
        successful, [*id_cols, "extra_names"], _KNOWN_COLUMNS, PRICE_COLUMNS
    )
    extras = when(
        size("extra_names") > 0, map_from_arrays("extra_names", "extra_values")
    )
    return cells.select(
        *id_cols,
        parse_date_cell(col("date")).alias("date"),
        *PRICE_COLUMNS,
        parse_volume_cell(col("volume")).alias("volume"),
        extras.alias(_EXTRA_CELLS),
    )


def _find_extra_columns(downloads: DataFrame) -> list[Row]:
    """Profile up to ``MAX_EXTRA_COLUMNS + 1`` extra columns, valid names first, then by count."""
    has_extras = size(_extra_names(_header_names())) > 0
    parsed = _parse(downloads.filter(has_extras))
    cells = parsed.select(explode(_EXTRA_CELLS).alias("name", "cell"))
    name, cell = col("name"), col("cell")
    stats = cells.groupBy(name).agg(
        (name.rlike(_VALID_NAME_PATTERN) & ~name.isin(_RESERVED_COLUMNS)).alias(
            "is_plain"
        ),
        count(parse_price_cell(cell)).alias("numbers"),
        count_if(_is_text(cell)).alias("texts"),
        count("*").alias("cells"),
    )
    return stats.orderBy(desc("is_plain"), desc("cells"), name).take(
        MAX_EXTRA_COLUMNS + 1
    )


def _is_text(cell: Column) -> Column:
    return parse_price_cell(cell).isNull() & ~lower(cell).isin(_NULL_TOKENS)


def _header_names() -> Column:
    first_line = regexp_extract("body", r"^(?:\r?\n)*+([^\n]*)", 1)
    return coalesce(transform(split(first_line, ","), column_name), array())


def _extra_names(column_names: Column) -> Column:
    return array_except(column_names, lit(_KNOWN_COLUMNS))


def _is_loaded() -> Column:
    return col("outcome") == "LOADED"


def _missing_columns() -> Column:
    return array_except(lit(REQUIRED_DOWNLOAD_COLUMNS), "column_names")


def _columns_missing_from_all(downloads: DataFrame) -> set[str]:
    missing = (
        inspect_downloads(downloads)
        .filter(_is_loaded())
        .select(_missing_columns().alias("n"))
    )
    # Short-circuit on a download with all required columns; one is nearly always in the first rows.
    if missing.filter(size("n") == 0).take(1):
        return set()
    missing_sets = [set(names) for (names,) in missing.distinct().collect()]
    if not missing_sets:
        raise NoUsableDownloads("no download holds usable prices")
    return set.intersection(*missing_sets)
