"""Helpers to read corpus tables, materialise intermediate ones and join results to documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from barlake.concurrency import repartition_for_parsing
from barlake.operators.joins import null_safe_join
from barlake.session import temporary_settings
from barlake.sources.files import escape_glob
from barlake.sources.tables import Tables, write_table
from barlake.sources.workspace import scratch_folder

# Join key that distinguishes documents with null or duplicate ids and avoids duplicate-text skew.
DOCUMENT_KEY = ("doc_id", "text_hash")

_STORAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Downstream steps and their retries read the table, so upstream shuffle files can be deleted.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, rebalancing it across cores if needed."""
    return repartition_for_parsing(
        spark.read.parquet(escape_glob(Tables(spark, data_dir).path(name)))
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as a compressed table in the cluster's shared folder."""
    with temporary_settings(df.sparkSession, _STORAGE_CONF):
        return write_table(df, scratch_folder(df.sparkSession, label))


def sanitize_text(column_name: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def document_key_columns() -> list[Column]:
    """Return the expressions that compute a document's ``DOCUMENT_KEY`` columns."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def attach(
    documents: DataFrame, annotations: DataFrame, output_columns: Mapping[str, Column]
) -> DataFrame:
    """Left-join ``annotations`` (at most one row per ``DOCUMENT_KEY``) and add ``output_columns``.

    The output expressions may reference ``text`` and the annotation columns, which are null for
    unmatched documents. Document columns are packed into a struct to avoid name collisions.
    """
    output_names = {name.lower() for name in output_columns}
    passthrough_columns = [
        name for name in documents.columns if name.lower() not in output_names
    ]
    joined_df = null_safe_join(
        _to_keyed_structs(documents), annotations, DOCUMENT_KEY, "left"
    )
    return joined_df.withColumn("text", col("document.text")).select(
        *(col("document")[name].alias(name) for name in passthrough_columns),
        *(expr.alias(name) for name, expr in output_columns.items()),
    )


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose ``DOCUMENT_KEY`` is not in ``exclusions``."""
    keys_df = exclusions.select(*DOCUMENT_KEY)
    return null_safe_join(
        _to_keyed_structs(documents), keys_df, DOCUMENT_KEY, "anti"
    ).select("document.*")


def select_distinct_documents(documents: DataFrame, selection: DataFrame) -> DataFrame:
    """Return one document for each ``DOCUMENT_KEY`` in ``selection``.

    ``selection`` must have one row per selected input row, including duplicates. Only the text of
    duplicate rows is shuffled a second time.
    """
    key_counts_df = store(selection.groupBy(*DOCUMENT_KEY).count(), "kept")
    selected_df = null_safe_join(
        _to_keyed_structs(documents), key_counts_df, DOCUMENT_KEY
    )
    deduplicated_df = selected_df.filter(col("count") > 1).dropDuplicates(
        list(DOCUMENT_KEY)
    )
    return (
        selected_df.filter(col("count") == 1)
        .unionByName(deduplicated_df)
        .select("document.*")
    )


def _to_keyed_structs(documents: DataFrame) -> DataFrame:
    return documents.select(*document_key_columns(), struct("*").alias("document"))
