"""Read Parquet directories whose files differ in column order, column set and types.

Spark's ``mergeSchema`` fails when a column has conflicting types. This module groups files by
schema, scans each group natively and unions the scans by name, so predicate pushdown and column
pruning still apply to every file. Footers are read only for files with no recorded schema: on the
driver for a small number of files, otherwise on the executors.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from posixpath import dirname
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, expr, regexp_replace, substr, substring
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from barlake.functions.times import as_timestamp
from barlake.operators.joins import stack
from barlake.shipping import register_module_by_value
from barlake.sources.files import StoragePath, escape_glob

register_module_by_value(__name__)

# Reading up to this many footers on the driver is faster than launching a Spark job.
MAX_DRIVER_FOOTERS = 16

_FOOTERS_PER_TASK = 256
_TIME_TYPES = {"date", "timestamp", "timestamp_ntz"}


def read_mixed_parquet(
    spark: SparkSession,
    *folders: str,
    known: Mapping[str, str] | None = None,
    few_footers: int = MAX_DRIVER_FOOTERS,
) -> DataFrame:
    """Read all files under ``folders`` into one DataFrame, including partition columns.

    Missing columns are filled with nulls, numeric types are widened to a common type, and columns
    that mix dates and timestamps are cast to timestamp. ``known`` maps ``<partition>/<file>`` to
    a Spark schema in JSON; those files are not opened before the scan.
    """
    scans = [
        scan
        for folder in folders
        for scan in _FolderListing(spark, folder).scans(known or {}, few_footers)
    ]
    if not scans:
        raise FileNotFoundError(f"there are no data files under {', '.join(folders)}")
    return stack(_align_time_types(scans))


class _FolderListing:
    """A point-in-time listing of the data files under a directory."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location
        self._files = []
        if StoragePath(spark, location).exists():
            self._files = (
                spark.read.format("binaryFile").load(escape_glob(location)).inputFiles()
            )

    def scans(self, known: Mapping[str, str], few_footers: int) -> Iterator[DataFrame]:
        """Yield one DataFrame per schema."""
        by_schema = defaultdict(list)
        for uri in self._files:
            by_schema[known.get("/".join(uri.split("/")[-2:]))].append(uri)
        by_layout = self._group_by_layout(by_schema.pop(None, []), few_footers)
        for schema, uris in sorted(by_schema.items()):
            yield self._scan(uris, StructType.fromJson(json.loads(schema)))
        for layout, uris in sorted(by_layout.items()):
            yield self._scan_by_layout(uris, layout)

    def _group_by_layout(
        self, uris: Sequence[str], few_footers: int
    ) -> dict[str, list[str]]:
        """Group files by the schema in their Parquet footers."""
        groups = defaultdict(list)
        if len(uris) <= few_footers:
            for uri in uris:
                groups[_describe_footer(self._footer(uri))].append(uri)
            return groups
        if _arrow_reaches(uris[0]):
            num_tasks = math.ceil(len(uris) / _FOOTERS_PER_TASK)
            files_df = self._spark.createDataFrame(pa.table({"uri": uris})).repartition(
                num_tasks, "uri"
            )
        else:
            files_df = self._footers(uris)
        for row in files_df.mapInArrow(
            _group_files_by_schema, "layout string, uris array<string>"
        ).collect():
            groups[row.layout] += row.uris
        return groups

    def _footer(self, uri: str) -> pa.NativeFile:
        """Read a file's footer on the driver.

        A Parquet file ends with the footer, a 4-byte footer length and a 4-byte magic number.
        """
        path = StoragePath(self._spark, unquote(uri))
        footer_length = int.from_bytes(path.read_tail(8)[:4], "little")
        return pa.BufferReader(path.read_tail(footer_length + 8))

    def _footers(self, uris: Sequence[str]) -> DataFrame:
        """Extract footers on the executors using ``binaryFile``, which only reads whole files."""
        binary_df = self._spark.read.load(
            self._paths(uris), "binaryFile", recursiveFileLookup=True
        )
        big_endian_bytes = (
            substring("content", offset, 1) for offset in (-5, -6, -7, -8)
        )
        tail_length = conv(F.hex(concat(*big_endian_bytes)), 16, 10).cast("int") + 8
        # Normalize URIs: inputFiles() returns "file:///x" where this column has "file:/x".
        uri = regexp_replace("_metadata.file_path", r"^(\w+:)/(?!/)", "$1///").alias(
            "uri"
        )
        return binary_df.select(uri, substr("content", -tail_length).alias("footer"))

    def _paths(self, uris: Sequence[str]) -> list[str]:
        """Return glob-escaped paths covering exactly ``uris``, using directories where possible."""
        excluded_uris = set(self._files) - set(uris)
        if not excluded_uris:
            return [escape_glob(self._location)]
        mixed_dirs = set(map(dirname, excluded_uris))
        paths = {uri if dirname(uri) in mixed_dirs else dirname(uri) for uri in uris}
        return [escape_glob(unquote(path)) for path in sorted(paths)]

    def _scan(self, uris: Sequence[str], schema: StructType | None) -> DataFrame:
        options = {"basePath": self._location} if len(uris) < len(self._files) else {}
        return self._spark.read.load(self._paths(uris), "parquet", schema, **options)

    def _scan_by_layout(self, uris: Sequence[str], layout: str) -> DataFrame:
        """Scan files that share a footer schema, converting nanosecond timestamps to microseconds.

        pandas writes nanosecond timestamps, which Spark can only read as integers.
        """
        columns, arrow_schema_hex = json.loads(layout)
        nano_cols = [
            name for name, _, logical_type in columns if "nanoseconds" in logical_type
        ]
        if not nano_cols:
            return self._scan(uris, None)
        fields = pa.ipc.read_schema(pa.py_buffer(bytes.fromhex(arrow_schema_hex)))
        read_schema = pa.schema(
            f.with_type(pa.int64()) if f.name in nano_cols else f for f in fields
        )
        return self._scan(
            uris, from_arrow_schema(read_schema, prefer_timestamp_ntz=True)
        ).withColumns(
            {name: expr(f"timestamp_micros(`{name}` div 1000)") for name in nano_cols}
        )


def _group_files_by_schema(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group a task's files by footer schema, emitting one row per schema.

    Uses the ``footer`` column if present; otherwise opens each file.
    """
    open_file = _make_file_opener()
    groups = defaultdict(list)
    for file in (row for batch in batches for row in batch.to_pylist()):
        uri = file["uri"]
        with (
            pa.BufferReader(file["footer"]) if "footer" in file else open_file(uri)
        ) as source:
            groups[_describe_footer(source)].append(uri)
    if groups:
        yield pa.record_batch({"layout": list(groups), "uris": list(groups.values())})


def _make_file_opener() -> Callable[[str], pa.NativeFile]:
    """Return a file opener that caches one filesystem client per bucket or host."""
    get_filesystem = cache(pyarrow.fs.FileSystem.from_uri)

    def open_file(uri: str) -> pa.NativeFile:
        scheme, _, host, path = uri.replace("s3a://", "s3://", 1).split("/", 3)
        filesystem, root = get_filesystem(f"{scheme}//{host}/")
        return filesystem.open_input_file(f"{root.rstrip('/')}/{unquote(path)}")

    return open_file


def _arrow_reaches(uri: str) -> bool:
    """Return whether pyarrow supports the URI and can open it without Spark's credentials."""
    try:
        _make_file_opener()(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _describe_footer(file: pa.NativeFile) -> str:
    """Serialize a file's column paths, physical and logical types, and Arrow schema to JSON."""
    schema = pq.read_metadata(file).schema
    columns = [
        (column.path, column.physical_type, str(column.logical_type))
        for column in schema
    ]
    arrow_schema_buffer = schema.to_arrow_schema().remove_metadata().serialize()
    return json.dumps([columns, arrow_schema_buffer.to_pybytes().hex()])


def _align_time_types(scans: Sequence[DataFrame]) -> list[DataFrame]:
    """Cast columns with conflicting date/time types to timestamp.

    Implicit casts in a union would depend on the session time zone.
    """
    types_by_col = defaultdict(set)
    for scan in scans:
        for name, type_name in scan.dtypes:
            types_by_col[name].add(type_name)
    mixed_cols = {
        name for name, types in types_by_col.items() if len(types & _TIME_TYPES) > 1
    }
    return [
        scan.withColumns(
            {name: as_timestamp(scan, name) for name in mixed_cols & set(scan.columns)}
        )
        for scan in scans
    ]
