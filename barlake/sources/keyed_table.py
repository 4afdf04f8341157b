"""A merge-on-read Parquet table with one row per key, updated by writing only changed rows."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, month, pmod, struct, year
from pyspark.sql.types import StructType

from barlake.sources.files import StoragePath, escape_glob

SYMBOL_BUCKETS = 16

_NULL_DATE_PARTITION = 999_999_999

# Maps each partition number, as a string, to the IDs of the writes that hold its current rows.
_Layout = Mapping[str, Sequence[str]]


def trade_month() -> Column:
    """Return the month of ``trade_date`` as a yyyyMM partition key; null dates sort last."""
    return coalesce(
        year("trade_date") * 100 + month("trade_date"), lit(_NULL_DATE_PARTITION)
    )


def symbol_bucket(num_buckets: int = SYMBOL_BUCKETS) -> Column:
    """Return a hash partition key for ``symbol``. A table's bucket count must never change."""
    return pmod(F.hash("symbol"), lit(num_buckets))


class KeyedTable:
    """A table storing each partition as a snapshot plus later change sets. Keys may be null.

    ``partition`` is an integer expression that must be stable for each key. Writes are atomic: each
    goes to a new folder and becomes visible only once a commit marker references it. A partition
    with more than ``max_change_sets`` updates is compacted, which bounds the read cost. Old folders
    are never modified or deleted. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        partition: Column | None = None,
        max_change_sets: int = 16,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self._root = StoragePath(spark, folder)
        self._schema = StructType.fromDDL(schema)
        self._partition = lit(0) if partition is None else partition
        self._max_change_sets = max_change_sets

    @property
    def version(self) -> int:
        """The latest committed version, starting at 0, or -1 if there are no commits."""
        return self._state()[0]

    def read(
        self, version_column: str | None = None, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the current rows of all or selected partitions.

        If ``version_column`` is given, add a column of that name with each row's commit version.
        """
        layout = self._state()[1]
        if partitions is not None:
            layout = {
                part: layout[part] for part in map(str, partitions) if part in layout
            }
        extra_cols = [col("_version").alias(version_column)] if version_column else []
        return self._current(layout).select(*self._schema.names, *extra_cols)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the current rows of only the partitions that the rows of ``df`` belong to."""
        affected = (
            df.select(self._partition).distinct().collect() if self._state()[1] else []
        )
        return self.read(partitions=[part for (part,) in affected])

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return its rows as stored."""
        layout = self._state()[1]
        to_compact = {
            part: ids
            for part, ids in layout.items()
            if len(ids) > self._max_change_sets
        }
        compacted = self._write(self._current(to_compact)) if to_compact else {}
        return self._commit(df, version, {**layout, **compacted})

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return its rows as stored."""
        return self._commit(df, version, {})

    def _commit(
        self, df: DataFrame, version: int | None, base_layout: _Layout
    ) -> DataFrame:
        version = self.version + 1 if version is None else version
        metadata_cols = {
            "_version": lit(version).cast("bigint"),
            "part": self._partition,
        }
        written = self._write(df.to(self._schema).withColumns(metadata_cols))
        layout = {
            **base_layout,
            **{
                part: [*base_layout.get(part, []), *ids]
                for part, ids in written.items()
            },
        }
        marker = self._root / "_commits" / f"{version:010d}.json"
        marker.publish(json.dumps(layout), self._root / "_drafts")
        return self._scan(written).select(*self._schema.names)

    def _state(self) -> tuple[int, _Layout]:
        markers = (self._root / "_commits").names()
        if not markers:
            return -1, {}
        layout = json.loads((self._root / "_commits" / markers[-1]).read_text())
        return int(markers[-1].removesuffix(".json")), layout

    def _write(self, df: DataFrame) -> _Layout:
        write_id = f"w{uuid.uuid4().hex}"
        folder = self._root / f"write={write_id}"
        df.hint("rebalance", "part").write.partitionBy("part").parquet(str(folder))
        return {
            name.split("=")[1]: [write_id]
            for name in folder.names()
            if name.startswith("part=")
        }

    def _scan(self, layout: _Layout) -> DataFrame:
        folders = (
            f"write={write_id}/part={part}"
            for part in layout
            for write_id in layout[part]
        )
        schema = StructType([*self._schema]).add("_version", "long").add("part", "long")
        reader = (
            self.spark.read.option("basePath", self.folder)
            if layout
            else self.spark.read
        )
        paths = (escape_glob(self._root / folder) for folder in folders)
        return reader.schema(schema).parquet(*paths).drop("write")

    def _current(self, layout: _Layout) -> DataFrame:
        """Return the latest row for each key, shuffling only partitions with change sets."""
        df = self._scan(layout)
        changed_parts = [int(part) for part in layout if len(layout[part]) > 1]
        unchanged = df.filter(
            col("part").isin(sorted({*map(int, layout)} - {*changed_parts}))
        )
        if not changed_parts:
            return unchanged
        latest_row = max_by(struct(*df.columns), "_version").alias("row")
        merged = (
            df.filter(col("part").isin(changed_parts))
            .groupBy(*self.keys)
            .agg(latest_row)
        )
        return unchanged.unionByName(merged.select("row.*"))
