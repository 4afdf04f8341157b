"""Data lake directory layout and idempotent, crash-safe appends.

::

    bronze/data/ingestion_date=2026-06-30/*.parquet
    silver/data/ingestion_date=2026-06-30/*.parquet
    gold/data/{asset_ranking,market_alerts}/ingestion_date=2026-06-30/*.parquet
    <layer>/validation/ingestion_date=2026-06-30/ingestion_report_20260630_230000.json
    _loads/<dataset>/20260630_230000.json    manifest listing the files of a completed load
    _sealed/<dataset>/20260630_230000.json   manifest of a committed load with pending file moves
    _attached/<dataset>/<label>              pointer to an external table of historical data
    _staging/<id>/                           in-progress writes
"""

import json
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from barlake.sources.files import StoragePath, escape_glob
from barlake.sources.mixed_parquet import read_mixed_parquet

PARTITION_COLUMN = "ingestion_date"

LAYERS = ("bronze", "silver", "gold")

_PARALLEL_MOVES = 16


@dataclass(frozen=True)
class Dataset:
    """A lake table and its directory relative to the lake root."""

    name: str
    folder: str

    @property
    def layer(self) -> str:
        return self.folder.split("/")[0]


BRONZE = Dataset("bronze", "bronze/data")
SILVER = Dataset("silver", "silver/data")
RANKING = Dataset("asset_ranking", "gold/data/asset_ranking")
ALERTS = Dataset("market_alerts", "gold/data/market_alerts")
GOLD_DATASETS = (RANKING, ALERTS)
DATASETS = (BRONZE, SILVER, *GOLD_DATASETS)


class Run:
    """A pipeline run, identified by its timestamp. Naive datetimes are treated as UTC."""

    def __init__(self, time: datetime) -> None:
        self.time = time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)

    @property
    def day(self) -> date:
        return self.time.date()

    @property
    def stamp(self) -> str:
        return f"{self.time:%Y%m%d_%H%M%S}"

    @property
    def partition(self) -> str:
        return f"{PARTITION_COLUMN}={self.day}"


class Lake:
    """A data lake rooted at ``root_dir``. Only one pipeline may write to it at a time.

    Reads and appends automatically recover any load that a crash left partially moved.
    """

    def __init__(self, spark: SparkSession, root_dir: str) -> None:
        self.spark = spark
        self.root = StoragePath(spark, StoragePath(spark, root_dir).qualified)
        self._staging = self.root / "_staging"
        self._moving = threading.Lock()

    def path(self, dataset: Dataset) -> StoragePath:
        """Return the directory containing a dataset's partitions."""
        return self.root / dataset.folder

    def report_folder(self, layer: str) -> StoragePath:
        """Return the directory containing a layer's quality reports."""
        return self.root / layer / "validation"

    def report_path(self, layer: str, run: Run) -> StoragePath:
        """Return the path of a run's quality report."""
        return (
            self.report_folder(layer)
            / run.partition
            / f"ingestion_report_{run.stamp}.json"
        )

    def days(self, dataset: Dataset) -> list[date]:
        """Return the partition dates in the dataset's directory, in ascending order."""
        self.finish_loads(dataset)
        return [
            date.fromisoformat(name.split("=")[1])
            for name in _list_partitions(self.path(dataset))
        ]

    def holds(self, dataset: Dataset) -> bool:
        """Return whether anything has ever been loaded into or attached to a dataset."""
        path_getters = (self.path, self._attached, self._sealed, self._loads)
        return any(get_path(dataset).names() for get_path in path_getters)

    def read(self, dataset: Dataset) -> DataFrame:
        """Read all partitions and attached tables of a dataset, unioned by column name.

        Returns an empty DataFrame if every load was empty. Raises if the dataset was never loaded.
        """
        self.finish_loads(dataset)
        external_paths = [
            pointer.read_text() for pointer in self._attached(dataset).children()
        ]
        manifests = self._loads(dataset).children()
        if manifests and not external_paths and not self.path(dataset).names():
            return self._read_load(dataset, manifests[-1])
        schemas = {}
        for load in (json.loads(manifest.read_text()) for manifest in manifests):
            schemas |= dict.fromkeys(load["files"], json.dumps(load["schema"]))
        return read_mixed_parquet(
            self.spark, str(self.path(dataset)), *external_paths, known=schemas
        )

    def latest_schema(self, dataset: Dataset) -> StructType:
        """Return the latest partition's schema without listing files in other partitions."""
        self.finish_loads(dataset)
        partitions = _list_partitions(self.path(dataset))
        if not partitions:
            return self.read(dataset).schema
        latest_df = read_mixed_parquet(
            self.spark, str(self.path(dataset) / partitions[-1])
        )
        return latest_df.withColumn(PARTITION_COLUMN, lit(None).cast("date")).schema

    def append(self, dataset: Dataset, df: DataFrame, run: Run) -> DataFrame:
        """Append ``df`` to the run's partition and return the stored rows. Idempotent per run."""
        self._add(dataset, df.withColumn(PARTITION_COLUMN, lit(run.day)), run.stamp)
        return self.read_run(dataset, run)

    def import_history(
        self, dataset: Dataset, df: DataFrame, label: str, in_day_order: bool = False
    ) -> None:
        """Backfill historical rows, partitioned by ``ingestion_date``. Idempotent per ``label``.

        Unless ``in_day_order`` is set, rows are rebalanced into a few evenly sized files per day.
        """
        if not (self._attached(dataset) / label).exists():
            clustered_df = (
                df if in_day_order else df.hint("rebalance", PARTITION_COLUMN)
            )
            self._add(dataset, clustered_df, label)

    def attach_history(self, dataset: Dataset, location: str, label: str) -> None:
        """Register an external Parquet table in bronze or silver. Idempotent per ``label``.

        No data is copied, so the table must remain at ``location``. It must have an
        ``ingestion_date``, either as a data column or as a partition column.
        """
        if dataset in GOLD_DATASETS:
            raise ValueError(
                "gold cannot be attached, because the catalog sees only its folder"
            )
        table_path = StoragePath(self.spark, location)
        if not table_path.exists():
            raise FileNotFoundError(location)
        pointer = self._attached(dataset) / label
        if not pointer.exists() and not self._is_sealed(dataset, label):
            pointer.publish(table_path.qualified, self._staging)

    def has_run(self, dataset: Dataset, run: Run) -> bool:
        """Return whether the run has committed an append to the dataset."""
        return self._is_sealed(dataset, run.stamp)

    def read_run(self, dataset: Dataset, run: Run) -> DataFrame:
        """Read the rows appended by ``run``, excluding other runs on the same day."""
        self.finish_loads(dataset)
        return self._read_load(dataset, self._manifest(dataset, run.stamp))

    def is_from_run(self, dataset: Dataset, run: Run) -> Column:
        """Return a predicate matching the rows appended by ``run``.

        It works on any scan of the dataset's directory, such as a catalog table.
        """
        self.finish_loads(dataset)
        files = json.loads(self._manifest(dataset, run.stamp).read_text())["files"]
        file_names = [file.rpartition("/")[2] for file in files]
        return (col(PARTITION_COLUMN) == run.day) & col("_metadata.file_name").isin(
            file_names
        )

    def finish_loads(self, dataset: Dataset) -> None:
        """Complete all committed loads by moving their remaining staged files into the dataset."""
        with self._moving:
            for name in self._sealed(dataset).names():
                manifest = self._sealed(dataset) / name
                attempt_dir = (
                    self._staging / json.loads(manifest.read_text())["attempt"]
                )
                for partition in _list_partitions(attempt_dir):
                    _move_partition(
                        attempt_dir / partition, self.path(dataset) / partition
                    )
                _move(manifest, self._loads(dataset) / name)

    def _add(self, dataset: Dataset, df: DataFrame, label: str) -> None:
        """Write ``df`` to staging, commit a manifest, then move the files into the dataset.

        An attempt that fails mid-write is never visible to readers. If the load is already
        committed, ``df`` is not evaluated.
        """
        if not self._is_sealed(dataset, label):
            attempt_id = uuid.uuid4().hex
            df.write.partitionBy(PARTITION_COLUMN).parquet(
                str(self._staging / attempt_id)
            )
            self._seal(dataset, label, attempt_id, df.schema.toNullable())
        self.finish_loads(dataset)

    def _seal(
        self, dataset: Dataset, label: str, attempt_id: str, schema: StructType
    ) -> None:
        attempt_dir = self._staging / attempt_id
        files = [
            f"{day}/{name}"
            for day in _list_partitions(attempt_dir)
            for name in (attempt_dir / day).names()
        ]
        manifest = {"attempt": attempt_id, "schema": schema.jsonValue(), "files": files}
        (self._sealed(dataset) / f"{label}.json").publish(
            json.dumps(manifest), self._staging
        )

    def _is_sealed(self, dataset: Dataset, label: str) -> bool:
        manifest_dirs = (self._sealed(dataset), self._loads(dataset))
        return any(
            (manifest_dir / f"{label}.json").exists() for manifest_dir in manifest_dirs
        )

    def _read_load(self, dataset: Dataset, manifest: StoragePath) -> DataFrame:
        load = json.loads(manifest.read_text())
        base_path = str(self.path(dataset))
        reader = self.spark.read.schema(StructType.fromJson(load["schema"]))
        paths = [escape_glob(f"{base_path}/{file}") for file in load["files"]]
        return (
            reader.option("basePath", base_path).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def _manifest(self, dataset: Dataset, label: str) -> StoragePath:
        return self._loads(dataset) / f"{label}.json"

    def _loads(self, dataset: Dataset) -> StoragePath:
        return self.root / "_loads" / dataset.name

    def _attached(self, dataset: Dataset) -> StoragePath:
        return self.root / "_attached" / dataset.name

    def _sealed(self, dataset: Dataset) -> StoragePath:
        return self.root / "_sealed" / dataset.name


def _list_partitions(table_path: StoragePath) -> list[str]:
    return [
        name for name in table_path.names() if name.startswith(f"{PARTITION_COLUMN}=")
    ]


def _move_partition(source: StoragePath, target: StoragePath) -> None:
    """Move a partition with a single rename, or move its files in parallel if the target exists."""
    if target.exists():
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    lambda name: _move(source / name, target / name), source.names()
                )
            )
    else:
        _move(source, target)


def _move(source: StoragePath, target: StoragePath) -> None:
    """Move a path, tolerating a race with a reader in another process recovering the same load."""
    try:
        source.move_to(target)
    except (OSError, Py4JJavaError):
        if source.exists() or not target.exists():
            raise
