"""Folder and small-file operations on any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


def escape_glob(path: object) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class StoragePath:
    """A path on HDFS, an object store or a local disk, accessed with Spark's credentials."""

    def __init__(self, spark: SparkSession, location: object) -> None:
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._location}/{child}")

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self._path.getParent().toString() or ".")

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def children(self) -> list[StoragePath]:
        """Return the folder's child paths, sorted by name."""
        return [self / name for name in self.names()]

    def make_folder(self) -> None:
        if not self._system.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or folder to a path that must not exist yet."""
        if target.exists():
            raise FileExistsError(str(target))
        target.parent.make_folder()
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def write_text(self, text: str) -> None:
        with closing(self._system.create(self._path)) as stream:
            stream.write(text.encode("utf-8"))

    def publish(self, text: str, staging_dir: StoragePath) -> None:
        """Create a small file atomically by writing it to ``staging_dir`` and renaming it."""
        temp_file = staging_dir / uuid.uuid4().hex
        temp_file.write_text(text)
        temp_file.move_to(self)

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")

    def read_tail(self, num_bytes: int) -> bytes:
        """Read the last ``num_bytes`` bytes of the file."""
        with closing(self._system.open(self._path)) as stream:
            stream.seek(
                max(0, self._system.getFileStatus(self._path).getLen() - num_bytes)
            )
            return bytes(stream.readAllBytes())

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
