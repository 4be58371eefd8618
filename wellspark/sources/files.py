"""Helpers for small metadata files on any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system: a local path, ``hdfs://``, ``s3a://`` and so on."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self) -> "Folder":
        """Return this folder with a fully qualified URI that resolves identically on every node."""
        return Folder(
            self.spark, self._system.makeQualified(self._new_path(self.path)).toString()
        )

    def holds(self, name: str) -> bool:
        return self._system.exists(self._new_path(self / name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths matching a glob, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        statuses = self._matches(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def size(self) -> int:
        """Return the folder's recursive size in bytes, or 0 if it does not exist."""
        path = self._new_path(self.path)
        return (
            self._system.getContentSummary(path).getLength()
            if self._system.exists(path)
            else 0
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._new_path(self / f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(
            temp_path, self._new_path(self / name)
        ):
            raise FileExistsError(f"another writer has already added {self / name}")

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self / f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._new_path(path))
        self._system.deleteOnExit(self._new_path(path))
        return path

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        path = self.make_temporary_child(prefix)
        try:
            yield path
        finally:
            self._system.delete(self._new_path(path), True)
            self._system.cancelDeleteOnExit(self._new_path(path))

    def _matches(self, pattern: str):
        return self._system.globStatus(self._new_path(self / pattern)) or []
