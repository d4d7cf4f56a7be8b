"""Utilities for small files, such as manifests and reports, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read(self, path: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def create(self, path: str, content: str | bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it.

        Raises:
            FileExistsError: The path already exists.
        """
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(f"another job has written {path}")

    @contextmanager
    def own_folder(self, parent: str) -> Iterator[str]:
        """Yield a new, uniquely named directory under `parent` and delete only that directory on exit."""
        staging_dir = f"{parent}/staging-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(staging_dir))
        try:
            yield staging_dir
        finally:
            self._system.delete(self._path(staging_dir), True)
