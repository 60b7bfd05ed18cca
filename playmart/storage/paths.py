"""Path utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import SparkSession


class SharedPath:
    """A ``pathlib``-like wrapper around Hadoop ``FileSystem`` for directories and marker files."""

    def __init__(self, spark: SparkSession, uri: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(uri)
        self.file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.hadoop_path = self.file_system.makeQualified(path)
        self._uri = self.hadoop_path.toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> SharedPath:
        child = copy.copy(self)
        child._uri = f"{self._uri.rstrip('/')}/{name}"
        child.hadoop_path = self._new_path(child._uri)
        return child

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        return sorted(status.getPath().getName() for status in self._listing())

    def count(self) -> int:
        """Count the directory entries without fetching each name from the JVM."""
        return len(self._listing())

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self.file_system.mkdirs(self.hadoop_path)

    def write_new(self, content: str | bytes = "") -> None:
        """Create a small file, failing if it already exists."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _listing(self) -> Sequence:
        is_directory = self.file_system.isDirectory(self.hadoop_path)
        return self.file_system.listStatus(self.hadoop_path) if is_directory else []
