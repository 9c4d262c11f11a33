"""Directory listing and small text file I/O on any Hadoop-compatible file system.

This module handles only paths and small files; table data is read and written by Spark.
"""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape characters that Hadoop and Spark readers would interpret as glob wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    """Wrap a Java array as a Scala sequence without copying its elements out of the JVM."""
    return getattr(spark._jvm, "scala.runtime.ScalaRunTime").genericWrapArray(array)


class Folder:
    """A directory identified by a path or URI. Paths passed to methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(path).toString()

    def child(self, name: str) -> str:
        """Return the URI of a file or subdirectory under this directory."""
        return f"{self.uri.rstrip('/')}/{name}"

    def _path(self, name: str):
        return self._path_class(self.child(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a Hadoop glob pattern."""
        base_uri = self.child("")
        statuses = self._fs.globStatus(
            self._path_class(escape_glob(base_uri) + pattern)
        )
        if not statuses:
            return []
        # Fetch all paths as one string; a Py4J call per path would cost more than the listing.
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = to_scala_seq(self._spark, paths).mkString("\0")
        return sorted(path.removeprefix(base_uri) for path in joined_paths.split("\0"))

    def usage(self, name: str = "") -> tuple[int, int]:
        """Return the recursive file count and total size in bytes, including hidden files."""
        summary = self._fs.getContentSummary(self._path(name))
        return summary.getFileCount(), summary.getLength()

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._path(name))

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {self.child(source)} to {self.child(target)}")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on directories the caller created."""
        if not self._fs.delete(self._path(name), True):
            raise OSError(f"cannot remove {self.child(name)}")

    def read_text(self, name: str = "") -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, name: str, content: str) -> None:
        """Write a new file atomically, so readers never see partial content."""
        if self.exists(name):
            raise FileExistsError(self.child(name))
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._fs.deleteOnExit(self._path(name))
        return self.child(name)
