"""File system operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they support any path that Spark can read.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system configured for the session. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, encoded the way Spark reports file paths."""
        return (
            self._hadoop_path(self._fs.makeQualified(self._root).toString())
            .toUri()
            .toString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._root)

    def names(self) -> list[str]:
        """Return the sorted names of files and subdirectories, without recursing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, without fetching the others from the JVM."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        matches = self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(self._child(temp_name), self._child(name))

    def move_to(self, target: Folder, name: str) -> None:
        """Move an entry into ``target`` on the same file system, failing if it exists there."""
        self._fs.mkdirs(target._root)
        self._rename(self._child(name), target._child(name))

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def _rename(self, source, target) -> None:
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        if not self._fs.rename(source, target):
            raise OSError(
                f"could not rename {source.toString()} to {target.toString()}"
            )
