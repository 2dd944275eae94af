"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

from __future__ import annotations

import os
import posixpath
from contextlib import closing

from pyspark.sql import SparkSession

Path = str | os.PathLike


def join_path(folder: Path, *names: str) -> str:
    return posixpath.join(os.fspath(folder), *names)


class Folder:
    """A folder on any Hadoop-compatible file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: Path) -> None:
        self.path = os.fspath(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        self._files.mkdirs(self._at())

    def has(self, *names: str) -> bool:
        return self._files.exists(self._at(*names))

    def names(self) -> list[str]:
        """Return the sorted names of the files and subfolders in this folder (non-recursive)."""
        if not self.has():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._at())
        )

    def touch(self, *names: str) -> None:
        """Create an empty file if it does not already exist."""
        self._files.createNewFile(self._at(*names))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._at(name), False)) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Only use on folders created by this run."""
        self._files.delete(self._at(name), True)
        self._files.cancelDeleteOnExit(self._at(name))

    def remove_on_exit(self) -> None:
        """Delete the folder on application exit. Only use on folders created by this run."""
        self._files.deleteOnExit(self._at())

    def _at(self, *names: str):
        return self._hadoop_path(join_path(self.path, *names))
