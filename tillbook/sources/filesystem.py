"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def full_name(self, path: str) -> str:
        """Return the fully qualified path, so that every reader resolves the same location."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def parquet_rows(self, uri: str) -> int:
        """Read a Parquet file's row count from its footer."""
        parquet = self._jvm.org.apache.parquet.hadoop
        path = self._path(self._jvm.java.net.URI(uri))
        reader = parquet.ParquetFileReader.open(self._hadoop.getConf(), path)
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def find(self, folder: str, name_pattern: str) -> Iterator[str]:
        """Recursively yield the fully qualified paths whose base name matches a glob pattern."""
        parent_glob = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder.rstrip("/"))
        while len(self._hadoop.globStatus(self._path(f"{parent_glob}/*"))):
            for status in self._hadoop.globStatus(
                self._path(f"{parent_glob}/{name_pattern}")
            ):
                yield status.getPath().toString()
            parent_glob += "/*"

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary folder under ``parent`` and delete only that folder on exit."""
        temp_folder = f"{parent}/temporary-{uuid4().hex}"
        self.make_folder(temp_folder)
        try:
            yield temp_folder
        finally:
            self._hadoop.delete(self._path(temp_folder), True)

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, failing if ``path`` already exists."""
        temp_path = f"{path}.{uuid4().hex}.tmp"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
