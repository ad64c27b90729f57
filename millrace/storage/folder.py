"""Small-file I/O and folder listings on any filesystem the Spark session can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def absolute_path(self) -> str:
        """The path without scheme and host."""
        return self._path.toUri().getPath()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._system.exists(self._to_path(self._path, name))

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._system.getContentSummary(
            self._to_path(self._path, name)
        ).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        temp_path = self._to_path(self._path, f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(
            temp_path, self._to_path(self._path, name)
        ):
            raise FileExistsError(f"{self}/{name}")

    def create_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted on application exit, and return its path."""
        temp_path = self._to_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_path)
        self._system.deleteOnExit(temp_path)
        return temp_path.toString()

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Create a temporary subfolder, yield its path, and delete it when the block exits."""
        temp_path = self._to_path(self._path, f"workspace-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._system.delete(temp_path, True)
