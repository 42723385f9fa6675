"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """List the names of files and subdirectories, non-recursively."""
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(
                self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f".{uuid.uuid4().hex}.pending"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if new_name in self or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(self._child(new_name).toString())

    def create_temporary(self) -> None:
        """If the directory is missing, create it and mark it for deletion on application exit."""
        if not self._fs.exists(self._path):
            self._fs.mkdirs(self._path)
            self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths that this run created and named."""
        self._fs.delete(self._path, True)

    def _child(self, name: str):
        return self._new_path(self._path, name)
