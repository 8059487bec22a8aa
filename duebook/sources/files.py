"""Helpers for folders and small control files on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. Supports listing, reading and creating files, but not deleting them."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not share Spark's default file system."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as required for a catalog location."""
        return self._files.makeQualified(self._location).toString()

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` rather than overwrite an existing file."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TempFolder(Folder):
    """A randomly named folder owned by this run, and therefore the only kind it may delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self.create()
        self._files.deleteOnExit(self._location)
