"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._at(name))

    def make(self, name: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._at(name))

    def list(self, name: str = "") -> list[str]:
        """Return sorted entries, excluding those Spark treats as hidden, or [] if the directory is missing."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        staging_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._at(staging_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(staging_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Cannot rename {self / name} to {self / new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a path. Use only for paths the caller wrote earlier in this run."""
        self._fs.delete(self._at(name), True)

    def remove_on_exit(self, name: str) -> None:
        """Like `remove`, but defer deletion until the application exits."""
        self._fs.deleteOnExit(self._at(name))
