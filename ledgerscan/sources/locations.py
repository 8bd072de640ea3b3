"""Path utilities for Hadoop-compatible file systems (HDFS, object stores, local disk)."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A Hadoop path wrapper for file system operations that the DataFrame API doesn't provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists or, for a glob, has any matches."""
        return self._files.exists(self._path) or bool(
            self._files.globStatus(self._path)
        )

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self._files.isFile(self._path)

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one is nested under the other."""
        self_prefix, other_prefix = (
            location.uri.rstrip("/") + "/" for location in (self, other)
        )
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it doesn't exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        if self._files.exists(self._path):
            raise FileExistsError(f"{self.uri} already exists")
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"Another writer has already created {self.uri}")


class ManagedFolder(Location):
    """A uniquely named folder owned by the current run. Only managed folders support deletion."""

    def __init__(self, parent: Location, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(parent._spark, f"{parent.uri}/{self.name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
