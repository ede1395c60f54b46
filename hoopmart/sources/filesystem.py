"""Minimal file utilities for any Hadoop-compatible file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, which is the same for all equivalent paths."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        return [self._name(status, pattern) for status in self._glob(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, if any."""
        matches = self._glob(pattern)
        return self._name(matches[len(matches) - 1], pattern) if matches else None

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of a directory."""
        return self._files.getContentSummary(self._hadoop_path(self / name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising `FileExistsError` if it already exists.

        This is only safe against concurrent writers on file systems where a rename never
        overwrites, such as HDFS.
        """
        temp_path = self._hadoop_path(self / f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            temp_path, self._hadoop_path(self / name)
        ):
            raise FileExistsError(self / name)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._hadoop_path(self / pattern)) or []

    @staticmethod
    def _name(status, pattern: str) -> str:
        depth = len(pattern.split("/"))
        return "/".join(status.getPath().toString().split("/")[-depth:])


class TemporaryFolder(Folder):
    """A new, uniquely named directory that is deleted on application exit if not removed sooner."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._hadoop_path(self.path))
        self._files.deleteOnExit(self._hadoop_path(self.path))

    def remove(self) -> None:
        self._files.delete(self._hadoop_path(self.path), True)
        self._files.cancelDeleteOnExit(self._hadoop_path(self.path))
