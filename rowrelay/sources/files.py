"""File operations that the DataFrame API lacks, implemented with the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def count_input_files(df: DataFrame) -> int:
    """Count the input files without fetching each path from the JVM, as ``inputFiles`` does."""
    return len(df._jdf.inputFiles())


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a plain scan."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


class Folder:
    """A directory on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def size_of(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot rename {self.path}/{name} to {new_name}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._child(name), True)

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")
