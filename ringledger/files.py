"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so paths resolve the same way as they do in Spark.
"""

from __future__ import annotations

import uuid
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size_of(self, name: str) -> int:
        return self._fs.getFileStatus(self._child(name)).getLen()

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the folder doesn't exist."""
        if not self._fs.exists(self._path):
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def create(self) -> Folder:
        self._fs.mkdirs(self._path)
        return self

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file. Never overwrites."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on ``discard`` or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/ringledger-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def input_files_fit_within(df: DataFrame, max_bytes: int) -> bool:
    """Check whether ``df`` has input files and their total size is at most ``max_bytes``."""
    paths = [unquote(uri).rpartition("/") for uri in df.inputFiles()]
    sizes = (Folder(df.sparkSession, folder).size_of(name) for folder, _, name in paths)
    return bool(paths) and all(
        running_total <= max_bytes for running_total in accumulate(sizes)
    )
