"""Small-file I/O through the session's Hadoop file system, to support any URI that Spark can read."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory and default file system."""
        return self._files.makeQualified(self._entry("")).toString()

    def path_of(self, name: str) -> str:
        """Return the full path of the entry ``name``."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the file or folder ``name`` exists."""
        return self._files.exists(self._entry(name))

    def entries(self, name: str = "") -> list[str]:
        """Return the sorted entry names in the subfolder ``name``, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        )

    def size(self, name: str = "") -> int:
        """Return the size in bytes of the file or folder ``name``."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._entry(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(self.path_of(name))

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path_of(name))
