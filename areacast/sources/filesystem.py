"""Small-file I/O on any file system that Spark can write to: local, HDFS or an object store."""

import re
from collections import Counter

from pyspark.sql import SparkSession


class FileSystem:
    """Wraps the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def children(self, path: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(path):
            return []
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(path))
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths of the files and directories matching a glob pattern."""
        statuses = self._hadoop.globStatus(self._path(pattern))
        return [status.getPath().toString() for status in statuses or []]

    def folder_sizes(self, path: str) -> dict[str, int]:
        """Return the total Parquet file size in bytes, keyed by subdirectory name."""
        sizes = Counter()
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        for status in (
            self._hadoop.globStatus(self._path(f"{escaped_path}/*/*.parquet")) or []
        ):
            sizes[status.getPath().getParent().getName()] += status.getLen()
        return dict(sizes)

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, in the same format as ``glob``."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def read(self, path: str) -> bytes:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Write a new file via a temporary path and rename, so it is never partially visible."""
        temp_path = self._path(f"{path}.pending")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._hadoop.rename(temp_path, self._path(path)):
            raise OSError(f"Could not publish {path}.")

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on scratch directories the caller created."""
        self._hadoop.delete(self._path(path), True)
