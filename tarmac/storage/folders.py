"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API with the session configuration, so they work on any path that
Spark can read.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def has_connector(spark: SparkSession, scheme: str) -> bool:
    """Return whether a file system implementation for the URI scheme is on the classpath."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    try:
        spark._jvm.org.apache.hadoop.fs.FileSystem.getFileSystemClass(
            scheme, hadoop_conf
        )
    except Py4JJavaError:
        return False
    return True


class Location:
    """A file or directory path that may or may not exist."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def qualified_uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def child_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def first_data_file(self) -> str | None:
        """Search recursively for a non-empty, non-hidden file, stopping at the first match."""
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            uri = entry.getPath().toString()
            if entry.getPath().getName().startswith(("_", ".")):
                continue
            if entry.isDirectory():
                if data_file := Location(self.spark, uri).first_data_file():
                    return data_file
            elif entry.getLen() > 0:
                return uri
        return None

    def read(self) -> bytes:
        """Read the whole file into memory. Intended for small files only."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def mark(self, marker: str) -> None:
        """Create an empty marker file in this directory."""
        self._files.createNewFile(self._path.suffix(f"/{marker}"))


class ManagedFolder(Location):
    """A directory with a unique random name. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def unmark(self, marker: str) -> None:
        """Remove a marker file."""
        self._files.delete(self._path.suffix(f"/{marker}"), False)

    def remove(self) -> None:
        """Remove the directory recursively."""
        self._files.delete(self._path, True)
