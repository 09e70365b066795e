"""Directory listing and marker file helpers for any file system configured in Spark."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a path or URI. It need not exist."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._path(str(location))
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()

    def exists(self) -> bool:
        """Check whether the folder exists."""
        return self._files.exists(self._path(self.uri))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to the folder."""
        escaped_uri = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.uri)
        matches = self._files.globStatus(self._path(f"{escaped_uri}/{pattern}")) or []
        return sorted(
            match.getPath().toString()[len(self.uri) + 1 :] for match in matches
        )

    def has_name(self, pattern: str) -> bool:
        """Check whether any entry name matches a glob. Unlike :meth:`glob`, this allows colons."""
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return len(self._files.listStatus(self._path(self.uri), glob_filter)) > 0

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._path(f"{self.uri}/{name}"))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{self.uri}/{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(f"{self.uri}/{name}")):
            raise OSError(f"Could not publish {self.uri}/{name}.")


def resolve_arrow_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, as tasks cannot call Hadoop APIs."""
    scheme, rest = uri.split(":", 1)
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
