"""Hadoop file system operations that Spark's readers and writers don't provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. Exposes no delete or overwrite operations."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create the folder ``path`` if it doesn't exist."""
        self._fs.mkdirs(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or []
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the lexicographically last path that matches a glob, or None if nothing matches."""
        statuses = self._fs.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file at ``path``, which must not already exist."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
