"""Small-file I/O and directory listings on any file system available to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Storage:
    """Hadoop FileSystem wrapper for metadata. Table data is read and written by Spark."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _matches(self, folder: str, pattern: str):
        """Return Hadoop's sorted FileStatus array for a glob pattern."""
        fs, hadoop_path = self._locate(f"{escape_glob(folder)}/{pattern}")
        return fs.globStatus(hadoop_path) or []

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder with the given prefix and delete it on exit."""
        path = f"{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to the folder."""
        depth = pattern.count("/") + 1
        paths = [
            status.getPath().toString() for status in self._matches(folder, pattern)
        ]
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def find_last(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None."""
        matches = self._matches(folder, pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def create_text(self, path: str, text: str) -> None:
        self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Create a file atomically, raising FileExistsError if it already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f".{uuid.uuid4().hex}.tmp")
        with closing(fs.create(temp_path)) as stream:
            stream.write(content)
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"{path} was created by another writer.")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return "".join(f"\\{char}" if char in "\\{}[]*?" else char for char in path)
