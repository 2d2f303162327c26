"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def folder_of(self, path: str) -> str:
        """Return the parent directory if `path` is a file, otherwise `path` itself."""
        return (
            path.rpartition("/")[0]
            if self._fs.getFileStatus(self._path(path)).isFile()
            else path
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, in sorted order."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if `target` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []
