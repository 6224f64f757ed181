"""Helpers for listing and creating files through the Hadoop FileSystem API."""

import re
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """The path and modification time of a file or directory."""

    path: str
    modified_at: datetime

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_statuses(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def glob_entries(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and directories that match a glob pattern."""
    return [
        FileEntry(
            status.getPath().toString(),
            datetime.fromtimestamp(status.getModificationTime() / 1000, UTC),
        )
        for status in _glob_statuses(spark, pattern)
    ]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    return len(_glob_statuses(spark, pattern)) > 0


def create(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI as Spark resolves it, for libraries with a different default filesystem."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for a location on a local or mounted filesystem, or ``None`` for any other storage."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
