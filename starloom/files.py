"""File utilities for any file system the session is configured for (HDFS, S3, local)."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_uri_size_bytes(spark: SparkSession, uri: str) -> int:
    """Like ``get_size_bytes``, but for a percent-encoded URI such as those from ``DataFrame.inputFiles``."""
    return get_size_bytes(spark, unquote(uri))


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or directory in epoch milliseconds."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Fingerprint the paths by name, size and modification time for change detection. Missing paths are skipped."""
    return repr(
        [
            (path, get_size_bytes(spark, path), get_modification_time(spark, path))
            for path in paths
            if exists(spark, path)
        ]
    )


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components, counted from the file system root."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Like ``write_bytes_atomic``, but for UTF-8 text."""
    write_bytes_atomic(spark, path, text.encode("utf-8"))


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.pending"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise ``FileExistsError`` instead of overwriting ``target``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(hadoop_path):
        raise FileExistsError(target)
    file_system.mkdirs(hadoop_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a locally mounted file system and can be opened without Spark."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def to_local_path(path: str) -> str:
    """Convert a mounted path to an absolute OS path, for tools such as SQLite that open files directly."""
    return os.path.abspath(re.sub("^file:(//)?", "", path))


class TemporaryFolder:
    """A uniquely named temporary directory under ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/starloom-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)
