"""Stream archive files to and from shared storage inside Spark tasks, so they don't have to fit in memory."""

from __future__ import annotations

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 1 << 20


def list_archives(spark: SparkSession, directory: str, extension: str) -> DataFrame:
    """Recursively list the ``path`` of each file with the given extension, gzipped or not, under a directory."""
    options = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": f"*.{{{extension},{extension}.gz}}",
    }
    return (
        spark.read.format("binaryFile")
        .options(**options)
        .load(directory)
        .select("path")
    )


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a file for reading, transparently decompressing single- or multi-member gzip."""
    file_system, fs_path = _resolve_filesystem(path)
    with file_system.open_input_file(fs_path) as file:
        stream = (
            pa.CompressedInputStream(file, "gzip")
            if file.read(2) == _GZIP_MAGIC
            else file
        )
        file.seek(0)
        yield io.BufferedReader(stream, _BUFFER_BYTES)


@contextmanager
def create_archive(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so task failures and retries are safe."""
    file_system, fs_path = _resolve_filesystem(path)
    temp_path = posixpath.join(
        posixpath.dirname(fs_path), f".{uuid.uuid4().hex}.pending"
    )
    file_system.create_dir(posixpath.dirname(fs_path))
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid over-allocating when a corrupt file overstates the length."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BUFFER_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path, which is not percent-encoded, to an Arrow file system and path."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), fs_path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}{quote(fs_path)}"
    )
