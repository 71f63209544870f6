"""Write and read records of the WARC 1.1 web archive format (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.arc import split_http_head
from starloom.llm.archive_files import list_archives, open_archive, read_up_to
from starloom.shipping import ship_package

_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "head": pa.binary(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 4096


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def format_record(
    headers: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as its own gzip member, adding the block's digest and length. Null headers are omitted."""
    block_headers = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block),
        compression_level,
        wbits=31,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lower-case name, and its block. Raises ``ValueError`` if one is corrupt."""
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if name and line[0] in " \t":
                headers[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                headers[name] = value.strip()
        length = int(headers.get("content-length", -1))
        expected_digest = headers.get("warc-block-digest", "")
        block = read_up_to(stream, length)
        sha1 = hashlib.sha1(block).digest()
        digest_ok = not expected_digest.startswith("sha1:") or expected_digest in (
            format_digest(sha1),
            f"sha1:{sha1.hex()}",
        )
        if len(block) != length or not digest_ok:
            raise ValueError(
                f"record {headers.get('warc-record-id')} doesn't match its length or digest"
            )
        yield headers, block


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the WARC files under a folder, validating their lengths and SHA-1 digests.

    The columns are ``path, record_id, record_type, target_uri, date, refers_to, payload_digest``, then the HTTP
    ``head`` if the block has one, and the ``payload``.
    """
    ship_package(spark)
    return list_archives(spark, folder, "warc").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with open_archive(path) as stream:
                yield from _batch_records(path, parse_records(stream))


def _batch_records(
    path: str, records: Iterable[tuple[dict[str, str], bytes]]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for headers, block in records:
        is_http = headers.get("content-type", "").startswith("application/http")
        head_and_payload = split_http_head(block) if is_http else (b"", block)
        rows.append(
            (path, *map(headers.get, _HEADER_COLUMNS.values()), *head_and_payload)
        )
        buffered_bytes += len(block)
        if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
            yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
