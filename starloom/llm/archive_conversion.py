"""Convert a collection of legacy ARC files to WARC, deduplicating payloads.

The files are streamed twice and their content is never shuffled. The first pass lists every capture's digest, from
which Spark picks one original per payload. The second writes a WARC file for each ARC file, with a revisit record
for each duplicate capture.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote_from_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.files import matches
from starloom.llm.arc import ArcRecord, read_arc, split_http_head
from starloom.llm.archive_files import create_archive, list_archives, open_archive
from starloom.llm.warc import format_record, format_digest
from starloom.operators.joins import balanced_join
from starloom.scratch import materialize
from starloom.shipping import ship_package

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_CAPTURE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "digest": pa.binary(),
    }
)
_MANIFEST_SCHEMA = "source string, path string, records bigint, revisits bigint, truncated bigint, skipped_bytes bigint"


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    min_revisit_bytes: int = 1000,
    precedence: Column | str = "date",
    compression_level: int = 4,
) -> DataFrame:
    """Convert the ARC files under ``source`` to WARC in a new directory. Return a manifest with one row per file.

    A version block becomes a ``warcinfo`` record, an HTTP or DNS capture a ``response``, and the rest ``resource``.
    Record ids are derived from path, offset and content, so task retries are idempotent. Among HTTP captures with
    identical payloads of at least ``min_revisit_bytes``, the one with the lowest ``precedence`` (an expression over
    ``url`` and ``date``) is the response and the rest become revisit records. Ties go to the lowest path and offset.

    Empty payloads, very large payloads and duplicate records get no special handling. The manifest counts truncated
    records and bytes that belong to no record. It is written last, to ``_manifest``, and is empty if there are no
    archives. A file that isn't ARC, or can't be decompressed, fails the job.
    """
    if matches(spark, f"{target}/_manifest"):
        raise FileExistsError(f"{target} already holds converted archives")
    ship_package(spark)
    files = list_archives(spark, source, "arc")
    captures = materialize(
        files.mapInArrow(_list_captures, from_arrow_schema(_CAPTURE_SCHEMA))
    )
    revisits = _find_revisits(
        captures.where(F.col("payload_bytes") >= min_revisit_bytes), precedence
    )

    def convert_group(group: pa.Table) -> pa.Table:
        originals = dict(
            zip(group["offset"].to_pylist(), group["original"].to_pylist())
        )
        return pa.Table.from_pylist(
            [
                _convert_file(
                    group["path"][0].as_py(), target, originals, compression_level
                )
            ]
        )

    # These rows are small but expensive to process, so set the partition count explicitly to prevent coalescing.
    work_items = files.unionByName(revisits, allowMissingColumns=True).repartition(
        max(1, files.count()), "path"
    )
    work_items.groupBy("path").applyInArrow(
        convert_group, _MANIFEST_SCHEMA
    ).write.parquet(f"{target}/_manifest/files")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{target}/_manifest/files")


def _find_revisits(captures: DataFrame, precedence: Column | str) -> DataFrame:
    """Return the ``path`` and ``offset`` of each duplicate capture, along with its ``original``."""
    ranked = captures.withColumn(
        "precedence", F.col(precedence) if isinstance(precedence, str) else precedence
    )
    first_capture = F.min(
        F.struct("precedence", "path", "offset", "record_id", "url", "date")
    ).alias("original")
    originals = (
        ranked.groupBy("digest")
        .agg(first_capture, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = balanced_join(
        captures.select("path", "offset", "digest"), originals, "digest"
    )
    return joined.where("path != original.path OR offset != original.offset").select(
        "path", "offset", "original"
    )


def _list_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            for rows in batched(_read_http_captures(path), 4096):
                yield pa.record_batch(list(zip(*rows)), _CAPTURE_SCHEMA)


def _read_http_captures(path: str) -> Iterator[tuple]:
    with open_archive(path) as stream:
        for record in read_arc(stream):
            head, payload = split_http_head(record.content)
            if head and not record.truncated:
                digest = hashlib.sha1(payload).digest()
                yield path, record.offset, *_build_warc_identity(
                    path, record, digest
                ), len(payload), digest


def _convert_file(
    path: str, target: str, originals: dict[int, dict], compression_level: int
) -> dict:
    stem = posixpath.basename(path).removesuffix(".gz").removesuffix(".arc")
    filename = f"{stem}-{hashlib.sha1(path.encode()).hexdigest()[:12]}.warc.gz"
    counts = dict.fromkeys(("records", "revisits", "truncated", "skipped_bytes"), 0)
    warcinfo_id = None
    with open_archive(path) as stream, create_archive(f"{target}/{filename}") as output:
        for record in read_arc(stream):
            headers, block = _to_warc_record(path, record, originals.get(record.offset))
            if record.describes_file:
                warcinfo_id, headers["WARC-Filename"] = (
                    headers["WARC-Record-ID"],
                    filename,
                )
            else:
                headers["WARC-Warcinfo-ID"] = warcinfo_id
            output.write(format_record(headers, block, compression_level))
            counts["records"] += 1
            counts["revisits"] += record.offset in originals
            counts["truncated"] += record.truncated
            counts["skipped_bytes"] += record.skipped_bytes
    return {"source": path, "path": f"{target}/{filename}", **counts}


def _to_warc_record(
    path: str, record: ArcRecord, original: dict | None
) -> tuple[dict[str, str | None], bytes]:
    """Convert an ARC record to WARC headers and a content block."""
    head, payload = split_http_head(record.content)
    digest = hashlib.sha1(payload).digest()
    record_id, url, date = _build_warc_identity(path, record, digest)
    media_type = quote_from_bytes(record.fields["media_type"], _VISIBLE_ASCII + b" ")
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "Content-Type": media_type if "/" in media_type else "application/octet-stream",
    }
    if record.describes_file:
        return headers, record.content

    ip_address = record.fields["ip"].decode()
    headers |= {
        "WARC-Type": "response" if head or url.startswith("dns:") else "resource",
        "WARC-Target-URI": url,
        "WARC-IP-Address": None if ip_address in ("-", "0.0.0.0") else ip_address,
        "WARC-Payload-Digest": format_digest(digest),
        "WARC-Truncated": "unspecified" if record.truncated else None,
    }
    if head:
        headers["Content-Type"] = "application/http; msgtype=response"
    if original is None:
        return headers, record.content
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return headers, head


def _build_warc_identity(
    path: str, record: ArcRecord, digest: bytes
) -> tuple[str, str, str]:
    """Return the record's WARC id, percent-encoded URL and WARC date."""
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{record.offset}-{digest.hex()}")
    url = quote_from_bytes(record.fields["url"], _VISIBLE_ASCII)
    return f"<{record_id.urn}>", url, f"{record.captured_at.isoformat()}Z"
