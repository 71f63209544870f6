"""Read the legacy ARC web archive format, versions 1 and 2.

A record is a header line ending in a content length, followed by that many bytes. The first record describes the file
and declares the version, which determines the fields of later headers. Concatenated files may change version midway.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from starloom.llm.archive_files import read_up_to

# Old crawlers left spaces in URLs and media types, so fields are matched by pattern instead of split on spaces.
_COMMON_HEADER_FIELDS = rb"(?P<url>[a-zA-Z][\w+.-]*:.*?) (?P<ip>[0-9a-fA-F.:]+|-) (?P<date>\d{8,17}) (?P<media_type>.*?)"
_V2_HEADER_FIELDS = (
    rb" (?P<status>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
)
_HEADER_PATTERNS = {
    version: re.compile(fields + rb" (?P<length>\d{1,18})\r?\n")
    for version, fields in (
        (b"2", _COMMON_HEADER_FIELDS + _V2_HEADER_FIELDS),
        (b"1", _COMMON_HEADER_FIELDS),
    )
}
_LINE_CHUNK_BYTES = 1 << 20
_SCHEME = re.compile(rb"[a-zA-Z][\w+.-]*:")
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?\r?\n\r?\n", re.DOTALL)
_EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True, slots=True)
class ArcRecord:
    """An ARC record, with its offset in the decompressed file and the number of unparseable bytes after it."""

    offset: int
    fields: dict[str, bytes]
    content: bytes
    skipped_bytes: int

    @property
    def describes_file(self) -> bool:
        """Whether this is a version block."""
        return self.fields["url"].startswith(b"filedesc:")

    @property
    def truncated(self) -> bool:
        """Whether the file ended before the declared length."""
        return len(self.content) < int(self.fields["length"])

    @property
    def captured_at(self) -> datetime:
        """The capture time in UTC. Short timestamps are zero-padded, and invalid ones fall back to the Unix epoch."""
        digits = self.fields["date"].decode().ljust(14, "0")
        try:
            return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
        except ValueError:
            return _EPOCH


def split_http_head(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (status line and headers) and payload. Other content has an empty head."""
    head = _HTTP_HEAD.match(content)
    return (head[0], content[head.end() :]) if head else (b"", content)


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the stream's records, skipping corrupt data up to the next valid header line.

    Raises ``ValueError`` unless the stream is empty or begins with a version block of version 1 or 2.
    """
    line = _read_line(stream)
    offset = 0
    version = None
    header = _parse_header(line, version)
    if line and not header:
        raise ValueError("not an ARC file: it doesn't begin with a version block")
    while header:
        record_offset, fields = offset, header.groupdict()
        content = read_up_to(stream, int(fields["length"]))
        offset += len(line) + len(content)
        if (
            line.startswith(b"filedesc:")
            and (version := content.partition(b" ")[0]) not in _HEADER_PATTERNS
        ):
            raise ValueError(f"unknown ARC version {version[:20]!r}")
        skipped_bytes = 0
        while (line := _read_line(stream)) and not (
            header := _parse_header(line, version)
        ):
            offset += len(line)
            skipped_bytes += len(line.strip())
        yield ArcRecord(record_offset, fields, content, skipped_bytes)
        if not line:
            return


def _read_line(stream: BinaryIO) -> bytes:
    """Read a line of any length if it starts with a URL scheme. Other lines can't be headers and are read in chunks."""
    line = stream.readline(_LINE_CHUNK_BYTES)
    return (
        line + stream.readline()
        if not line.endswith(b"\n") and _SCHEME.match(line)
        else line
    )


def _parse_header(line: bytes, version: bytes | None) -> re.Match | None:
    if line.startswith(b"filedesc:"):
        return _HEADER_PATTERNS[b"2"].fullmatch(line) or _HEADER_PATTERNS[
            b"1"
        ].fullmatch(line)
    return _HEADER_PATTERNS[version].fullmatch(line) if version else None
