"""Tests for ARC to WARC conversion. All archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import io

import pytest

from starloom.llm.arc import read_arc
from starloom.llm.archive_conversion import convert_archives
from starloom.llm.warc import format_record, format_digest, parse_records, read_warc

HEAD = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
SHARED = b"s" * 1000
SMALL = b"s" * 999
LONG = bytes(range(256)) * 20_000
# A payload that looks like the start of the next record.
DECOY = b"\nhttp://decoy.example/ 1.2.3.4 20010101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"


def arc_records(version, *captures):
    v2_fields = b" 200 - - 0 a.arc" if version == 2 else b""
    file_header = (
        b"filedesc://a.arc",
        b"19960923142103",
        b"%d 0 Test\nURL and so on\n" % version,
    )
    return [
        b"%b 192.0.2.1 %b text/plain%b %d\n%b\n"
        % (url, date, v2_fields, len(content), content)
        for url, date, content in (file_header, *captures)
    ]


def test_arc_v1_and_v2_convert_to_readable_warc(spark, tmp_path):
    v1_records = arc_records(
        1,
        (b"http://a.example/with space \xe9", b"20020304050607", HEAD + SHARED),
        (b"http://a.example/decoy", b"200203040506", HEAD + DECOY),
        (b"http://a.example/small", b"20029999000000", HEAD + SMALL),
        (b"dns:a.example", b"20020304050607", b"192.0.2.1"),
    )
    v2_records = arc_records(
        2,
        *[(b"http://b.example/first", b"20010101000000", HEAD + SHARED)] * 2,
        (b"http://b.example/small", b"20010101000000", HEAD + SMALL),
        (b"http://b.example/empty", b"20010101000000", HEAD),
        (b"ftp://b.example/long", b"20010101000000", LONG),
    )
    (tmp_path / "old crawl/nested").mkdir(parents=True)
    (tmp_path / "old crawl/a.arc").write_bytes(b"".join(v1_records))
    (tmp_path / "old crawl/nested/a.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )

    manifest_df = convert_archives(spark, f"{tmp_path}/old crawl", f"{tmp_path}/new")
    assert sorted(row[2:] for row in manifest_df.collect()) == [
        (5, 1, 0, 0),
        (6, 1, 0, 0),
    ]
    records = read_warc(spark, f"{tmp_path}/new").collect()
    assert len({row.record_id for row in records}) == 11
    captures = [
        (row.target_uri, row.date, row.record_type, row.head, row.payload)
        for row in records
        if row.target_uri
    ]
    assert sorted(captures) == [
        ("dns:a.example", "2002-03-04T05:06:07Z", "response", b"", b"192.0.2.1"),
        ("ftp://b.example/long", "2001-01-01T00:00:00Z", "resource", b"", LONG),
        ("http://a.example/decoy", "2002-03-04T05:06:00Z", "response", HEAD, DECOY),
        ("http://a.example/small", "1970-01-01T00:00:00Z", "response", HEAD, SMALL),
        (
            "http://a.example/with%20space%20%E9",
            "2002-03-04T05:06:07Z",
            "revisit",
            HEAD,
            b"",
        ),
        ("http://b.example/empty", "2001-01-01T00:00:00Z", "response", HEAD, b""),
        ("http://b.example/first", "2001-01-01T00:00:00Z", "response", HEAD, SHARED),
        ("http://b.example/first", "2001-01-01T00:00:00Z", "revisit", HEAD, b""),
        ("http://b.example/small", "2001-01-01T00:00:00Z", "response", HEAD, SMALL),
    ]
    (original,) = (row for row in records if row.payload == SHARED)
    revisit_refs = {
        (row.refers_to, row.payload_digest)
        for row in records
        if row.record_type == "revisit"
    }
    assert revisit_refs == {
        (original.record_id, format_digest(hashlib.sha1(SHARED).digest()))
    }
    with pytest.raises(FileExistsError):
        convert_archives(spark, f"{tmp_path}/old crawl", f"{tmp_path}/new")


def test_directory_without_archives_returns_empty_manifest(spark, tmp_path):
    assert convert_archives(spark, str(tmp_path), f"{tmp_path}/new").collect() == []
    assert read_warc(spark, f"{tmp_path}/new").collect() == []


def test_read_arc_handles_version_change_and_recovers_from_corruption():
    capture = (b"http://a.example/", b"20010101000000", b"whole")
    archive = b"".join(
        [*arc_records(1, capture), b"garbage\n", *arc_records(2, capture)]
    )
    records = list(read_arc(io.BytesIO(archive[:-3])))
    assert [record.describes_file for record in records] == [True, False, True, False]
    assert [
        (record.content, record.skipped_bytes, record.truncated)
        for record in records[1::2]
    ] == [
        (b"whole", 7, False),
        (b"who", 0, True),
    ]
    assert (records[3].fields["status"], records[3].offset) == (
        b"200",
        archive.rindex(b"http:"),
    )


@pytest.mark.parametrize("content", [b"<html>\n", b"".join(arc_records(3))])
def test_read_arc_rejects_unsupported_formats(content):
    with pytest.raises(ValueError, match="ARC"):
        list(read_arc(io.BytesIO(content)))


def test_modified_block_fails_digest_check():
    record = gzip.decompress(format_record({"WARC-Type": "resource"}, b"content", 1))
    assert [block for _, block in parse_records(io.BytesIO(record * 2))] == [
        b"content"
    ] * 2
    with pytest.raises(ValueError, match="digest"):
        list(parse_records(io.BytesIO(record.replace(b"content", b"CONTENT"))))
