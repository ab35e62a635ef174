"""Tests for ARC-to-WARC conversion and WARC reading. All captures and corruption cases are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, substring_index

from tablewright.llm import archive_files
from tablewright.llm.arc import UNKNOWN_DATE, convert_arc_to_warc, read_arc
from tablewright.llm.warc import (
    WARC_SCHEMA,
    mark_revisits,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tests.llm.texts import inject_task_failure, with_conflicting_columns
from tests.support.tables import assert_same_rows

HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
ALL_BYTES = bytes(range(256)) * 4
HEADER_LIKE_PAYLOAD = (
    b"\nhttp://x.example/ 1.2.3.4 19990101000000 text/html 3\nabc\nWARC/1.1\r\n\r\n"
)


def capture(
    version: int,
    url: str,
    block: bytes,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = "302 fac069 http://moved.example/ 209 old.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def write_arc(path: Path, version: int, records: list[bytes]) -> None:
    records = [
        capture(
            version, "filedesc://old.arc", b"%d 0 Test\nURL IP-address\n" % version
        ),
        *records,
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        b"".join(map(gzip.compress, records) if path.suffix == ".gz" else records)
    )


def convert_and_read_records(spark, tmp_path, **options) -> dict:
    path = convert_arc_to_warc(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), **options
    )
    records = read_warc(spark, path).collect()
    assert all(record.intact for record in records)
    assert len({record.record_id for record in records}) == len(records)
    return {
        record.url: record for record in records if record.record_type != "warcinfo"
    }


@pytest.mark.parametrize("name", ["a.arc", "a.arc.gz"])
@pytest.mark.parametrize("version", [1, 2])
def test_conversion_preserves_payloads_types_dates_and_digests(
    spark, tmp_path, version, name
):
    payloads = {
        f"http://a.example/{n}": payload
        for n, payload in enumerate([b"", ALL_BYTES, HEADER_LIKE_PAYLOAD])
    }
    edge_cases = [
        capture(
            version, "dns:a.example", b"a.example. 60 IN A 192.0.2.1", kind="text/dns"
        ),
        capture(
            version,
            "ftp://a.example/é b",
            b"file",
            "199702030405",
            "text/plain; charset=utf-8",
        ),
        capture(version, "http://a.example/late", HTTP, "19961399000000"),
    ]
    pages = [capture(version, url, HTTP + payload) for url, payload in payloads.items()]
    write_arc(tmp_path / "in" / name, version, pages + edge_cases)
    by_url = convert_and_read_records(spark, tmp_path)
    for url, payload in payloads.items():
        record = by_url[url]
        assert (record.record_type, record.http_headers, record.payload) == (
            "response",
            HTTP,
            payload,
        )
        assert (record.date, record.ip_address) == ("1996-11-04T14:21:03Z", "192.0.2.1")
        assert (
            record.payload_digest
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
    ftp = by_url["ftp://a.example/é%20b"]
    assert (ftp.record_type, ftp.date) == ("resource", "1997-02-03T04:05:00Z")
    assert ftp.content_type == "text/plain; charset=utf-8"
    assert (
        by_url["dns:a.example"].record_type,
        by_url["filedesc://old.arc"].record_type,
    ) == ("response", "metadata")
    assert by_url["http://a.example/late"].date == UNKNOWN_DATE
    header_fields = (
        read_arc(spark, str(tmp_path / "in"))
        .select("version", "result_code", "location")
        .distinct()
        .collect()
    )
    assert header_fields == [
        (2, "302", "http://moved.example/") if version == 2 else (1, None, None)
    ]


def test_large_duplicate_payloads_become_revisits_of_earliest_capture_across_files(
    spark, tmp_path
):
    for version, year in [(1, 1999), (2, 1997)]:
        capture_args = [
            (f"http://a.example/{year}/{size}", HTTP + b"x" * size, f"{year}0101000000")
            for size in (999, 1000)
        ]
        write_arc(
            tmp_path / "in" / f"{year}.arc.gz",
            version,
            [capture(version, *args) for args in capture_args],
        )
    by_url = convert_and_read_records(spark, tmp_path)
    assert [
        url for url, record in by_url.items() if record.record_type == "revisit"
    ] == ["http://a.example/1999/1000"]
    revisit = by_url["http://a.example/1999/1000"]
    original = by_url["http://a.example/1997/1000"]
    assert (revisit.refers_to, revisit.payload_digest) == (
        original.record_id,
        original.payload_digest,
    )
    assert (revisit.http_headers, revisit.payload) == (HTTP, b"")
    assert (
        convert_and_read_records(spark, tmp_path)[original.url].record_id
        == original.record_id
    )


def test_malformed_records_are_preserved_and_parsing_continues(spark, tmp_path):
    truncated_record = capture(1, "news:cut", b"12345")[:-3]
    records = [
        b"no header \xff\n",
        capture(1, "http://a.example/ok", HTTP + b"fine"),
        truncated_record,
    ]
    write_arc(tmp_path / "in" / "a.arc", 1, records)
    by_url = convert_and_read_records(spark, tmp_path)
    assert (by_url[None].payload, by_url["http://a.example/ok"].payload) == (
        b"no header \xff\n",
        b"fine",
    )
    assert (by_url["news:cut"].payload, by_url["news:cut"].truncated) == (b"123", True)


def test_gzip_truncated_at_any_offset_keeps_complete_records_and_flags_corruption(
    spark, tmp_path
):
    payloads = {
        f"news:{n}": payload
        for n, payload in enumerate([b"12345", b"ends a line\n", b"last"])
    }
    members = [
        gzip.compress(capture(1, url, payload), 0) for url, payload in payloads.items()
    ]
    content = b"".join(members)
    end_offsets = list(accumulate(map(len, members)))
    for size in range(1, len(content) + 1):
        (tmp_path / f"{size}.arc.gz").write_bytes(content[:size])
    by_size = defaultdict(list)
    for record in read_arc(spark, str(tmp_path)).collect():
        by_size[int(Path(record.file).name.partition(".")[0])].append(record)
    assert len(by_size) == len(content)
    for size, records in by_size.items():
        captures = [record for record in records if not record.damaged]
        assert all(
            payloads[record.url].startswith(record.payload) for record in captures
        )
        assert all(
            record.truncated == (record.payload != payloads[record.url])
            for record in captures
        )
        assert sum(not record.truncated for record in captures) >= sum(
            end <= size for end in end_offsets
        )
        assert any(record.damaged for record in records) == (size not in end_offsets)


def test_corrupt_gzip_members_are_marked_truncated_and_later_members_are_read(
    spark, tmp_path
):
    blocks = {
        "news:before": b"a",
        "news:small": b"FLIP",
        "news:large": b"FLIP" + b"x" * 99_000,
        "news:after": b"b",
    }
    members = [
        gzip.compress(capture(1, url, block), 0).replace(b"FLIP", b"flip")
        for url, block in blocks.items()
    ]
    (tmp_path / "a.arc.gz").write_bytes(b"".join(members))
    actual = (
        read_arc(spark, str(tmp_path))
        .orderBy("offset")
        .select("url", "truncated")
        .collect()
    )
    assert actual == [
        ("news:before", False),
        (None, True),
        ("news:large", True),
        (None, True),
        ("news:after", False),
    ]


def test_streamed_read_matches_in_memory_read(spark, tmp_path, monkeypatch):
    write_arc(
        tmp_path / "a.arc.gz",
        1,
        [capture(1, "news:all", ALL_BYTES), capture(1, "news:cut", b"12345")[:-2]],
    )
    in_memory = read_arc(spark, str(tmp_path)).collect()
    monkeypatch.setattr(archive_files, "MAX_LOADED_GZIP_BYTES", 0)
    assert read_arc(spark, str(tmp_path)).collect() == in_memory
    assert [(record.payload, record.truncated) for record in in_memory[1:]] == [
        (ALL_BYTES, False),
        (b"1234", True),
    ]


def test_revisits_resolve_to_original_payloads_after_write_task_failure(
    spark, tmp_path, out, as_if_large
):
    pages = dict(
        enumerate(
            [b"", b"x" * 999, ALL_BYTES, b"y" * 1_000, ALL_BYTES] * 12 + [b"z" * 5_000]
        )
    )
    for version in (1, 2):
        arc_records = [
            capture(version, f"http://a/{n}", HTTP + html)
            for n, html in pages.items()
            if n % 2 == version - 1
        ]
        write_arc(tmp_path / "in" / f"{version}.arc.gz", version, arc_records)
    page_id = substring_index("url", "/", -1).try_cast("int")
    captures = read_arc(spark, str(tmp_path / "in")).withColumn(
        "original", lit("clash")
    )
    records = read_warc(
        spark, write_warc(inject_task_failure(mark_revisits(captures, -page_id)), out)
    )
    resolved = resolve_revisits(
        records, [page_id.alias("own")], [page_id.alias("held_by"), col("payload")]
    )
    last_id_by_payload = {html: n for n, html in pages.items()}
    assert_same_rows(
        resolved,
        [
            (n, last_id_by_payload[html] if len(html) >= 1_000 else n, html)
            for n, html in pages.items()
        ],
    )


def test_each_record_is_one_gzip_member_regardless_of_size(spark, tmp_path):
    large_payload = b"0123456789abcdef" * (1 << 20) + b"end"
    write_arc(
        tmp_path / "in" / "a.arc.gz",
        1,
        [capture(1, "news:huge", large_payload), capture(1, "news:next", b"next")],
    )
    assert (
        convert_and_read_records(spark, tmp_path)["news:huge"].payload == large_payload
    )
    members = []
    remaining = b"".join(
        path.read_bytes() for path in (tmp_path / "out").rglob("*.warc.gz")
    )
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members if member] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 4


def test_write_warc_omits_null_fields_and_extra_columns(spark, table, out):
    record = [None, "<urn:x:1>", "resource", None, None, UNKNOWN_DATE] + [None] * 7
    records = with_conflicting_columns(table(WARC_SCHEMA, [record, record]))
    path = write_warc(records.withColumn("original", lit("text")), out)
    resources = read_warc(spark, path).filter("record_type = 'resource'")
    assert resources.select("url", "payload").collect() == [(None, b"")] * 2


def test_empty_archives_return_no_records(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert convert_and_read_records(spark, tmp_path) == {}
    (tmp_path / "in" / "a.arc").write_bytes(b"")
    assert convert_and_read_records(spark, tmp_path) == {}


def test_read_warc_raises_on_missing_content_length(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.1\r\nWARC-Type: response\r\n\r\nno length"
    )
    with pytest.raises(PythonException, match="WARC record with a length"):
        read_warc(spark, str(tmp_path)).collect()


def test_read_warc_verifies_third_party_digest_formats(spark, tmp_path):
    sha1 = hashlib.sha1(b"abc").digest()
    sha256 = hashlib.sha256(b"abc").digest()
    digests = [
        f"sha1:{sha1.hex()}",
        f"SHA-1:{base64.b32encode(sha1).decode().lower()}",
        f"sha256:{base64.b32encode(sha256).decode()}",
        f"sha256:{base64.b64encode(sha256).decode()}",
        f"md5:{hashlib.md5(b'abc').hexdigest()}",
    ]
    expected = {
        (digest, block): block == "abc"
        for digest in digests
        for block in ("abc", "abd")
    }
    expected["unknown:0", "abc"] = True
    template = "WARC/1.0\r\nWARC-Record-ID: {0}\r\nWARC-Block-Digest: {0}\r\nContent-Length: 3\r\n\r\n{1}\r\n\r\n"
    (tmp_path / "other.warc").write_bytes(
        "".join(template.format(*case) for case in expected).encode()
    )
    records = read_warc(spark, str(tmp_path)).collect()
    assert {
        (row.record_id, row.payload.decode()): row.intact for row in records
    } == expected
