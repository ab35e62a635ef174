"""Convert legacy ARC web archives (versions 1 and 2) to WARC."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.llm.archive_files import BATCH_BYTES, read_up_to, read_records
from tablewright.llm.warc import (
    mark_revisits,
    record_id,
    split_http_response,
    write_warc,
)

ARC_SCHEMA = (
    "file string, offset long, version int, record_id string, record_type string, url string, ip_address string, "
    "date string, content_type string, http_headers binary, payload binary, truncated boolean, "
    "result_code string, checksum string, location string, damaged boolean"
)
# Header line patterns for each ARC version. Old crawlers left unescaped spaces in URLs and content types.
LEADING_FIELDS = r"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<date>\d{8,17}) (?P<content_type>.{0,255}?) "
VERSION_2_FIELDS = (
    r"(?P<result_code>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ "
)
LENGTH_FIELD = r"(?P<length>\d{1,18})\r?\n"
HEADER_PATTERNS = {
    1: re.compile(LEADING_FIELDS + LENGTH_FIELD, re.ASCII),
    2: re.compile(LEADING_FIELDS + VERSION_2_FIELDS + LENGTH_FIELD, re.ASCII),
}
# Placeholders that ARC uses for missing field values.
NULL_MARKERS = ("", "-", "0.0.0.0", "no-type")
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def convert_arc_to_warc(
    spark: SparkSession,
    arc_path: str,
    folder: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 1000,
) -> str:
    """Convert the ARC files under `arc_path` to WARC, write them as a new version of `folder`, and return its path.

    Duplicate payloads become revisit records. `precedence` is an expression over the `read_arc` columns; see
    `mark_revisits`. The input is read twice, first to compute digests. Empty files and folders produce no records.
    """
    return write_warc(
        mark_revisits(read_arc(spark, arc_path), precedence, min_revisit_bytes), folder
    )


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read ARC files into one `ARC_SCHEMA` row per record, with the equivalent WARC record id, timestamp and type.

    Records are framed by their declared lengths, so a payload may be empty, of any size, or look like a header. HTTP
    and DNS captures are `response` records, other captures are `resource` records, and a file's version block is
    `metadata`. A record cut off by EOF is flagged `truncated`. Lines that don't parse as a header are kept as a
    `damaged` metadata record, and parsing resumes at the next header. A truncated or corrupt gzip member produces an
    empty record with both flags set, and parsing resumes at the next member. Invalid dates become `UNKNOWN_DATE`.
    """
    return read_records(spark, path, "arc", _parse_arc_records, ARC_SCHEMA)


def _parse_arc_records(file: str, stretches: Iterator[BinaryIO]) -> Iterator[dict]:
    version, offset, unparsed = 1, 0, bytearray()

    def add_source_metadata(start: int, fields: dict) -> dict:
        return fields | {
            "file": file,
            "offset": start,
            "version": version,
            "record_id": record_id(f"{file}#{start}"),
        }

    for stream_index, stream in enumerate(stretches):
        if stream_index:
            yield add_source_metadata(
                offset, _build_damaged_record(unparsed) | {"truncated": True}
            )
            offset += 1
        for line in stream:
            text = _decode_line(line)
            if text.startswith("filedesc:"):
                version = 2 if HEADER_PATTERNS[2].fullmatch(text) else 1
            header = HEADER_PATTERNS[version].fullmatch(text)
            if unparsed and (header or len(unparsed) >= BATCH_BYTES):
                yield add_source_metadata(
                    offset - len(unparsed), _build_damaged_record(unparsed)
                )
                unparsed.clear()
            if header:
                block = read_up_to(stream, int(header["length"]))
                yield add_source_metadata(offset, _build_record(header, block))
                offset += len(block)
            elif unparsed or line.strip():
                unparsed += line
            offset += len(line)
        if unparsed:
            yield add_source_metadata(
                offset - len(unparsed), _build_damaged_record(unparsed)
            )
            unparsed.clear()


def _decode_line(line: bytes) -> str:
    try:
        return line.decode()
    except UnicodeDecodeError:
        return line.decode("iso-8859-1")


def _parse_timestamp(digits: str) -> str:
    padded = digits.ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{padded[:8]}T{padded[8:14]}").isoformat() + "Z"
    except ValueError:
        return UNKNOWN_DATE


def _build_record(header: re.Match, block: bytes) -> dict:
    http_headers, payload = split_http_response(block)
    if header["url"].startswith("filedesc:"):
        record_type = "metadata"
    else:
        record_type = (
            "response"
            if http_headers or header["url"].startswith("dns:")
            else "resource"
        )
    return {
        name: value
        for name, value in header.groupdict().items()
        if value not in NULL_MARKERS
    } | {
        "record_type": record_type,
        "date": _parse_timestamp(header["date"]),
        "http_headers": http_headers,
        "payload": payload,
        "truncated": len(block) < int(header["length"]),
        "damaged": False,
    }


def _build_damaged_record(unparsed: bytearray) -> dict:
    metadata = {
        "record_type": "metadata",
        "date": UNKNOWN_DATE,
        "content_type": "application/octet-stream",
    }
    return metadata | {
        "http_headers": b"",
        "payload": bytes(unparsed),
        "truncated": False,
        "damaged": True,
    }
