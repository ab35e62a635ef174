"""Read and write WARC 1.1 files (ISO 28500), deduplicating payloads with revisit records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, unhex, when

from tablewright.errors import InputError
from tablewright.llm.archive_files import read_up_to, read_records, write_records
from tablewright.llm.groups import checkpoint_with_cleanup, with_group_aggregates
from tablewright.operators.joins import join_skewed, lookup_join

WARC_SCHEMA = (
    "file string, record_id string, record_type string, url string, ip_address string, date string, "
    "content_type string, http_headers binary, payload binary, truncated boolean, payload_digest string, "
    "refers_to string, intact boolean"
)
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
WARCINFO_BLOCK = b"software: tablewright\r\nformat: WARC File Format 1.1\r\n"


def record_id(name: str) -> str:
    """Derive a deterministic record ID from `name`, so that reruns and task retries produce the same ID."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP headers (including the trailing blank line) and payload.

    A block that is not an HTTP response is returned entirely as payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = END_OF_HEADERS.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def mark_revisits(
    records: DataFrame, precedence: Column | None = None, min_bytes: int = 1000
) -> DataFrame:
    """Add an `original` column with the `(record_id, url, date)` of the response that a record duplicates, or null.

    Among non-truncated responses with identical payloads of at least `min_bytes`, the original is the one with the
    lowest `precedence` (the earliest date by default). Nulls sort last and ties go to the smaller record ID. Grouping
    uses digests rather than the payloads themselves.
    """
    precedence = col("date") if precedence is None else precedence
    capture = struct("record_id", "url", "date")
    rank = struct(
        precedence.isNull().alias("unranked"),
        precedence.alias("precedence"),
        capture.alias("capture"),
    )
    eligible_df = records.filter("record_type = 'response' and not truncated").filter(
        length("payload") >= min_bytes
    )
    digests_df = checkpoint_with_cleanup(
        eligible_df.select(
            "record_id", unhex(sha2("payload", 256)).alias("digest"), rank.alias("rank")
        )
    )
    aggregates = {"first": F.min("rank"), "n": count("*")}
    duplicates_df = with_group_aggregates(
        digests_df, "digest", aggregates, "record_id", having=col("n") > 1
    )
    originals_df = duplicates_df.select(
        "record_id", col("first.capture").alias("original")
    )
    revisits_df = checkpoint_with_cleanup(
        originals_df.filter("record_id != original.record_id")
    )
    return lookup_join(
        records.drop("original"), revisits_df, "record_id", keys_from=digests_df
    )


def write_warc(records: DataFrame, folder: str) -> str:
    """Write records as a new version of `folder` and return its path. Each file starts with a warcinfo record.

    The input must have the `WARC_SCHEMA` columns from `record_id` to `truncated`, and may have the `original` column
    from `mark_revisits`. Null fields are omitted from the header, and a null payload is written as empty. Other columns
    are ignored.
    """
    if not dict(records.dtypes).get("original", "").startswith("struct<record_id"):
        records = records.drop("original")

    def serialize_rows(rows: Iterator[dict]) -> Iterator[bytes]:
        for index, row in enumerate(rows):
            if index == 0:
                warcinfo = {
                    "record_type": "warcinfo",
                    "content_type": "application/warc-fields",
                    "payload": WARCINFO_BLOCK,
                }
                yield _serialize_record(
                    warcinfo
                    | {"record_id": record_id(row["record_id"]), "date": row["date"]}
                )
            yield _serialize_record(row)

    return write_records(records, folder, "warc", serialize_rows)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under `path` into a `WARC_SCHEMA` DataFrame with one row per record.

    `intact` is true if the block matches its declared length and digest. The digest may be base16, base32 or base64,
    and is only verified for `DIGEST_ALGORITHMS`. Invalid record framing or corrupt compression raises `InputError`.
    """
    return read_records(spark, path, "warc", _parse_warc_records, WARC_SCHEMA)


def resolve_revisits(
    records: DataFrame, record_cols: Sequence[Column], response_cols: Sequence[Column]
) -> DataFrame:
    """Join each response and revisit from `read_warc` to the response that holds its payload.

    Returns `record_cols` from the record and `response_cols` from that response; only these columns are shuffled. Any
    number of revisits may refer to the same response. If it is missing from `records`, `response_cols` are null.
    """
    captures_df = records.filter("record_type in ('response', 'revisit')")
    is_response = col("record_type") == "response"
    response_id = when(is_response, col("record_id")).otherwise(col("refers_to"))
    keyed_df = captures_df.select(
        response_id, struct(*record_cols), when(is_response, struct(*response_cols))
    )
    keyed_df = checkpoint_with_cleanup(keyed_df.toDF("holder", "own", "response"))
    responses_df = (
        keyed_df.dropna(subset="response").drop("own").dropDuplicates(["holder"])
    )
    return join_skewed(
        keyed_df.drop("response"), responses_df, "holder", "left"
    ).select("own.*", "response.*")


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _is_digest_mismatch(declared_digest: str, content: bytes) -> bool:
    """Return whether an `algorithm:value` digest fails to match the content.

    The standard does not mandate an algorithm or encoding. Unsupported algorithms never count as a mismatch.
    """
    label, _, value = declared_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    value = value.strip().rstrip("=")
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content, usedforsecurity=False).digest()
    encoders = (base64.b16encode, base64.b32encode, base64.b64encode)
    b16_digest, b32_digest, b64_digest = (
        encode(digest).decode().rstrip("=") for encode in encoders
    )
    return value != b64_digest and value.upper() not in (b16_digest, b32_digest)


def _escape_uri(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _serialize_record(row: dict) -> bytes:
    headers = row.get("http_headers") or b""
    payload = row["payload"] or b""
    original = row.get("original")
    block = headers if original else headers + payload
    fields = {
        "WARC-Type": "revisit" if original else row["record_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["date"],
        "WARC-Target-URI": _escape_uri(row.get("url")),
        "WARC-IP-Address": row.get("ip_address"),
        "WARC-Block-Digest": _digest(block),
        "WARC-Payload-Digest": (
            _digest(payload) if row["record_type"] in ("response", "resource") else None
        ),
        "WARC-Truncated": "unspecified" if row.get("truncated") else None,
        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE if headers else row["content_type"],
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = _escape_uri(original["url"])
        fields["WARC-Refers-To-Date"] = original["date"]
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {"": ""}, ""
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _parse_warc_records(file: str, stretches: Iterator[BinaryIO]) -> Iterator[dict]:
    stream = next(stretches)
    for line in filter(bytes.strip, stream):
        fields = _read_header_fields(stream)
        if (
            not line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise InputError(
                f"{file} holds {line[:40]!r} where a WARC record with a length should start"
            )
        block = read_up_to(stream, int(fields["content-length"]))
        is_http = fields.get("content-type", "").startswith("application/http")
        headers, payload = split_http_response(block) if is_http else (b"", block)
        declared_digest = fields.get("warc-block-digest", "")
        yield {
            "file": file,
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
            "ip_address": fields.get("warc-ip-address"),
            "date": fields.get("warc-date"),
            "content_type": fields.get("content-type"),
            "http_headers": headers,
            "payload": payload,
            "truncated": "warc-truncated" in fields,
            "payload_digest": fields.get("warc-payload-digest"),
            "refers_to": fields.get("warc-refers-to"),
            "intact": len(block) == int(fields["content-length"])
            and not _is_digest_mismatch(declared_digest, block),
        }
    if next(stretches, None):
        raise InputError(f"{file} has a gzip member that is cut off or corrupt")
