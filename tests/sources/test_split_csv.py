"""Tests for reading large CSV files in splits, checked against Python's CSV reader. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
import re

import pytest
from hypothesis import settings
from pyspark.sql.types import StructType

from tablewright.errors import InputError
from tablewright.sources.delimited import EXPORT_DIALECT, read_csv
from tablewright.sources.ingest import ingest_csv
from tablewright.sources.store import load_table
from tests.support.plans import max_partition_fraction
from tests.support.rough import EDGE_CASE_STRINGS
from tests.support.tables import assert_same_rows

# In UTF-16, these characters contain line feed, quote or semicolon bytes, including inside surrogate pairs.
DELIMITER_LOOKALIKES = ["上", "ਅ", "∀", "一∀一", "л", "\U0001f60a", "\U00012800"]
EDGE_CASE_VALUES = [
    *EDGE_CASE_STRINGS,
    *DELIMITER_LOOKALIKES,
    '\n7,"looks like",a record\r\n',
    '"',
    '""\n""',
    "\n" * 300,
    "\0\uffff\N{BOM}",
    "NaN",
]


def to_csv_text(rows, **dialect) -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def parse_csv_leniently(text: str) -> list[list] | None:
    """Parse CSV text sequentially into records, or return None if a quoted field is unterminated."""
    quoted = r'"(?:[^"]|"")*+"'
    records = [[]]
    text = text + "\n"
    while text := text if records[-1] else re.sub(r"\A(\r?\n)+", "", text):
        if not (match := re.match(rf'((?:{quoted}|(?!"))[^,\n]*?)(,|\r?\n)', text)):
            return None
        records[-1].append(
            (
                match[1][1:-1].replace('""', '"')
                if re.fullmatch(quoted, match[1])
                else match[1]
            )
            or None
        )
        records = records + [[]] * (match[2] != ",")
        text = text[match.end() :]
    return records[:-1]


@pytest.fixture
def split_bytes(spark):
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_file_with_unescaped_quotes_is_split_across_partitions(
    spark, tmp_path, split_bytes
):
    path = tmp_path / "parts.csv"
    path.write_text(
        "id,part,note\n"
        + "".join(f'{n},{n % 7}" pipe,"wet,\nthen ""dry"""\n' for n in range(801))
    )
    split_bytes(path.stat().st_size // 8)
    df = read_csv(
        spark,
        str(path),
        schema=StructType.fromDDL("id string, part string, note string"),
    )
    assert max_partition_fraction(df) < 0.2
    assert_same_rows(df, spark.read.options(**EXPORT_DIALECT.options()).csv(str(path)))


def test_rejected_file_leaves_existing_table_unchanged(spark, tmp_path, out):
    def ingest(
        name: str, content: bytes, schema: str | None = "id long, a int"
    ) -> None:
        (tmp_path / name).write_bytes(content)
        ingest_csv(
            spark,
            str(tmp_path / name),
            "id",
            out,
            schema and StructType.fromDDL(schema),
        )

    ingest("good", b"id,a:string,b\n1,007,n/a\n2,,NaN\n", schema=None)
    invalid_files = {
        "undecodable": b"\xff\xfei\0d",
        "no single header": b"",
        "missing": b"id,b\n1,2\n",
        "number of fields; 1 records have an unreadable a": b"id,a\n1,2,3\n2,x\n",
        "null in 1 rows, 1 values repeated": b"id,a\n1,2\n1,2\n,3\n",
    }
    for index, (reason, content) in enumerate(invalid_files.items()):
        with pytest.raises(InputError, match=reason):
            ingest(str(index), content)
    assert_same_rows(load_table(spark, out), [(1, "007", "n/a"), (2, None, "NaN")])
