"""Tests for CSV exports, dialects and type inference."""

from __future__ import annotations

import itertools

import pytest

from tablewright.sources.delimited import (
    AUTO_DETECT_DIALECT,
    Dialect,
    detect_dialects,
    export_csv,
    read_csv,
    read_export,
)
from tests.support.rough import EDGE_CASE_STRINGS
from tests.support.tables import assert_same_rows


def test_export_round_trips_edge_case_strings(spark, table, out):
    df = table(
        "text string, n int",
        [
            (text, n)
            for n, text in enumerate(
                [*filter(None, EDGE_CASE_STRINGS), None, "\r", '"', "x" * 50_000]
            )
        ],
    )
    export_csv(df, out)
    assert_same_rows(read_export(spark, out, df.schema), df)
    assert_same_rows(read_csv(spark, out), df)


def test_types_are_inferred_from_all_rows(spark, tmp_path):
    path = tmp_path / "typed.csv"
    lines = [
        "whole,decimal,late_text,flag,code:string,none,day",
        *["007,1,1,TRUE,10,,2020-01-01"] * 3_000,
        ",2.5,x,false,20,NaN,",
    ]
    path.write_text("\n".join(lines))
    df = read_csv(spark, str(path))
    assert df.columns == [
        "whole",
        "decimal",
        "late_text",
        "flag",
        "code",
        "none",
        "day",
    ]
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "boolean",
        "string",
        "double",
        "string",
    ]
    assert df.tail(1)[0] == (None, 2.5, "x", False, "20", None, None)


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16", "ISO-8859-1"])
def test_encodings_and_separators(spark, tmp_path, encoding):
    path = tmp_path / "file.csv"
    path.write_bytes('id;name\r\n1;"Zoë; Co"\r\n'.encode(encoding))
    assert_same_rows(
        read_csv(spark, str(path), Dialect(";", encoding=encoding)), [(1, "Zoë; Co")]
    )


def test_detects_dialect_per_file(spark, tmp_path):
    encodings = ["utf-8", "utf-8-sig", "utf-16", "iso-8859-1"]
    for index, (encoding, separator) in enumerate(itertools.product(encodings, ",;")):
        text = f'id{separator}name\n{index}{separator}"Zoë; Co, Ltd"\n'
        (tmp_path / f"part {index}.csv").write_bytes(text.encode(encoding))
    assert_same_rows(
        read_csv(spark, str(tmp_path), AUTO_DETECT_DIALECT),
        [(index, "Zoë; Co, Ltd") for index in range(8)],
    )


def test_detects_files_with_multiline_values(spark, tmp_path):
    (tmp_path / "flat.csv").write_text('id,text\n1,"a ""b"""\n')
    (tmp_path / "broken.csv").write_text('id,text\n2,"a\nb"\n')
    dialect_groups = detect_dialects(spark, str(tmp_path))
    assert {
        files[0].rpartition("/")[2]: dialect.line_breaks_in_values
        for dialect, files in dialect_groups
    } == {
        "flat.csv": False,
        "broken.csv": True,
    }
    assert_same_rows(
        read_csv(spark, str(tmp_path), AUTO_DETECT_DIALECT), [(1, 'a "b"'), (2, "a\nb")]
    )
