"""Tests for exact deduplication against reference SQL and hand-computed results."""

from __future__ import annotations

import hashlib
from collections import Counter
from pathlib import Path

import pytest

from tablewright.llm import queries
from tablewright.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.texts import DOCS_SCHEMA, generate_random_text, with_conflicting_columns
from tests.support.plans import max_partition_fraction
from tests.support.tables import assert_matches_sql, assert_same_rows


def test_document_copies_matches_reference_sql(spark, small_data):
    reference_sql = Path(queries.__file__).with_name("document_copies.sql").read_text()
    assert_matches_sql(
        queries.document_copies(spark, small_data), reference_sql, small_data
    )


def test_normalization_only_collapses_ascii_whitespace(table):
    long_text = generate_random_text(1, 300_000)
    texts = [
        "a b",
        "a\t\r\n b",
        "a\x0b\x0cb",
        " a b",
        "a b",
        "A b",
        None,
        "",
        long_text,
        long_text,
        long_text + "!",
    ]
    result = (
        exact_duplicates(with_conflicting_columns(table(DOCS_SCHEMA, enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.keep_id for row in result] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 8, 10]
    assert [row.group_size for row in result] == [3, 3, 3, 1, 1, 1, 2, 2, 2, 2, 1]
    assert [row.kept for row in result] == [row.doc_id == row.keep_id for row in result]
    assert result[1].text_sha256 == hashlib.sha256(b"a b").hexdigest()


def test_keeps_one_row_per_text_with_null_and_duplicate_ids(table):
    rows = [
        (None, "a"),
        (9, "a"),
        (9, "a"),
        (None, "b"),
        (None, "b"),
        (9, "c"),
        (1, "d"),
        (9, "d"),
    ]
    docs = with_conflicting_columns(table(DOCS_SCHEMA, rows))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(9, "a"), (None, "b"), (9, "c"), (1, "d")],
    )


@pytest.mark.parametrize("fan_in_bits", [1, 2, 4])
def test_finds_same_groups_and_splits_hot_key_for_any_fan_in(
    spark, as_if_large, fan_in_bits
):
    docs = spark.range(9000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'hot', string(id % 1000)) as text"
    )
    result = exact_duplicates(docs, fan_in_bits=fan_in_bits, run_entries=50)
    text_by_id = dict(docs.collect())
    group_sizes = Counter(text_by_id.values())
    min_ids = {
        text: doc_id for doc_id, text in sorted(text_by_id.items(), reverse=True)
    }
    expected = [
        (doc_id, min_ids[text], group_sizes[text])
        for doc_id, text in text_by_id.items()
    ]
    assert_same_rows(result.select("doc_id", "keep_id", "group_size"), expected)
    assert max_partition_fraction(result) < 1 / 3


def test_empty_input_returns_no_rows(table):
    assert drop_exact_duplicates(table(DOCS_SCHEMA, [])).count() == 0
