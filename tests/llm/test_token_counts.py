"""Tests for token counting, validated against the SentencePiece library."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tablewright.llm.queries import (
    COUNTING_TOKENIZER,
    document_token_counts,
    resolve_tokenizer_path,
)
from tablewright.llm.token_counts import Vocabulary, count_tokens, load_vocabulary
from tests.llm.texts import DOCS_SCHEMA, generate_random_text, with_conflicting_columns
from tests.support.frames import read_pandas_table
from tests.support.tables import assert_same_rows

FRAGMENTS = [*" ▁a\r\n\t\0-=*é語", "  ", " " * 15, "aa", "ab", "the", "ing", "<s>"]


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def expected_rows(reference_tokenizer, rows):
    counts = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_tokenizer.encode(text or "")),
        )
        for doc_id, text in rows
    ]
    return [(*row, row[2] > 4096) for row in counts]


def test_token_count_job_matches_sentencepiece(spark, small_data, library):
    docs = read_pandas_table(small_data, "documents")
    assert_same_rows(
        document_token_counts(spark, small_data),
        expected_rows(library, zip(docs.doc_id, docs.text)),
    )


def test_handles_edge_case_rows(table, model_path, library):
    unsegmented_texts = [
        "a" * 200_001,
        " " * 50_000,
        "ab" * 50_000,
        generate_random_text(1, 30_000).replace(" ", ""),
        "語彙𝔘" * 20_000,
    ]
    texts = [
        None,
        "",
        " ",
        "<s></s><unk><0x41>",
        "1" * 4095,
        "1" * 4096,
        generate_random_text(2, 500_000),
        *unsegmented_texts,
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "again"), (1, "again")]
    assert_same_rows(
        count_tokens(with_conflicting_columns(table(DOCS_SCHEMA, rows)), model_path),
        expected_rows(library, rows),
    )
    assert count_tokens(table(DOCS_SCHEMA, []), model_path).count() == 0


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_counts_match_sentencepiece_for_arbitrary_batches(model_path, library, texts):
    assert load_vocabulary(model_path).count(pa.array(texts)).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_match_sentencepiece_for_single_and_repeated_vocabulary_tokens(
    model_path, library
):
    texts = [
        library.id_to_piece(token_id) * n_repeats
        for token_id in range(len(library))
        for n_repeats in (1, 3)
    ]
    assert load_vocabulary(model_path).count(pa.array(texts)).tolist() == list(
        map(len, library.encode(texts))
    )


def test_merge_enabling_higher_priority_merge_is_applied_serially():
    vocabulary = Vocabulary(
        {
            "aba": -1.0,
            "ab": -2.0,
            "abab": -3.0,
            "bc": -4.0,
            "a": -9,
            "b": -9,
            "c": -9,
            " ": -9,
        }
    )
    assert vocabulary.count(pa.array(["ababab"])).tolist() == [3]
    assert vocabulary.is_serial.tolist() == [False, True, False, False, False]
