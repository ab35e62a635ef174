"""Tests for passage deduplication against brute-force window counts, and for suffix arrays against sorted suffixes."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.passage_dedup import remove_repeated_passages
from tablewright.llm.queries import document_repeated_passages
from tablewright.llm.ragged import find_true_runs
from tablewright.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tablewright.llm.word_passages import count_repeated_words
from tests.llm.texts import (
    DOCS_SCHEMA,
    generate_random_text,
    with_conflicting_columns,
    words,
)
from tests.support.frames import read_pandas_table
from tests.support.tables import assert_same_rows

FRAGMENTS = [b"a", b"b", b"ab" * 9, b"a" * 30, b"\xf5"]


def brute_force_passage_dedup(rows, window: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(data[n : n + window])
        for _, data in encoded
        for n in range(len(data) - window + 1)
    )
    expected = []
    for doc_id, data in encoded:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if counts[hash(data[start : start + window])] > 1:
                duplicate_mask[start : start + window] = True
        spans = [
            {"start": start, "end": end}
            for start, end in zip(
                *(offsets.tolist() for offsets in find_true_runs(duplicate_mask))
            )
        ]
        expected.append(
            (
                doc_id,
                len(data),
                spans,
                np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return expected


def repeated_words(rows) -> list[tuple]:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    doc_passages = [
        (doc_id, [tuple(tokens[n : n + 51]) for n in range(len(tokens) - 50)])
        for doc_id, tokens in tokenized_docs
    ]
    counts = Counter(passage for _, passages in doc_passages for passage in passages)
    duplicate_starts = [
        (doc_id, [n for n, passage in enumerate(passages) if counts[passage] > 1])
        for doc_id, passages in doc_passages
    ]
    return [
        (doc_id, len({start + offset for start in starts for offset in range(51)}))
        for doc_id, starts in duplicate_starts
    ]


def generate_overlapping_texts(seed: int, window: int) -> list[tuple[int, str]]:
    """Generate texts from random substrings of a few sources, with lengths both below and above the window size."""
    rng = random.Random(seed)
    sources = [
        generate_random_text(seed, 40 * window, "abé語"),
        "ab" * window * 2,
        "\0" * window * 2,
        generate_random_text(seed + 1, window),
    ]

    def sample_substring() -> str:
        source = rng.choices(sources, [20, 1, 1, 6])[0]
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(2 * window)] + str(
            rng.randrange(30)
        )

    return [
        (
            doc_id,
            "".join(sample_substring() for _ in range(rng.choice([0, 1, 2, 3, 30]))),
        )
        for doc_id in range(60)
    ]


def test_passage_dedup_job_removes_all_repeated_windows(spark, tiny_data):
    docs = read_pandas_table(tiny_data, "documents")
    rows = list(zip(docs.doc_id, docs.text))
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
            n,
            spans,
            str(deduped_bytes, errors="replace"),
        )
        for (doc_id, size, spans, deduped_bytes), (_, n) in zip(
            brute_force_passage_dedup(rows, 400), repeated_words(rows)
        )
    ]
    assert_same_rows(document_repeated_passages(spark, tiny_data), expected)


def test_detects_short_word_passages_only_above_fifty_words(table):
    def generate_short_words(seed: int, n_words: int) -> str:
        return " ".join(word[:3] for word in words(seed, n_words))

    above_threshold = generate_short_words(1, 51)
    at_threshold = generate_short_words(2, 50)
    overlapping_words = generate_short_words(3, 100).split()
    shared_passages = [
        above_threshold,
        above_threshold.replace(" ", "\n\t"),
        at_threshold,
        at_threshold,
        *map(
            " ".join,
            (overlapping_words, overlapping_words[:52], overlapping_words[49:]),
        ),
    ]
    rows = [
        (
            n,
            f"{generate_random_text(10 + n, 80)} {passage} {generate_random_text(20 + n, 80)}",
        )
        for n, passage in enumerate(shared_passages)
    ]
    rows += [(7, None), (7, ""), (8, "two words"), (None, "a " * 52), (9, "b " * 51)]
    expected = repeated_words(rows)
    assert len(above_threshold) < 250 and [n for _, n in expected] == [
        51,
        51,
        0,
        0,
        100,
        52,
        51,
        0,
        0,
        0,
        52,
        0,
    ]
    assert_same_rows(
        count_repeated_words(with_conflicting_columns(table(DOCS_SCHEMA, rows))),
        expected,
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes", "crowd"),
    [(2, 9, 1000), (12, 100, 1000), (50, 300, 3), (50, 300, 1), (400, 3000, 20)],
)
def test_deduplicates_within_and_across_shards_with_hot_keys(
    table, as_if_large, window, shard_bytes, crowd
):
    rows = generate_overlapping_texts(window + crowd, window)
    result = remove_repeated_passages(
        table(DOCS_SCHEMA, rows), window, shard_bytes=shard_bytes, crowd=crowd
    )
    assert_same_rows(result, brute_force_passage_dedup(rows, window))


def test_handles_edge_case_rows(table):
    passage = generate_random_text(1, 200)[:400]
    long_text = generate_random_text(2, 250_000)
    short_passage = generate_random_text(3, 200)[:399]
    split_passage = generate_random_text(4, 200)[:400]
    texts = [
        None,
        "",
        "a" * 400,
        "b" * 401,
        passage,
        f"{long_text}{passage}{long_text[:777]}",
        f"<{short_passage}>",
        f"({short_passage})",
    ]
    rows = [
        *enumerate([*texts, split_passage[:200], split_passage[200:], split_passage]),
        *[(None, generate_random_text(5, 100))] * 2,
        *[(1, "short")] * 2,
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(table(DOCS_SCHEMA, rows))
    )
    assert_same_rows(result, brute_force_passage_dedup(rows, 400))
    assert {row.doc_id for row in result.where("size(spans) > 0").collect()} == {
        3,
        4,
        5,
        None,
    }


def test_empty_input_returns_no_rows(table):
    assert remove_repeated_passages(table(DOCS_SCHEMA, [])).count() == 0


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1).map(b"".join), st.integers(1, 50)
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    predecessors, lcp = build_lcp_array(text, suffix_array, depth)
    assert list(predecessors[suffix_array[1:]]) == list(suffix_array[:-1])
    assert list(lcp[suffix_array]) == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
