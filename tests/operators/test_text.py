"""Tests for lexicon-based text normalization, vocabulary encoding and word vectors."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tablewright.operators import tokens
from tablewright.operators.word_vectors import count_contexts, fit_word_vectors
from tests.support.plans import get_physical_plan
from tests.support.tables import assert_same_rows

LEXICON_SCHEMA = "term string, is_stop boolean, expansion string, base_form string, embedding array<float>"


@pytest.fixture
def lexicon(table):
    entries = [
        ("the", True, None, None, None),
        ("not", True, None, None, None),
        ("isn't", False, "is not", None, None),
        ("pipes", False, None, "pipe", [1.0, 2.0]),
        ("pipe", False, None, "tube", None),
    ]
    return table(LEXICON_SCHEMA, entries)


@pytest.fixture(params=["inline", "broadcast", "joined"])
def every_way(request, monkeypatch):
    if request.param != "inline":
        monkeypatch.setattr(tokens, "MAX_INLINE_TERMS", 0)
    if request.param == "joined":
        request.getfixturevalue("as_if_large")


def test_normalizes_words(table, lexicon, every_way):
    # Synthetic, deliberately malformed text.
    texts = [
        "The PIPES isn't verrrry dry_lot7a",
        "isn’t café",
        "the not 77",
        "",
        None,
        "pipes " * 5_000,
    ]
    df = table(
        "id int, text string, other int",
        [(n, text, n * 2 or None) for n, text in enumerate(texts)],
    )
    assert_same_rows(
        tokens.with_normalized_words(df, "id", "text", lexicon).drop("text"),
        [
            (0, None, ["pipe", "is", "verry", "dry", "lota"]),
            (1, 2, ["isn", "t", "caf"]),
            (5, 10, ["pipe"] * 5_000),
        ],
    )


def test_small_lexicon_avoids_shuffle_and_tokenizes_once(spark, lexicon):
    df = spark.range(10).selectExpr("id", "cast(id as string) as text")
    plan = get_physical_plan(tokens.with_content_words(df, "id", "text", lexicon))
    assert "Exchange" not in plan and plan.count("regexp_extract_all") == 1


def test_empty_lexicon_leaves_tokens_unchanged(table):
    words_df = tokens.with_normalized_words(
        table("id int, text string", [(1, "The pipes")]),
        "id",
        "text",
        table(LEXICON_SCHEMA, []),
    )
    assert words_df.first().words == ["the", "pipes"]


def test_token_ids_reserve_zero_for_padding(table, every_way):
    documents = table(
        "id int, words array<string>",
        [(1, ["b", "a", "rare", "c", "b"]), (2, ["a", "c"]), (3, ["seldom"])],
    )
    vocabulary = tokens.fit_vocabulary(documents, min_count=2)
    assert_same_rows(vocabulary, [("a", 3, 2), ("b", 1, 2), ("c", 2, 2)])
    assert_same_rows(
        tokens.with_token_ids(documents, "id", vocabulary, 3),
        [(1, 4, [3, 2, 1]), (2, 2, [0, 3, 2])],
    )


def test_pretrained_vectors_preserve_order_and_duplicates(table, lexicon, every_way):
    documents = table(
        "id int, words array<string>", [(1, ["pipes", "pipe", "pipes"]), (2, ["odd"])]
    )
    assert_same_rows(
        tokens.with_word_vectors(documents, "id", lexicon),
        [(1, [[1.0, 2.0]] * 2, 1), (2, [], 1)],
    )


def test_contexts_respect_window_and_document_boundaries(table):
    documents = table("words array<string>", [(["a", "b", "c", "d"],), (["e"],)])
    assert_same_rows(
        count_contexts(documents, 2).filter("term in ('a', 'd', 'e')"),
        [("a", ">b", 1.0), ("a", ">c", 0.5), ("d", "<c", 1.0), ("d", "<b", 0.5)],
    )


def test_words_in_similar_contexts_have_similar_vectors(table):
    slots = [
        ["small", "minor", "large"],
        ["leak", "fire", "crack"],
        ["in", "near"],
        ["kitchen", "attic", "hall"],
    ]
    documents = table(
        "words array<string>",
        [(list(words),) for words in itertools.product(*slots)] + [(["alone"],)],
    )
    rows = fit_word_vectors(documents).collect()
    vectors = {row.term: np.array(row.embedding) for row in rows}
    assert {
        row.term: row.n_occurrences for row in rows if row.term in ("alone", "in")
    } == {"alone": 1, "in": 27}
    assert all(
        vector.shape == (100,) and np.linalg.norm(vector) == pytest.approx(1)
        for vector in vectors.values()
    )
    assert (
        vectors["minor"] @ vectors["small"]
        > 0.9
        > 0.5
        > vectors["minor"] @ vectors["kitchen"]
    )
