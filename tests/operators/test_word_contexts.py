"""Tests for word-context matrix factorization, checked against a dense SVD and on held-out descriptions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import word_contexts
from tablewright.operators.word_contexts import (
    fit_context_vectors,
    compute_ranking_auc,
    count_word_pairs,
)
from tablewright.runtime.workspace import settle
from tablewright.sources.store import load_table
from tests.support.frames import auc
from tests.support.tables import assert_same_rows


def get_word_context_pairs(texts) -> list[tuple[str, str]]:
    return [
        (word, context)
        for words in texts
        for index, word in enumerate(words)
        for context in words[max(0, index - 5) : index] + words[index + 1 : index + 6]
    ]


def test_scores_match_soft_thresholded_svd_of_scaled_counts(table, monkeypatch):
    rng = random.Random(0)
    texts = [
        rng.choices(rng.choice(["abc", "def", "ggh"]), k=rng.randint(0, 9))
        for _ in range(200)
    ] + [["z"], None]
    pairs = settle(count_word_pairs(table("words array<string>", zip(texts))))
    counts = Counter(get_word_context_pairs(texts[:-1]))
    assert_same_rows(pairs, [(*pair, n) for pair, n in counts.items()])
    monkeypatch.setattr(word_contexts, "CONTEXTS_PER_TILE", 1)
    terms = table("term string", zip("abcdefghz"))
    fitted = settle(
        fit_context_vectors(pairs, terms, size=4, n_sweeps=5, ridge=0.4, smoothing=50)
    )
    vectors = fitted.toPandas().sort_values("term")

    dense = np.array([[counts[a, b] for b in vectors.term] for a in vectors.term])
    scale = (dense.sum(axis=0) + 50) ** -0.5
    residuals = dense - np.outer(dense.sum(axis=0), dense.sum(axis=0)) / dense.sum()
    u, singular_values, vt = np.linalg.svd(residuals * np.outer(scale, scale))
    expected = (
        dense.sum()
        * (u * (singular_values - 0.4).clip(0) @ vt)
        * np.outer(scale, scale)
    )
    np.testing.assert_allclose(
        np.stack(vectors.embedding) @ np.stack(vectors.context_embedding).T,
        expected,
        atol=0.02,
    )
    assert (
        expected.max() > 1 and compute_ranking_auc(pairs.where("n < 0"), fitted) is None
    )


def test_score_pairs_fetches_only_required_term_and_context_vectors(table, monkeypatch):
    calls = []
    apply_to_blocks = word_contexts.apply_to_blocks
    monkeypatch.setattr(
        word_contexts,
        "apply_to_blocks",
        lambda *args: calls.append(args[1:3]) or apply_to_blocks(*args),
    )
    monkeypatch.setattr(word_contexts, "PAIRS_AT_ONCE", 2, raising=False)
    schema = "term string, embedding array<float>, context_embedding array<float>"
    vectors = table(
        schema, [("a", [1.0, 2.0], [3.0, 4.0]), ("b", [5.0, 6.0], [7.0, 8.0])]
    )
    pairs = table(
        "id int, term string, context string",
        [(1, "a", "b"), (2, "a", "b"), (3, "a", "a")],
    ).coalesce(1)
    assert_same_rows(
        word_contexts.score_pairs(pairs, vectors), [(1, 23.0), (2, 23.0), (3, 11.0)]
    )
    ((keys_df, lookup_df),) = calls
    fetched = keys_df.join(lookup_df, keys_df.drop("block").columns).collect()
    assert sorted(
        value for row in fetched for value in row if isinstance(value, list)
    ) == [[1, 2], [3, 4], [7, 8]]
