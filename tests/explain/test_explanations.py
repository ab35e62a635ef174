"""Tests for explanation methods, using models with known behavior."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablewright.explain.ablation import ablate_feature_groups
from tablewright.explain.importance import build_importance_histogram, submodular_pick
from tablewright.explain.texts import explain_texts
from tablewright.models.custom import FunctionModel
from tablewright.models.words import BagOfWordsModel
from tests.support.tables import assert_same_rows

LINEAR_MODEL = FunctionModel(
    lambda df: 3 * df.x1 - 2 * df.x2 + 1.5 * (df.zone == "north"), ["x1", "x2", "zone"]
)


def test_text_explanations_identify_important_terms_at_any_text_length(table):
    model = BagOfWordsModel(
        0.0, table("term string, weight double", [("flood", 1.0), ("minor", -0.5)])
    )
    texts = {
        n: ["minor", "flood", "flood", *(f"filler{k}" for k in range(n))]
        for n in (0, 3, 20, 1_500)
    }
    documents = table(
        "id int, words array<string>", [*texts.items(), (-1, []), (-2, None)]
    )
    explanations = explain_texts(
        model.annotate(documents, "id"), "id", model.predictor()
    ).collect()
    assert {n: sum(row.id == n for row in explanations) for n in (*texts, -1, -2)} == {
        0: 2,
        3: 5,
        20: 6,
        1_500: 6,
        -1: 0,
        -2: 0,
    }
    for row in explanations:
        assert row.probability == pytest.approx(1 / (1 + np.exp(-1.5)))
        if row.position <= 2:
            term, margin = [("flood", -0.5), ("minor", 2.0)][row.position - 1]
            assert (row.term, row.probability_without) == (
                term,
                pytest.approx(1 / (1 + np.exp(-margin))),
            )
            assert np.sign(row.weight) == np.sign(
                row.probability - row.probability_without
            )


@pytest.mark.parametrize("n_words, n_variants", [(3_000, 5_000), (1_200, 1_000)])
def test_text_explanations_recover_all_weighted_terms_in_long_texts(
    table, n_words, n_variants
):
    term_weights = {f"word{n}": 0.5 * (-1) ** n for n in range(7, 1_100, 199)}
    model = BagOfWordsModel(
        0.0, table("term string, weight double", term_weights.items())
    )
    documents = table(
        "id int, words array<string>", [(1, [f"word{n}" for n in range(n_words)])]
    )
    explanations = explain_texts(
        model.annotate(documents, "id"), "id", model.predictor(), n_variants=n_variants
    )
    assert {row.term for row in explanations.collect()} == set(term_weights)


def test_ablation(table):
    model = FunctionModel(lambda df: (df.a + 2 * df.b) / 10, ["a", "b"], is_binary=True)
    ablated = ablate_feature_groups(
        table("id int, a int, b int", [(1, 1, 2), (2, 0, 1)]),
        "id",
        model,
        {"a": ["a"], "all": ["a", "b"]},
    )
    assert_same_rows(
        ablated.select("id", "zeroed", "outputs", col("ablated_outputs")[1]),
        [
            (1, "a", [0.5, 0.5], 0.4),
            (1, "all", [0.5, 0.5], 0.0),
            (2, "a", [0.8, 0.2], 0.2),
            (2, "all", [0.8, 0.2], 0.0),
        ],
    )


def test_submodular_pick_exhausts_candidates_and_breaks_ties_by_smallest_key(table):
    weights = table(
        "id int, feature string, weight double",
        [(3, "a", -4.0), (2, "b", 0.5), (1, "b", 0.5), (0, "a", 0.0)],
    )
    expected = [
        (1, 3, 1, 2.0, 2.0),
        (2, 1, 1, 1.0, 3.0),
        (3, 0, 0, 0.0, 3.0),
        (4, 2, 0, 0.0, 3.0),
    ]
    assert_same_rows(submodular_pick(weights, "id", 5), expected)


def test_histogram_is_empty_when_nonzero_importances_are_equal(table):
    assert build_importance_histogram(
        table("importance double", [(2.0,), (2.0,), (0.0,)])
    ).isEmpty()
