"""Tests for the fuzzy join, checked against brute-force scoring of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tablewright.operators import fuzzy_join
from tablewright.operators.fuzzy_join import find_candidate_pairs, match_targets
from tablewright.sources.store import load_table
from tests.support.fuzzy import expected_score
from tests.support.plans import get_physical_plan
from tests.support.tables import assert_same_rows


def brute_force_fuzzy_join(
    values: list[str], targets: dict[str, int], cutoff: int, limit: int
) -> list[tuple]:
    """Compute the expected matches by scoring every pair. `values` must be ordered by row key."""
    counts, rows, best_matches = Counter(values), [], {}
    for target in targets:
        scores = {value: expected_score(value, target) for value in counts}
        matches = [
            value
            for value in sorted(counts, key=lambda x: -scores[x])
            if scores[value] > cutoff
        ]
        rows += [
            (target, value, counts[value], scores[value], rank)
            for rank, value in enumerate(matches[:limit], 1)
        ]
    for row in sorted(rows, key=lambda row: (-row[3], -targets[row[0]], row[0])):
        best_matches.setdefault(row[1], row)
    return [(*row, best_matches[row[1]] == row) for row in rows]


@pytest.mark.parametrize("cutoff, limit", [(60, 500), (25, 500), (80, 3)])
def test_matches_brute_force_across_cutoffs_and_string_lengths(
    table, as_if_large, cutoff, limit
):
    rng = random.Random(cutoff)
    names = [
        "".join(rng.choices("abcdefg  ", k=rng.choice([1, 2, 3, 5, 8, 12, 70])))
        for _ in range(25)
    ]
    sampled_names = rng.choices(names, k=400)
    noisy_names = [
        "".join(rng.choice([c] * 6 + ["", c.upper(), c + "x", "éy", "-"]) for c in name)
        for name in sampled_names
    ]
    targets = {name: len(name) % 3 for name in [*names, "水"]}
    df = table("id int, value string", enumerate([*noisy_names, "水", None]))
    matches_df = match_targets(
        df,
        "value",
        "id",
        table("target string, weight int", targets.items()),
        cutoff,
        limit,
    )
    assert_same_rows(
        matches_df, brute_force_fuzzy_join(noisy_names, targets, cutoff, limit)
    )


def test_unrelated_words_produce_few_candidate_pairs(table):
    rng = random.Random(0)
    words = [
        ("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(6, 14))),)
        for _ in range(1_200)
    ]
    candidates_df = find_candidate_pairs(
        table("a string", words[:1_000]), table("b string", words[1_000:]), 60
    )
    plan = get_physical_plan(candidates_df)
    assert (
        candidates_df.count() < 1_000
        and "Cartesian" not in plan
        and "NestedLoop" not in plan
    )


def test_candidate_pairs_equal_true_matches_for_small_alphabet(table, monkeypatch):
    monkeypatch.setattr(fuzzy_join, "TEXTS_PER_SIDE", 4, raising=False)
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcd", k=rng.choice([8, 9, 16, 17, 32, 33, 64, 65])))
        for _ in range(120)
    ]
    matches = {
        (a, b) for a in words[:70] for b in words[70:] if expected_score(a, b) > 60
    }
    candidates_df = find_candidate_pairs(
        table("a string", zip(words[:70])), table("b string", zip(words[70:])), 60
    )
    assert len(matches) > 100
    assert_same_rows(candidates_df, sorted(matches))
