"""Tests for boundary values and ties in the prediction reports, checked against hand-computed results."""

from __future__ import annotations

import math

import pytest

from tablewright.operators.cohorts import (
    compare_level_rates,
    compare_term_rates,
    assign_prediction_cohorts,
)
from tablewright.operators.confidence import compute_abstention_curve
from tablewright.plans.claims.profiles import claim_amount_normal_fit
from tests.support.tables import assert_same_rows

PREDICTIONS_SCHEMA = "max_probability double, bin_distance int"


def test_prediction_on_cohort_boundary_is_excluded(table):
    predictions_df = table(
        PREDICTIONS_SCHEMA, [(0.29, 0), (0.3, 0), (0.5, 0), (0.7, 4), (0.71, 5)]
    )
    assert_same_rows(
        assign_prediction_cohorts(predictions_df).drop("bin_distance"),
        [
            (0.29, "clarity", "b"),
            (0.7, "correctness", "a"),
            (0.71, "clarity", "a"),
            (0.71, "correctness", "b"),
        ],
    )


def test_prediction_at_threshold_counts_as_abstention(table):
    curve_df = compute_abstention_curve(
        table(PREDICTIONS_SCHEMA, [(0.3, 0), (0.5, 0), (0.5, 1), (1.0, 2)]),
        [],
        [30, 50, 100],
    )
    assert_same_rows(
        curve_df,
        [(30, 3, 4, 75.0, 1 / 3), (50, 1, 4, 25.0, 0.0), (100, 0, 4, 0.0, None)],
    )


def test_single_cohort_level_has_null_ratio_and_null_levels_count_toward_cohort_size(
    table,
):
    levels_by_cohort = {
        "a": ["x", "x", "x", "x", "only"],
        "b": ["x", None, None, None, None],
    }
    rows = [
        ("clarity", cohort, level)
        for cohort, levels in levels_by_cohort.items()
        for level in levels
    ]
    rates_df = compare_level_rates(
        table("comparison string, cohort string, kind string", rows), ["kind"]
    )
    assert_same_rows(
        rates_df.select("level", "rate_a", "rate_b", "ratio", "leaning"),
        [("x", 800.0, 200.0, 4.0, "a"), ("only", 200.0, 0.0, None, None)],
    )


def test_terms_with_equal_ratios_are_ranked_by_name(table):
    rows = [
        ("clarity", "a", ["z"] * 2 + ["m"] * 6 + ["low", "alone"]),
        ("clarity", "b", ["z"] + ["m", "low"] * 3),
    ]
    rates_df = compare_term_rates(
        table("comparison string, cohort string, words array<string>", rows), n_terms=2
    )
    expected = [("a", 1, "m"), ("a", 2, "z"), ("b", 1, "low"), ("b", 2, "m")]
    assert_same_rows(rates_df.select("side", "position", "term"), expected)


def test_claim_amount_normal_fit_ignores_null_and_nan(spark, table, tmp_path):
    amounts = [(1.0,), (2.0,), (6.0,), (None,), (math.nan,)]
    table("estimate_total double", amounts).write.parquet(
        str(tmp_path / "claims.parquet")
    )
    points = claim_amount_normal_fit(spark, str(tmp_path)).orderBy("percent").collect()
    stddev = math.sqrt(14 / 3)
    assert len(points) == 99
    assert tuple(points[49]) == pytest.approx(
        (50, 2.0, 3.0, 3.0, stddev, 6 / stddev**3 * math.sqrt(6))
    )
