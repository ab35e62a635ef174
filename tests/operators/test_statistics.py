"""Tests for distributions, profiles and evaluation metrics on edge cases, including undefined results."""

from __future__ import annotations

import math
import random
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import correlations, distributions, evaluation
from tests.support.tables import assert_same_rows


def test_correlations_handle_large_offsets_and_constant_subsets(table):
    rng = random.Random(3)
    rows = [
        (
            1e9 + (x := rng.random()),
            1e9 - 2 * x,
            5.0 if n % 2 else float(n),
            0.1 * n if n % 2 else None,
            None,
        )
        for n in range(300)
    ]
    df = table(
        "x double, y double, mixed double, odd double, none double", rows
    ).repartition(4)
    trends = {
        row[:2]: row
        for row in correlations.compute_pairwise_trends(df, df.columns).collect()
    }
    assert len(trends) == 20
    assert (trends["x", "y"].correlation, trends["x", "y"].slope) == pytest.approx(
        (-1, -2), abs=1e-5
    )
    assert trends["mixed", "odd"][2:] == (150, None, None, None, None)
    assert trends["odd", "mixed"][2:] == (150, None, None, 0.0, pytest.approx(5.0))
    assert trends["x", "none"][2:] == (0, None, None, None, None)


def test_feature_correlated_with_earlier_dropped_feature_is_also_dropped(table):
    rng = np.random.default_rng(1)
    a, b, c = np.cumsum(
        rng.normal(size=(3, 2_000)) * [[1], [0.65], [0.75]], axis=0
    ).tolist()
    df = table("a double, b double, c double", zip(a, b, c))
    assert np.corrcoef(a, c)[0, 1] < 0.8
    result_df = correlations.flag_correlated_features(df, df.columns).select(
        "feature", "partner", "dropped"
    )
    assert_same_rows(
        result_df, [("a", None, False), ("b", "a", True), ("c", "b", True)]
    )


def test_normal_fit_matches_pandas(table):
    amounts = pd.Series([0.0] * 40 + [-3.0] + [1.2**n for n in range(60)])
    normal = NormalDist(amounts.mean(), amounts.std(ddof=0))
    moments = (normal.mean, normal.stdev, float(amounts.skew()))
    expected = [
        (p, float(amounts.quantile(p / 100)), normal.inv_cdf(p / 100), *moments)
        for p in range(1, 100)
    ]
    assert_same_rows(
        distributions.fit_normal_distribution(
            table("x double", zip([*amounts, None, math.inf])), "x"
        ),
        expected,
    )


def test_auc_equals_fraction_of_concordant_pairs(table, as_if_large):
    rng = random.Random(5)
    rows = [
        ("both", rng.randint(0, 1), rng.randint(0, 20) / 20) for _ in range(300)
    ] + [("only_ones", 1, 0.5)]
    positives, negatives = (
        [p for name, actual, p in rows if name == "both" and actual == label]
        for label in (1, 0)
    )
    expected = (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )
    metrics_df = evaluation.compute_binary_metrics(
        table("g string, y int, p double", rows), "y", "p", ["g"]
    )
    assert_same_rows(
        metrics_df.select("g", "auc"), [("both", expected), ("only_ones", None)]
    )


def test_undefined_regression_metrics_are_null(table):
    df = table(
        "split_name string, y int, p double",
        [("valid", -1, 0.0), ("valid", 1, 0.0), ("test", 2, 3.0)],
    )
    metrics_df = evaluation.compute_regression_metrics(df, "y", "p").select(
        "split_name", "percent_error", "r_squared", "baseline_mse"
    )
    assert_same_rows(
        metrics_df, [("valid", None, 0.0, None), ("test", 50.0, None, None)]
    )
