"""Tests for strong correlations among one-hot and numeric features, checked against the full correlation matrix."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tablewright.operators.encoding import FeatureLayout
from tablewright.operators.sparse_correlations import (
    flag_correlated_slots,
    strong_pairs,
)
from tests.support.plans import get_physical_plan
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize("threshold", [0.8, 0.2])
def test_pruning_retains_all_correlated_pairs(table, as_if_large, threshold):
    rng, n = np.random.default_rng(0), 400
    city = rng.zipf(1.5, n).clip(max=60)
    side = rng.choice(["left", "right", "", None], n, p=[0.6, 0.36, 0.02, 0.02])
    pdf = pd.DataFrame(
        {
            "x": np.where(
                rng.random(n) < 0.2,
                math.nan,
                1e6 + (side == "left") + 0.2 * rng.normal(size=n),
            ),
            "y": -5.0 * (city == 3) + 0.1 * rng.normal(size=n),
            "z": np.where(side == "left", 1.0, 0.0),
            "flat": 0.1,
            "city": city.astype(str),
            "zip": np.where(rng.random(n) < 0.1, 0, city).astype(str),
            "side": side,
            "nearly": np.where(city == 7, "few", "most"),
            "always": "same",
        }
    )
    numeric_cols = list(pdf.columns[:4])
    categorical_cols = list(pdf.columns[4:])
    df = table(
        ", ".join(
            f"{name} {'double' if name in numeric_cols else 'string'}" for name in pdf
        ),
        pdf.values,
    )
    corr_matrix = (
        pd.get_dummies(pdf.assign(flat=0.0), columns=categorical_cols).corr().to_numpy()
    )
    expected = [
        (a, b, corr_matrix[a, b])
        for a, b in np.argwhere(np.triu(np.abs(corr_matrix) >= threshold, 1)).tolist()
    ]
    assert len(expected) > 20 and min(r for *_, r in expected) < -0.9
    assert_same_rows(
        strong_pairs(
            df, FeatureLayout.fit(df, numeric_cols, categorical_cols), threshold
        ),
        expected,
    )


def test_high_cardinality_indicators_avoid_cross_join(spark):
    df = spark.range(40_000).selectExpr(
        "string(id div 2) as city", "string(if(id < 1000, id div 2, id)) as zip"
    )
    layout = FeatureLayout.fit(df, [], ["city", "zip"])
    plan = get_physical_plan(strong_pairs(df, layout, 0.8))
    features_df = flag_correlated_slots(df, layout)
    assert (
        layout.width == 59_500 and "Cartesian" not in plan and "NestedLoop" not in plan
    )
    dropped_df = features_df.where("dropped").select(
        "feature", "n_partners", "partner", "correlation"
    )
    assert_same_rows(
        dropped_df, [(f"zip_{n}", 1, f"city_{n}", 1.0) for n in range(500)]
    )
    pruned_layout = layout.only(features_df.where("not dropped"))
    assert pruned_layout.n_levels == {"city": 20_000, "zip": 39_000}
    assert pruned_layout.encode(df).selectExpr(
        "count_if(size(slots) = 1)", "max(array_max(slots))"
    ).first() == (1_000, 58_999)
