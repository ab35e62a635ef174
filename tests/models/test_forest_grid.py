"""Test grid search over random forests of unlimited depth."""

from __future__ import annotations

import numpy as np

from tablewright.models import forest_grid
from tablewright.models.forest_grid import (
    UNLIMITED_DEPTH,
    ForestGridPoint,
    cross_validate_forests,
)
from tablewright.models.trees import growth
from tablewright.models.tuning import MICRO_F_SCORE
from tests.support.trees import make_sparse_df


def test_deep_forests_share_trees_and_match_standalone_scores(spark, monkeypatch):
    monkeypatch.setattr(forest_grid, "RandomForestClassifier", None)
    matrix = np.random.default_rng(0).normal(size=(600, 5))
    df = make_sparse_df(
        spark,
        matrix,
        label=np.digitize(matrix[:, 0] + matrix[:, 1], [-1, 1]),
        fold=np.arange(600) % 2,
    )
    small_forest = ForestGridPoint(1, 2, UNLIMITED_DEPTH)
    large_forest = ForestGridPoint(9, 2, UNLIMITED_DEPTH)
    scores = cross_validate_forests(df, 2, [small_forest, large_forest], MICRO_F_SCORE)
    assert scores[large_forest] > max(0.8, scores[small_forest])
    monkeypatch.setattr(growth, "MAX_COLLECTED_BYTES", 0)
    assert cross_validate_forests(df, 2, [small_forest], MICRO_F_SCORE) == {
        small_forest: scores[small_forest]
    }
