"""Cross-validating a grid of random forests.

A forest of limited depth is one MLlib fit per fold. Those of unlimited depth grow with their data, so they are grown in
tasks, all folds in the same passes, and shapes that differ only in their number of trees share the trees.
"""

from __future__ import annotations

import statistics
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.functions.randomness import DEFAULT_SEED
from tablewright.models.deep_trees import (
    bin_classification_rows,
    classify,
    get_num_features,
)
from tablewright.models.dense_inputs import with_feature_vector
from tablewright.models.forest import ForestParams, ForestPlan, classify_held_out
from tablewright.models.tuning import Metric, MetricEvaluator
from tablewright.runtime.reuse import cached, run_concurrently, together

UNLIMITED_DEPTH = 0
# The deepest tree that MLlib can grow.
MAX_DEPTH = 30


class ForestGridPoint(NamedTuple):
    """A point of the grid. `max_features` are tried per split, and a `max_depth` of 0 means unlimited."""

    n_trees: int
    max_features: int
    max_depth: int

    def learner(self) -> RandomForestClassifier:
        """The estimator of this shape."""
        return RandomForestClassifier(
            numTrees=self.n_trees,
            featureSubsetStrategy=str(self.max_features),
            maxDepth=MAX_DEPTH if self.max_depth == UNLIMITED_DEPTH else self.max_depth,
            seed=DEFAULT_SEED,
        )


def score_forest(
    train: DataFrame, held_out: DataFrame, shape: ForestGridPoint, metric: Metric
) -> float | None:
    """A forest's held-out score, on rows of `inputs` and a class index `label`."""
    if shape.max_depth == UNLIMITED_DEPTH:
        params = ForestParams(shape.n_trees, max_features=shape.max_features)
        return MetricEvaluator(metric).evaluate(classify(train, [held_out], params))
    # A copy leaves the training summary behind, which would otherwise be sent along to every task.
    forest = (
        shape.learner()
        .fit(with_feature_vector(train).select("features", "label"))
        .copy()
    )
    return MetricEvaluator(metric).evaluate(
        forest.transform(with_feature_vector(held_out))
    )


def cross_validate_forests(
    rows: DataFrame, n_folds: int, grid: Sequence[ForestGridPoint], metric: Metric
) -> dict[ForestGridPoint, float | None]:
    """Each shape's score, averaged over the rows' `fold` column."""

    def run(fit: tuple[ForestGridPoint, int]) -> float | None:
        shape, fold = fit
        is_held_out = col("fold") == fold
        return score_forest(
            rows.filter(~is_held_out), rows.filter(is_held_out), shape, metric
        )

    deep = {shape for shape in grid if shape.max_depth == UNLIMITED_DEPTH}
    fits = [
        (shape, fold) for shape in grid if shape not in deep for fold in range(n_folds)
    ]
    of_limited, of_deep = together(
        rows.sparkSession,
        lambda: dict(zip(fits, run_concurrently(rows.sparkSession, run, fits))),
        lambda: _score_unbounded_forests(rows, n_folds, deep, metric) if deep else {},
    )
    fold_scores = {shape: [] for shape in grid}
    for (shape, _), score in (of_limited | of_deep).items():
        if score is not None:
            fold_scores[shape].append(score)
    return {
        shape: statistics.fmean(scores) if scores else None
        for shape, scores in fold_scores.items()
    }


def _score_unbounded_forests(
    rows: DataFrame, n_folds: int, shapes: Collection[ForestGridPoint], metric: Metric
) -> dict[tuple[ForestGridPoint, int], float | None]:
    """The scores of forests of unlimited depth, by shape and fold."""
    binned = bin_classification_rows(rows, "fold")
    features = range(get_num_features(rows))
    folds = range(n_folds)
    scores = {}
    plans = [
        ForestPlan(features, [other for other in folds if other != fold], [fold])
        for fold in folds
    ]
    with cached(binned.shards):
        for max_features in {shape.max_features for shape in shapes}:
            by_size = {
                shape.n_trees: shape
                for shape in shapes
                if shape.max_features == max_features
            }
            params = ForestParams(max(by_size), max_features=max_features)
            predicted = classify_held_out(binned, plans, params, list(by_size)).groupBy(
                "n_trees", "forest"
            )
            measured = predicted.agg(metric.aggregate(col("label"), col("prediction")))
            scores |= {
                (by_size[n_trees], fold): score
                for n_trees, fold, score in measured.collect()
            }
    return scores
