"""Benchmark classifiers on the same train/test split."""

from __future__ import annotations

import math
import statistics
import time
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablewright.functions.classes import class_index
from tablewright.models.deep_trees import classify, get_num_features
from tablewright.models.dense_inputs import with_feature_vector
from tablewright.models.forest import ForestParams
from tablewright.operators.validation import check_classes
from tablewright.runtime.workspace import settle


class UnboundedTrees(NamedTuple):
    """Trees with no depth limit. An ensemble uses bootstrap sampling and tries sqrt(n_features) features per split."""

    n_trees: int

    def params(self, n_features: int) -> ForestParams:
        """Return the forest hyperparameters for the given number of features."""
        if self.n_trees == 1:
            return ForestParams(1, bootstrap=False)
        return ForestParams(self.n_trees, max_features=math.ceil(math.sqrt(n_features)))


LEARNERS: dict[str, Callable[[], Estimator | UnboundedTrees]] = {
    "gaussian_naive_bayes": lambda: NaiveBayes(modelType="gaussian"),
    "decision_tree": lambda: UnboundedTrees(n_trees=1),
    "random_forest": lambda: UnboundedTrees(n_trees=10),
}


class LearnerMetrics(NamedTuple):
    """Evaluation metrics. `test_f_half` is the F0.5 score, macro-averaged over the classes in the test set."""

    n_train: int
    n_test: int
    train_accuracy: float | None
    test_accuracy: float | None
    test_f_half: float | None


class LearnerResult(NamedTuple):
    """A learner's metrics and timings. Unbounded trees predict during training, so that counts as fit time."""

    quality: LearnerMetrics
    fit_seconds: float
    predict_seconds: float


def _fit_classifier(
    learner: Estimator, train_df: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Fit the learner and return a function that adds the `predicted` column.

    Classes are reindexed within `train_df` because MLlib requires contiguous class indices.
    """
    classes = check_classes(train_df, "label")
    if len(classes) == 1:
        return lambda df: df.withColumn("predicted", lit(classes[0]))
    indexed_df = with_feature_vector(train_df).select(
        "features", class_index("label", classes).alias("label")
    )
    # Copying drops the training summary, which would otherwise be serialized with every task.
    model = learner.fit(indexed_df).copy()
    predicted = lit(classes)[col("prediction").cast("int")]
    return lambda df: model.transform(with_feature_vector(df)).withColumn(
        "predicted", predicted
    )


def _predictions(
    learner: Estimator | UnboundedTrees, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Fit a learner and return `is_test, label, predicted` for both the training and test rows."""
    if isinstance(learner, UnboundedTrees):
        predictions_df = classify(
            train_df, [train_df, test_df], learner.params(get_num_features(train_df))
        )
        return settle(predictions_df).selectExpr(
            "table = 1 as is_test", "label", "int(prediction) as predicted"
        )
    predict = _fit_classifier(learner, train_df)
    tagged_train_df = with_feature_vector(train_df).select(
        "features", "label", lit(False).alias("is_test")
    )
    return predict(
        tagged_train_df.union(
            with_feature_vector(test_df).select("features", "label", lit(True))
        )
    )


def _accuracy(confusion: Counter) -> float | None:
    n_correct = sum(
        n for (actual, predicted), n in confusion.items() if actual == predicted
    )
    return n_correct / confusion.total() if confusion else None


def _macro_f_score(confusion: Counter, beta: float) -> float | None:
    support, n_predicted = Counter(), Counter()
    for (actual, predicted), n in confusion.items():
        support[actual] += n
        n_predicted[predicted] += n
    scores = [
        (1 + beta**2) * confusion[label, label] / (beta**2 * n + n_predicted[label])
        for label, n in support.items()
    ]
    return statistics.fmean(scores) if scores else None


def evaluate_learner(
    learner: Estimator | UnboundedTrees, train_df: DataFrame, test_df: DataFrame
) -> LearnerResult:
    """Fit a classifier for `label` and evaluate it on the training and test sets in a single pass."""
    started_at = time.perf_counter()
    scored_df = _predictions(learner, train_df, test_df)
    fitted_at = time.perf_counter()

    train_confusion = Counter()
    test_confusion = Counter()
    for is_test, actual, predicted, n in (
        scored_df.groupBy("is_test", "label", "predicted").count().collect()
    ):
        (test_confusion if is_test else train_confusion)[actual, predicted] = n
    metrics = LearnerMetrics(
        n_train=train_confusion.total(),
        n_test=test_confusion.total(),
        train_accuracy=_accuracy(train_confusion),
        test_accuracy=_accuracy(test_confusion),
        test_f_half=_macro_f_score(test_confusion, beta=0.5),
    )
    return LearnerResult(
        metrics,
        fit_seconds=fitted_at - started_at,
        predict_seconds=time.perf_counter() - fitted_at,
    )
