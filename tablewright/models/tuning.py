"""Cross-validation of any MLlib estimator with a custom metric."""

from __future__ import annotations

import statistics
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat

from tablewright.functions.columns import column
from tablewright.operators.evaluation import accuracy
from tablewright.operators.reshaping import union_by_name
from tablewright.runtime.reuse import DEFAULT_PARALLEL_JOBS, run_concurrently
from tablewright.runtime.workspace import settle

Key = TypeVar("Key")


@dataclass(frozen=True)
class Metric:
    """An aggregate over the label and prediction columns, and whether larger values are better."""

    aggregate: Callable[[Column, Column], Column]
    larger_is_better: bool = True

    def best(self, scores: Mapping[Key, float | None]) -> Key:
        """Return the key with the best score. Ties go to the first key, and null scores rank last."""
        valid_scores = {
            key: score for key, score in scores.items() if score is not None
        }
        select_best = max if self.larger_is_better else min
        return select_best(
            valid_scores, key=valid_scores.get, default=next(iter(scores))
        )


# In single-label classification, every micro-averaged F-score equals accuracy.
MICRO_F_SCORE = Metric(accuracy)


class MetricEvaluator(Evaluator):
    """An adapter that evaluates a `Metric` on the `label` and `prediction` columns for MLlib's tuning classes."""

    def __init__(self, metric: Metric):
        super().__init__()
        self.metric = metric

    def _evaluate(self, dataset: DataFrame) -> float:
        return dataset.agg(
            self.metric.aggregate(col("label"), col("prediction"))
        ).first()[0]

    def isLargerBetter(self) -> bool:
        """Return whether larger metric values are better."""
        return self.metric.larger_is_better


def cross_validate(
    df: DataFrame,
    estimator: Estimator,
    metric: Metric,
    n_folds: int,
    param_grid: Mapping[Param, Sequence] | None = None,
) -> CrossValidatorModel:
    """Run a cross-validated grid search using the `fold` column, and refit with the best parameters.

    If the estimator is a pipeline, all of its stages, including scaling, are fitted within each fold.
    """
    grid_builder = ParamGridBuilder()
    for param, values in (param_grid or {}).items():
        grid_builder.addGrid(param, list(values))
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid_builder.build(),
        evaluator=MetricEvaluator(metric),
        numFolds=n_folds,
        foldCol="fold",
        parallelism=DEFAULT_PARALLEL_JOBS,
    )
    return validator.fit(df)


@dataclass(frozen=True)
class ModelSelection:
    """Out-of-fold predictions (`key, fold, held_out`) and fold scores for each candidate, plus the best model."""

    predictions: DataFrame
    fold_scores: list[list[float]]
    best: int
    model: Model


def select_model(
    df: DataFrame,
    key: str,
    label: str,
    estimator: Estimator,
    param_maps: Sequence[Mapping[Param, Any]],
    metric: Metric,
    n_folds: int,
) -> ModelSelection:
    """Cross-validate each param map using the `fold` column, and refit the best (the first on ties) on all rows.

    The scores match `cross_validate`, but folds are fitted concurrently and out-of-fold predictions are retained.
    """

    def predict_fold(fold: int) -> DataFrame:
        holdout_df = df.filter(col("fold") == fold).withColumn("held_out", array())
        for _, model in sorted(
            estimator.fitMultiple(df.filter(col("fold") != fold), param_maps)
        ):
            appended = concat("held_out", array("prediction"))
            holdout_df = (
                model.transform(holdout_df)
                .withColumn("held_out", appended)
                .select(*map(column, holdout_df.columns))
            )
        return settle(holdout_df.select(column(key), column(label), "fold", "held_out"))

    predictions = union_by_name(
        run_concurrently(df.sparkSession, predict_fold, range(n_folds))
    )
    indices = range(len(param_maps))
    scores_expr = array(
        *(metric.aggregate(column(label), col("held_out")[i]) for i in indices)
    )
    scores_by_fold = [
        scores
        for _, scores in sorted(predictions.groupBy("fold").agg(scores_expr).collect())
    ]
    fold_scores = [list(scores) for scores in zip(*scores_by_fold)]
    best_index = metric.best({i: statistics.fmean(fold_scores[i]) for i in indices})
    return ModelSelection(
        predictions.drop(label),
        fold_scores,
        best_index,
        estimator.fit(df, param_maps[best_index]),
    )
