"""Tests that results are unchanged by task retries and cache eviction."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tablewright.models import trainer as trainer_module
from tablewright.models.inputs import Features, FeatureSpace
from tablewright.models.layers import NetworkParams
from tablewright.models.trainer import Candidate, network_trainer
from tablewright.operators.joins import join_skewed
from tablewright.operators.quantiles import compute_exact_quantiles
from tablewright.operators.splitting import holdout_split, with_stratified_folds
from tests.support.planted import NUMERIC_COLS
from tests.support.tables import assert_same_rows

JOBS = {
    "folds": lambda df: with_stratified_folds(df, "id", "kind", 5).select("id", "fold"),
    "split": lambda df: df.select("id", holdout_split(df, "id")),
    "quantiles": lambda df: compute_exact_quantiles(df, "y", range(11), 10, ["kind"]),
    "salted join": lambda df: join_skewed(
        df.select("id", "kind"), df.groupBy("kind").agg(F.max("y")), "kind"
    ),
}


@pytest.fixture
def unreliable(planted):
    """Return the synthetic table with one partition whose first task attempt fails after yielding its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise RuntimeError("this task is lost on purpose")

    return planted.repartition(4).mapInArrow(fail_first_attempt, planted.schema)


@pytest.mark.parametrize("job", JOBS)
def test_operators_are_unaffected_by_task_retries(
    planted, unreliable, as_if_large, job
):
    assert_same_rows(JOBS[job](unreliable), JOBS[job](planted))


def test_training_is_unaffected_by_task_retries_and_cache_eviction(
    spark, planted, unreliable, monkeypatch
):
    def fit_weights(df) -> np.ndarray:
        with network_trainer(
            df, "id", "y", FeatureSpace(Features(NUMERIC_COLS))
        ) as trainer:
            return trainer.fit([Candidate(NetworkParams(max_epochs=3))])[
                0
            ].network.weights

    expected_weights = fit_weights(planted)
    original_record = trainer_module.EarlyStopping.record

    def record_and_clear_cache(*args) -> None:
        original_record(*args)
        spark.catalog.clearCache()

    monkeypatch.setattr(trainer_module.EarlyStopping, "record", record_and_clear_cache)
    np.testing.assert_allclose(fit_weights(unreliable), expected_weights, atol=1e-5)
