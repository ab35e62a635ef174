"""Tests for hyperparameter search using a cheap synthetic loss function."""

from __future__ import annotations

import math
import random
import statistics

from tablewright.models.search import (
    NETWORK_SPACE,
    Evaluation,
    Uniform,
    build_network_params,
    suggest_params,
    search,
    make_trial_logger,
)

SEARCH_SPACE = {"x": Uniform(0, 10), "kind": ["good", "bad", "broken"]}


def evaluate(wave):
    losses = [
        abs(params["x"] - 7) + {"good": 0, "bad": 5, "broken": math.nan}[params["kind"]]
        for params in wave
    ]
    return reversed(
        list(enumerate(Evaluation(loss, None, {"score": -loss}) for loss in losses))
    )


def test_later_trials_improve_and_nan_loss_ranks_last():
    trials = []
    best = search(SEARCH_SPACE, evaluate, 60, wave_size=10, log=trials.append)
    losses = [trial.loss for trial in sorted(trials)]
    assert [trial.number for trial in sorted(trials)] == list(range(1, 61))
    assert best.loss == min(losses) < 0.2 and math.inf in losses
    assert statistics.median(losses[-20:]) < statistics.median(losses[:10]) / 2
    assert search(SEARCH_SPACE, evaluate, 60, wave_size=10) == best


def test_trial_log_is_readable_as_dataframe(spark, out):
    best = search(SEARCH_SPACE, evaluate, 7, log=make_trial_logger(spark, out))
    log_df = spark.read.json(out)
    assert (
        log_df.count() == 7
        and log_df.filter("status = 'ok'").orderBy("loss").first().score == -best.loss
    )


def test_suggested_network_params_stay_within_search_space():
    rng = random.Random(0)
    suggestions = [
        build_network_params(suggest_params(NETWORK_SPACE, [], rng)) for _ in range(200)
    ]
    assert {len(params.hidden) for params in suggestions} == {1, 2}
    assert {units for params in suggestions for units in params.hidden} == {
        32,
        64,
        128,
        256,
        512,
    }
    assert all(
        0.25 <= rate <= 0.75 for params in suggestions for rate in params.dropout
    )
