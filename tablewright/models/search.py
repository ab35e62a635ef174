"""Seeded hyperparameter search. Each candidate is fitted on Spark, and later ones are sampled near the best so far."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tablewright.functions.randomness import DEFAULT_SEED
from tablewright.models.layers import NetworkParams
from tablewright.models.trainer import Candidate, FittedNetwork, Trainer
from tablewright.operators.splitting import VALID
from tablewright.sources.files import write_json

# Probability of sampling a hyperparameter at random instead of near its value in a top-quartile trial.
EXPLORATION_RATE = 0.25


class Uniform(NamedTuple):
    """A continuous uniform range. Any other sequence in a search space is treated as a list of discrete choices."""

    low: float
    high: float


class Evaluation(NamedTuple):
    """The result of fitting a candidate: its validation loss, the fitted model, and metrics to log."""

    loss: float
    model: Any
    measures: Mapping[str, Any]


class Trial(NamedTuple):
    """A numbered candidate with its `Evaluation`."""

    number: int
    params: dict[str, Any]
    loss: float
    model: Any
    measures: Mapping[str, Any]


# Fits a batch of candidates and yields (index, evaluation) for each as it completes.
EvaluateFn = Callable[[list[dict[str, Any]]], Iterable[tuple[int, Evaluation]]]
TrialLogger = Callable[[Trial], None]

# Default search space for automatic network tuning.
NETWORK_SPACE = {
    "n_layers": [1, 2],
    "first_units": [32, 64, 128, 256, 512],
    "second_units": [32, 64, 128, 256, 512],
    "first_dropout": Uniform(0.25, 0.75),
    "second_dropout": Uniform(0.25, 0.75),
    "batch_size": [16, 32, 64, 128],
    "optimizer": ["rmsprop", "adam", "nadam", "sgd"],
    "activation": ["relu", "sigmoid"],
    "patience": [10, 20, 30, 40, 50],
}
# Default training settings for network trials. Callers can override them.
NETWORK_SETTINGS = {"max_epochs": 500, "epochs_per_sync": 5}


def suggest_params(
    space: Mapping[str, Sequence], completed_trials: Sequence[Trial], rng: random.Random
) -> dict[str, Any]:
    """Sample the next trial's parameters: randomly at first, then mostly at or near those of the best trials."""
    top_trials = sorted(completed_trials, key=lambda trial: (trial.loss, trial.number))[
        : math.ceil(len(completed_trials) / 4)
    ]
    params = {}
    for name, options in space.items():
        is_range = isinstance(options, Uniform)
        if not top_trials or rng.random() < EXPLORATION_RATE:
            params[name] = rng.uniform(*options) if is_range else rng.choice(options)
            continue
        params[name] = rng.choice(top_trials).params[name]
        if is_range:
            radius = (options.high - options.low) / 5
            params[name] = rng.uniform(
                max(options.low, params[name] - radius),
                min(options.high, params[name] + radius),
            )
    return params


def search(
    space: Mapping[str, Sequence],
    evaluate: EvaluateFn,
    n_trials: int,
    wave_size: int = 4,
    seed: int = DEFAULT_SEED,
    log: TrialLogger | None = None,
) -> Trial:
    """Run `n_trials` in batches and return the lowest-loss trial. NaN ranks last, and ties go to the earlier trial."""
    rng = random.Random(seed)
    trials = []
    best_trial = None
    while len(trials) < n_trials:
        first_trial_number = len(trials) + 1
        param_batch = [
            suggest_params(space, trials, rng)
            for _ in range(min(wave_size, n_trials - len(trials)))
        ]
        for index, (loss, model, metrics) in evaluate(param_batch):
            comparable_loss = math.inf if math.isnan(loss) else loss
            trial = Trial(
                first_trial_number + index,
                param_batch[index],
                comparable_loss,
                model,
                metrics,
            )
            best_trial = min(
                best_trial or trial, trial, key=lambda t: (t.loss, t.number)
            )
            trials.append(trial._replace(model=None))
            if log:
                log(trial)
    return best_trial


def make_trial_logger(spark: SparkSession, log_dir: str) -> TrialLogger:
    """Return a logger that writes one file per completed trial, so `spark.read.json(log_dir)` works mid-search."""

    def log_trial(trial: Trial) -> None:
        entry = {"trial": trial.number, "params": trial.params, "status": "failed"}
        if math.isfinite(trial.loss):
            entry |= {"status": "ok", "loss": trial.loss, **trial.measures}
        write_json(spark, f"{log_dir}/trial-{trial.number:04d}.json", entry)

    return log_trial


def build_network_params(
    trial_params: Mapping[str, Any], **settings: Any
) -> NetworkParams:
    """Build `NetworkParams` from a sample of `NETWORK_SPACE`. Values in `settings` take precedence."""
    trial_params = dict(trial_params)
    n_layers = trial_params.pop("n_layers")
    layer_params = {
        "hidden": [trial_params.pop("first_units"), trial_params.pop("second_units")][
            :n_layers
        ],
        "dropout": [
            trial_params.pop("first_dropout"),
            trial_params.pop("second_dropout"),
        ][:n_layers],
    }
    return NetworkParams(
        **{**NETWORK_SETTINGS, **layer_params, **trial_params, **settings}
    )


def valid_loss(fitted: FittedNetwork) -> float:
    """Return the objective to minimise: validation RMSE for regressors, negative validation accuracy for classifiers."""
    score = fitted.scores[VALID]
    return -score.accuracy if fitted.network.classes else math.sqrt(score.loss)


def _to_evaluation(fitted: FittedNetwork) -> Evaluation:
    loss = valid_loss(fitted)
    return Evaluation(
        loss,
        fitted,
        {"valid_accuracy": -loss} if fitted.network.classes else {"valid_rmse": loss},
    )


def tune_network(
    trainer: Trainer,
    n_trials: int,
    features: Sequence[str] | None = None,
    space: Mapping[str, Sequence] = NETWORK_SPACE,
    seed: int = DEFAULT_SEED,
    log: TrialLogger | None = None,
    **settings: Any,
) -> FittedNetwork:
    """Return the best of `n_trials` networks. Trials in a batch share passes over the data, and no refit is needed."""

    def evaluate(param_batch: list[dict[str, Any]]) -> Iterable[tuple[int, Evaluation]]:
        fitted_networks = trainer.fit(
            [
                Candidate(build_network_params(params, seed=seed, **settings), features)
                for params in param_batch
            ]
        )
        return enumerate(map(_to_evaluation, fitted_networks))

    return search(space, evaluate, n_trials, seed=seed, log=log).model
