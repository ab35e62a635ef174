"""Train feed-forward networks on a DataFrame, with early stopping.

MLlib has no neural network regressor, and its multilayer perceptron supports neither dropout nor class weights. Any
number of networks can be trained together here, so hyperparameter trials, cross-validation folds or the subsets of a
feature sweep all share each pass over the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat

from tablewright.errors import InputError, LimitError
from tablewright.functions.classes import class_index
from tablewright.functions.columns import ColumnOrName, finite_or_null
from tablewright.functions.randomness import DEFAULT_SEED, draw
from tablewright.models.counted_layers import select_layers_class
from tablewright.models.indicator_layers import IndicatorBatch
from tablewright.models.inputs import Features, FeatureSpace
from tablewright.models.layers import NetworkParams
from tablewright.models.moments import Moments, compute_moments
from tablewright.models.network import Network
from tablewright.models.shards import (
    Objective,
    RoundResult,
    MetricSums,
    TrainingRound,
    estimate_collected_bytes,
    initial_state,
    pack_shards,
    training_passes,
)
from tablewright.models.stored_states import StoredStates, stored_passes
from tablewright.operators.splitting import SPLIT, TRAIN, VALID
from tablewright.runtime.reuse import cached
from tablewright.runtime.sizing import MAX_MODEL_BYTES, shard_count

# Limit on the weights and optimiser state broadcast in one pass. Networks that don't fit are deferred to a later pass.
MAX_BROADCAST_BYTES = 512 << 20
# If the state copies for all shards exceed this size, the states are kept in the cluster between passes.
MAX_TRAVELLING_BYTES = 32 << 20
# Smaller states also move to the cluster before one fit collects more than this to the driver in total.
MAX_COLLECTED_BYTES = 32 << 20


@dataclass(frozen=True)
class Candidate:
    """A network to train, with its encoded features (None for all), training parts and early stopping parts.

    If `stop_on` has no rows, early stopping uses the training loss.
    """

    params: NetworkParams
    features: Sequence[str] | None = None
    train_on: Sequence = (TRAIN,)
    stop_on: Sequence = (VALID,)


class PartScore(NamedTuple):
    """A network's metrics on one part. The loss is the mean squared error in label units, or weighted cross-entropy."""

    n_rows: int
    loss: float
    n_right: int

    @property
    def accuracy(self) -> float:
        """Fraction of correct predictions, or NaN if there are no rows."""
        return self.n_right / self.n_rows if self.n_rows else math.nan


class EpochResult(NamedTuple):
    """The scores on every part after an epoch, and the best epoch so far."""

    number: int
    scores: dict
    best_number: int


class FittedNetwork(NamedTuple):
    """A network with the weights of its best epoch, that epoch's scores by part, and the full training history."""

    network: Network
    scores: dict
    history: list[EpochResult]


class EarlyStopping:
    """Tracks the loss across epochs. The best epoch is the earliest with the lowest loss, and NaN counts as highest."""

    def __init__(self, params: NetworkParams):
        self.params = params
        self.best_epoch, self.best_loss = 0, math.inf
        self.is_over = False

    def record(self, epoch: int, loss: float) -> None:
        """Record an epoch's loss and check whether training should stop."""
        if loss < self.best_loss or not self.best_epoch:
            self.best_epoch, self.best_loss = epoch, loss
        is_patience_exhausted = epoch - self.best_epoch >= self.params.patience
        self.is_over = (
            is_patience_exhausted or math.isnan(loss) or epoch >= self.params.max_epochs
        )


class _TrainingRun:
    """Mutable training state for one candidate."""

    def __init__(self, objective: Objective, parts: list, stop_parts: list[int]):
        self.objective = objective
        self.parts = parts
        self.stop_parts = stop_parts
        self.state = initial_state(objective.network)
        if (
            self.state[0].nbytes * (objective.network.params.epochs_per_sync + 2)
            > MAX_MODEL_BYTES
        ):
            raise LimitError(
                f"a network needs over {MAX_MODEL_BYTES} bytes; keep its levels in a table"
            )
        self.epoch = 0
        self.stopping = EarlyStopping(objective.network.params)
        self.history: list[EpochResult] = []
        self.best: FittedNetwork | None = None

    def turn(self) -> TrainingRound:
        params = self.objective.network.params
        return TrainingRound(
            self.state,
            range(
                self.epoch, min(self.epoch + params.epochs_per_sync, params.max_epochs)
            ),
        )

    @property
    def may_be_over(self) -> bool:
        """Whether the loss has plateaued and patience runs out unless one of several unevaluated epochs improves it."""
        best_epoch = self.stopping.best_epoch
        n_evaluated = len(self.history)
        return (
            best_epoch < n_evaluated < self.epoch - 1
            and self.epoch - best_epoch >= self.stopping.params.patience
        )

    def take(self, result: RoundResult) -> None:
        """Apply a round's result. Its metrics are for the input weights, which avoids a separate validation pass."""
        self.take_tallies(result.tallies)
        self.epoch = self.turn().epochs.stop
        self.state = result.state

    def take_tallies(self, epoch_metrics: Sequence[MetricSums]) -> None:
        """Record the evaluated epochs, then keep only the last epoch's weights and the optimiser state."""
        for epoch, (metrics, weights) in enumerate(
            zip(epoch_metrics, self.state), self.epoch - len(epoch_metrics) + 1
        ):
            if epoch > len(self.history) and not self.stopping.is_over:
                self._record(epoch, metrics, weights)
        self.state = self.state[-3:]

    def _record(self, epoch: int, tallies: MetricSums, weights: np.ndarray) -> None:
        monitored_parts = (
            self.stop_parts
            if tallies.n_rows[self.stop_parts].any()
            else self.objective.train_parts
        )
        self.stopping.record(epoch, _compute_score(tallies, monitored_parts).loss)
        scores = {
            part: _compute_score(tallies, [index])
            for index, part in enumerate(self.parts)
        }
        self.history.append(EpochResult(epoch, scores, self.stopping.best_epoch))
        if self.stopping.best_epoch == epoch:
            self.best = FittedNetwork(
                replace(self.objective.network, weights=weights.copy()),
                scores,
                self.history,
            )


def _compute_score(tallies: MetricSums, parts: Sequence[int]) -> PartScore:
    n_rows, weight, weighted_loss, n_correct = (
        float(by_part[parts].sum()) for by_part in tallies
    )
    return PartScore(
        int(n_rows), weighted_loss / weight if weight else math.nan, int(n_correct)
    )


def _compute_class_weights(
    class_frequencies: np.ndarray, params: NetworkParams
) -> np.ndarray:
    weights = np.ones(len(class_frequencies))
    if params.balance_classes:
        is_present = class_frequencies > 0
        weights[is_present] = 1 / (is_present.sum() * class_frequencies[is_present])
    return weights


@dataclass(frozen=True)
class Trainer:
    """Trains networks on encoded, labelled rows. Created by `network_trainer`."""

    space: FeatureSpace
    classes: Sequence | None
    parts: list
    moments: Moments
    blocks: DataFrame
    n_shards: int

    def fit(self, candidates: Sequence[Candidate]) -> list[FittedNetwork]:
        """Train each candidate until it meets its stopping criterion."""
        runs = [self._start(candidate) for candidate in candidates]
        if (
            sum(run.turn().n_bytes for run in runs) * self.n_shards
            <= MAX_TRAVELLING_BYTES
        ):
            self._fit_collected(runs)
        while rounds := _schedule_rounds(runs):
            self._fit_stored([runs[index] for index in rounds])
        return [run.best for run in runs]

    def _fit_collected(self, runs: Sequence[_TrainingRun]) -> None:
        """Average on the driver, which is fastest, until the runs finish or would exceed `MAX_COLLECTED_BYTES`."""
        collected_bytes = 0
        with training_passes(
            self.blocks, self.n_shards, len(self.parts), [run.objective for run in runs]
        ) as run_pass:
            while rounds := _schedule_rounds(runs):
                collected_bytes += estimate_collected_bytes(
                    self.n_shards, sum(round_.n_bytes for round_ in rounds.values())
                )
                if collected_bytes > MAX_COLLECTED_BYTES:
                    return
                # Only evaluate runs that may be about to stop, since any further epochs would be discarded.
                eval_only = {
                    index: TrainingRound(runs[index].state, range(0))
                    for index in rounds
                    if runs[index].may_be_over
                }
                for index, result in run_pass(rounds | eval_only).items():
                    if index in eval_only:
                        runs[index].take_tallies(result.tallies)
                    else:
                        runs[index].take(result)

    def _fit_stored(self, runs: Sequence[_TrainingRun]) -> None:
        """Train in the cluster. Runs track losses with zero-width states, and get their best weights at the end."""
        objectives = [run.objective for run in runs]
        state_bytes = max(run.turn().n_bytes for run in runs)
        states = StoredStates.of(
            self.blocks.sparkSession, [run.state if run.epoch else () for run in runs]
        )
        best = {}
        with stored_passes(
            self.blocks, self.n_shards, len(self.parts), objectives, state_bytes
        ) as run_pass:
            while epochs := {
                index: run.turn().epochs
                for index, run in enumerate(runs)
                if not run.stopping.is_over
            }:
                evaluated, states = states, run_pass(states, epochs)
                for index in epochs:
                    run, metrics = runs[index], states.tallies[index]
                    first_epoch = run.epoch - len(metrics) + 1
                    run.take(
                        RoundResult(
                            metrics, np.zeros((len(epochs[index]) + 2, 0), np.float32)
                        )
                    )
                    if run.stopping.best_epoch >= first_epoch:
                        best[index] = evaluated, run.stopping.best_epoch - first_epoch
        for index, (evaluated, row) in best.items():
            fitted = runs[index].best
            runs[index].best = fitted._replace(
                network=replace(fitted.network, weights=evaluated.weights(index, row))
            )

    def label_mean(self, part: str) -> float:
        """Return the mean label for one part of a regression dataset."""
        return float(self.moments.mean[self.parts.index(part), -1])

    def _start(self, candidate: Candidate) -> _TrainingRun:
        return _TrainingRun(
            self._objective(candidate),
            self.parts,
            [self.parts.index(part) for part in candidate.stop_on],
        )

    def _objective(self, candidate: Candidate) -> Objective:
        """Build a candidate's objective, computing scaling and class weights from its training parts only."""
        train_parts = [self.parts.index(part) for part in candidate.train_on]
        if not _part_sizes(self.moments)[train_parts].any():
            raise InputError("there are no labelled rows to train on")
        mean, stddev = self.moments.pooled(train_parts)
        scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)
        n_numeric = len(self.space.features.numeric)
        is_selected, id_mask = self.space.masks(candidate.features)
        network = Network(
            self.space,
            candidate.params,
            self.classes,
            label_center=float(mean[n_numeric]),
            label_scale=float(stddev[n_numeric]) or 1.0,
            center=mean[:n_numeric],
            scale=scale[:n_numeric] * is_selected,
            id_mask=id_mask,
        )
        class_weights = (
            _compute_class_weights(mean[n_numeric:], candidate.params)
            if self.classes
            else None
        )
        rows_per_shard = _part_sizes(self.moments).sum() / self.n_shards
        indicators = IndicatorBatch.of(self.space, network.sizes, rows_per_shard)
        layers_class = select_layers_class(self.space, candidate.params, rows_per_shard)
        return Objective(
            network,
            train_parts,
            class_weights,
            indicators,
            layers_class,
            scale[:n_numeric],
        )


def _schedule_rounds(runs: Sequence[_TrainingRun]) -> dict[int, TrainingRound]:
    """Return the next round for the first unfinished run, and for as many others as fit in one broadcast."""
    pending = [
        (index, run.turn())
        for index, run in enumerate(runs)
        if not run.stopping.is_over
    ]
    n_within_limit = sum(
        size <= MAX_BROADCAST_BYTES
        for size in accumulate(round_.n_bytes for _, round_ in pending)
    )
    return dict(pending[: max(1, n_within_limit)])


def _compute_part_moments(
    rows: DataFrame, n_parts: int, n_numeric: int, classes: Sequence | None
) -> Moments:
    """Compute per-part moments of each numeric feature, followed by those of each class indicator or of the label."""
    label = col("label")
    targets = (
        [(label == index).cast("double") for index in range(len(classes))]
        if classes
        else [label]
    )
    values = concat("numbers", array(*targets))
    return compute_moments(
        rows, col("part"), values, (n_parts, n_numeric + len(targets))
    )


def _part_sizes(moments: Moments) -> np.ndarray:
    return moments.count[:, -1]


def prepare_training_rows(
    df: DataFrame,
    key: ColumnOrName,
    label: ColumnOrName,
    features: Features,
    classes: Sequence | None,
    part: str,
    parts: Sequence,
) -> tuple[DataFrame, Moments]:
    """Return the labelled rows in `parts` with columns `draw, part, label, numbers, texts`, and their moments."""
    rows = df.select(
        draw(key, DEFAULT_SEED, "shards").alias("draw"),
        class_index(part, parts).alias("part"),
        (
            class_index(label, classes).cast("double")
            if classes
            else finite_or_null(label)
        ).alias("label"),
        features.numbers().alias("numbers"),
        features.texts().alias("texts"),
    ).dropna(subset=["part", "label"])
    return rows, _compute_part_moments(rows, len(parts), len(features.numeric), classes)


@contextmanager
def network_trainer(
    df: DataFrame,
    key: ColumnOrName,
    label: ColumnOrName,
    space: FeatureSpace,
    classes: Sequence | None = None,
    part: str = SPLIT,
    parts: Sequence = (TRAIN, VALID),
) -> Iterator[Trainer]:
    """Encode the labelled rows whose `part` is in `parts`, and yield a `Trainer` that keeps them cached across fits."""
    rows, moments = prepare_training_rows(
        df, key, label, space.features, classes, part, parts
    )
    n_shards = shard_count(int(_part_sizes(moments).sum()))
    with cached(pack_shards(rows, space, n_shards)) as blocks:
        yield Trainer(space, classes, list(parts), moments, blocks, n_shards)


def cross_validate_network(
    df: DataFrame,
    key: str,
    label: str,
    space: FeatureSpace,
    classes: Sequence | None,
    n_folds: int,
    params: NetworkParams,
) -> list[PartScore]:
    """Return the held-out score for each `fold`. All the networks are trained in the same passes.

    To avoid leakage from the held-out fold, each network uses only its training folds for scaling and early stopping.
    """
    folds = range(n_folds)
    candidates = [
        Candidate(
            params, train_on=[other for other in folds if other != fold], stop_on=[]
        )
        for fold in folds
    ]
    with network_trainer(
        df, key, label, space, classes, part="fold", parts=folds
    ) as trainer:
        return [
            fitted.scores[fold] for fold, fitted in zip(folds, trainer.fit(candidates))
        ]
