"""Per-task NumPy kernels for a feed-forward network: forward pass, backpropagation and mini-batch updates."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np

from tablewright.errors import InputError
from tablewright.functions.randomness import DEFAULT_SEED
from tablewright.models.inputs import Inputs

# NumPy converts Python scalars on every call, which costs more than the arithmetic itself for small batches.
_ZERO, _HALF, _ONE = (np.array(value, np.float32) for value in (0, 0.5, 1))
# Maps each name to (activation function, derivative in terms of the activation's output).
ACTIVATIONS = {
    "relu": (lambda z: np.maximum(z, _ZERO), lambda a: a > _ZERO),
    "sigmoid": (lambda z: _HALF + _HALF * np.tanh(_HALF * z), lambda a: a * (_ONE - a)),
    "tanh": (np.tanh, lambda a: _ONE - a * a),
}
LEARNING_RATES = {"sgd": 0.02, "rmsprop": 0.003, "adam": 0.005, "nadam": 0.005}
MOMENTUM_DECAY, SQUARE_DECAY = 0.9, 0.99
MAX_GRADIENT_NORM = 10.0
# Layers with a larger fan-in get a proportionally smaller learning rate, so one base rate suits every width.
BASE_WIDTH = 64
# Up to this many embedding rows per id in the batch, accumulate gradients densely to avoid sorting the ids.
MAX_SUMMED_ROWS_PER_ID = 2
# Approximate number of dropout mask values to sample per RNG call.
DRAWN_AT_ONCE = 16_384


@dataclass(frozen=True)
class NetworkParams:
    """Network architecture and training hyperparameters.

    Each epoch's model is the average of the per-task weights, and its loss is evaluated every epoch. Tasks synchronise
    to that average every `epochs_per_sync` epochs. Training stops early `patience` epochs after the best epoch.
    """

    hidden: Sequence[int] = (64,)
    dropout: Sequence[float] = (0.25,)
    activation: str = "relu"
    optimizer: str = "adam"
    learning_rate: float | None = None
    batch_size: int = 128
    l1: float = 0.0
    l2: float = 0.0
    balance_classes: bool = False
    max_epochs: int = 500
    patience: int = 10
    epochs_per_sync: int = 1
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.activation not in ACTIVATIONS or self.optimizer not in LEARNING_RATES:
            raise InputError(
                f"unknown activation or optimizer: {self.activation}, {self.optimizer}"
            )
        if not self.hidden or len(self.dropout) != len(self.hidden):
            raise InputError(
                "a network needs at least one hidden layer, and one dropout rate for each"
            )


class Examples(NamedTuple):
    """Training examples. Single-column `targets` use squared loss; one-hot `targets` use cross-entropy."""

    inputs: Inputs
    targets: np.ndarray
    weights: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Examples:
        """Return the examples at the given row indices or slice."""
        return Examples(self.inputs.take(rows), self.targets[rows], self.weights[rows])


# One scaled dropout mask of shape (rows, units) per hidden layer, or None for a layer without dropout.
Masks = list[np.ndarray | None]


class ForwardCache(NamedTuple):
    """Forward-pass values cached for backpropagation: layer inputs, activations, dropout masks and embeddings."""

    layer_inputs: list[np.ndarray]
    activations: list[np.ndarray]
    dropout_masks: Masks
    table_rows: np.ndarray | None


class Layers:
    """Views into a flat weight vector: a weight matrix and bias per layer, plus an embedding table of levels and words.

    Each id's embedding is scaled by a learned per-position gain and added to the first layer's pre-activation.
    For categorical levels this is equivalent to one-hot encoding, at a cost independent of cardinality; for words,
    the gains encode word order. Bag-of-words embeddings are pooled without gains.
    """

    def __init__(self, flat: np.ndarray, sizes: Sequence[int], n_positions: int):
        shapes = self.dense_shapes(sizes, n_positions)
        end_offsets = np.cumsum([np.prod(shape) for shape in shapes])
        *segments, table = np.split(flat, end_offsets)
        *arrays, self.gains = (
            segment.reshape(shape) for segment, shape in zip(segments, shapes)
        )
        self.matrices = arrays[::2]
        self.biases = arrays[1::2]
        self.dense = flat[: end_offsets[-1]]
        self.table = table.reshape(-1, sizes[1])

    @staticmethod
    def dense_shapes(sizes: Sequence[int], n_positions: int) -> list[tuple[int, ...]]:
        """Return the shapes of all parameters except the embedding table, in storage order."""
        return [shape for pair in pairwise(sizes) for shape in (pair, pair[1:])] + [
            (n_positions, sizes[1])
        ]

    @classmethod
    def initial_weights(
        cls, sizes: Sequence[int], n_positions: int, n_ids: int, seed: int
    ) -> np.ndarray:
        """Return Glorot-uniform matrices, unit gains and zero embeddings, so an untrained level has no effect."""
        n_weights = (
            sum(np.prod(shape) for shape in cls.dense_shapes(sizes, n_positions))
            + n_ids * sizes[1]
        )
        flat = np.zeros(n_weights, np.float32)
        rng = np.random.default_rng(seed)
        layers = cls(flat, sizes, n_positions)
        for matrix in layers.matrices:
            matrix[:] = rng.uniform(-1, 1, matrix.shape) * np.sqrt(
                6 / sum(matrix.shape)
            )
        layers.biases[0][:] = 0.01
        layers.gains[:] = 1
        return flat

    def batches(self, inputs: Inputs, bounds: Sequence[int]) -> Iterator[Inputs]:
        """Yield one batch per pair of consecutive bounds, in the format that `forward` and `backward` expect."""
        return (inputs.take(slice(*pair)) for pair in pairwise(bounds))

    def forward(
        self,
        inputs: Inputs,
        params: NetworkParams,
        rng: np.random.Generator | None = None,
        masks: Masks | None = None,
    ) -> tuple[np.ndarray, ForwardCache]:
        """Return the raw outputs and the cache for `backward`. Dropout applies only if `rng` or `masks` is given."""
        masks = masks or next(_iter_dropout_masks([len(inputs.values)], params, rng))
        activation_fn, _ = ACTIVATIONS[params.activation]
        pre_activation = inputs.values @ self.matrices[0]
        pre_activation += self.biases[0]
        cache = ForwardCache(
            [inputs.values], [], masks, self._add_table(pre_activation, inputs)
        )
        for matrix, bias, mask in zip(self.matrices[1:], self.biases[1:], masks):
            activation = activation_fn(pre_activation)
            cache.activations.append(activation)
            cache.layer_inputs.append(activation if mask is None else activation * mask)
            pre_activation = cache.layer_inputs[-1] @ matrix
            pre_activation += bias
        return pre_activation, cache

    def _add_table(
        self, pre_activation: np.ndarray, inputs: Inputs
    ) -> np.ndarray | None:
        embeddings = self.table.take(inputs.ids, 0) if inputs.ids.shape[1] else None
        if embeddings is not None:
            pre_activation += np.einsum("npw,pw->nw", embeddings, self.gains)
        if inputs.bags:
            rows, pooling_weights = inputs.bags.shares()
            pre_activation += _sum_by_group(
                rows,
                self.table.take(inputs.bags.ids, 0) * pooling_weights,
                len(pre_activation),
            )
        return embeddings

    def backward(
        self,
        inputs: Inputs,
        params: NetworkParams,
        cache: ForwardCache,
        error: np.ndarray,
        gradient: Layers,
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Write dense gradients to `gradient`. Return the batch's unique ids and their embedding gradients, if any."""
        _, derivative_fn = ACTIVATIONS[params.activation]
        for layer in reversed(range(len(self.matrices))):
            cache.layer_inputs[layer].T.dot(error, gradient.matrices[layer])
            np.add.reduce(error, out=gradient.biases[layer])
            _add_regularization(gradient.matrices[layer], self.matrices[layer], params)
            if layer:
                error = error.dot(self.matrices[layer].T)
                error *= derivative_fn(cache.activations[layer - 1])
                if cache.dropout_masks[layer - 1] is not None:
                    error *= cache.dropout_masks[layer - 1]
        if len(self.table) == 0:
            return None
        unique_ids, row_gradients = self._table_gradient(inputs, cache, error, gradient)
        if params.l1 or params.l2:
            _add_regularization(row_gradients, self.table.take(unique_ids, 0), params)
        return unique_ids, row_gradients

    @cached_property
    def _summed_cells(self) -> tuple[type, np.ndarray]:
        """The dtype for accumulating embedding gradients, and each embedding row's flat indices in the accumulator."""
        dtype, n_cells = (
            (float, self.table.size)
            if self.table.shape[1] % 2
            else (complex, self.table.size // 2)
        )
        return dtype, np.arange(n_cells).reshape(len(self.table), -1)

    def _table_gradient(
        self, inputs: Inputs, cache: ForwardCache, error: np.ndarray, gradient: Layers
    ) -> tuple[np.ndarray, np.ndarray]:
        """Write the gain gradients to `gradient`. Return the batch's unique ids and the summed gradient for each."""
        if cache.table_rows is not None:
            np.einsum("npw,nw->pw", cache.table_rows, error, out=gradient.gains)
        if (
            not inputs.bags
            and len(self.table) <= MAX_SUMMED_ROWS_PER_ID * inputs.ids.size
        ):
            ids = inputs.ids.ravel()
            sums = np.zeros(self.table.shape)
            errors = error.repeat(len(self.gains), 0).reshape(len(error), -1)
            errors *= self.gains.ravel()
            # For even widths, view adjacent units as one complex number to accumulate two at a time.
            dtype, flat_indices = self._summed_cells
            np.add.at(
                sums.ravel().view(dtype),
                flat_indices.take(ids, 0).ravel(),
                errors.astype(float).ravel().view(dtype),
            )
            counts = np.bincount(ids)
            counts[0] = 0
            (unique_ids,) = counts.nonzero()
            return unique_ids, sums.take(unique_ids, 0).astype(error.dtype)
        row_indices, positions = np.nonzero(inputs.ids)
        ids = inputs.ids[row_indices, positions]
        errors = error.take(row_indices, 0) * self.gains.take(positions, 0)
        if inputs.bags:
            rows, pooling_weights = inputs.bags.shares()
            ids = np.append(ids, inputs.bags.ids)
            errors = np.vstack([errors, error.take(rows, 0) * pooling_weights])
        unique_ids, inverse_indices = np.unique(ids, return_inverse=True)
        return unique_ids, _sum_by_group(inverse_indices, errors, len(unique_ids))


def _iter_dropout_masks(
    batch_sizes: list[int], params: NetworkParams, rng: np.random.Generator | None
) -> Iterator[Masks]:
    """Yield the dropout masks for each batch. Sampling in chunks gives the same values in far fewer RNG calls."""
    layers = list(zip(params.hidden, params.dropout))
    n_units = sum(units for units, rate in layers if rate)
    if rng is None or not n_units:
        yield from repeat([None] * len(layers), len(batch_sizes))
        return
    batches_per_chunk = math.ceil(DRAWN_AT_ONCE / max(1, batch_sizes[0] * n_units))
    for chunk_start in range(0, len(batch_sizes), batches_per_chunk):
        sizes = batch_sizes[chunk_start : chunk_start + batches_per_chunk]
        end = 0
        samples = rng.random(sum(sizes) * n_units, np.float32)
        masks_by_rate = {
            rate: (samples >= rate) * np.float32(1 / (1 - rate))
            for rate in set(params.dropout)
            if rate
        }
        for size in sizes:
            masks = []
            for units, rate in layers:
                start, end = end, end + size * units * bool(rate)
                masks.append(
                    masks_by_rate[rate][start:end].reshape(size, units)
                    if rate
                    else None
                )
            yield masks


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    width = rows.shape[1]
    flat_indices = (group_ids[:, None] * width + np.arange(width)).ravel()
    return (
        np.bincount(flat_indices, rows.ravel(), n_groups * width)
        .reshape(-1, width)
        .astype(rows.dtype)
    )


def _add_regularization(
    gradient: np.ndarray, weights: np.ndarray, params: NetworkParams
) -> None:
    if params.l1 or params.l2:
        gradient += params.l1 * np.sign(weights) + 2 * params.l2 * weights


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    exp_scores = np.exp(scores - np.maximum.reduce(scores.T.copy())[:, None])
    exp_scores /= np.add.reduce(exp_scores, axis=1, keepdims=True)
    return exp_scores


def compute_step_direction(
    optimizer: str,
    gradient: np.ndarray,
    momentum: np.ndarray,
    second_moment: np.ndarray,
    step: int,
) -> np.ndarray:
    """Return the optimiser's step before learning-rate scaling. Updates `momentum` and `second_moment` in place."""
    if optimizer == "sgd":
        momentum *= MOMENTUM_DECAY
        norm = math.sqrt(np.vdot(gradient, gradient))
        momentum += (
            gradient
            if norm <= MAX_GRADIENT_NORM
            else gradient * (MAX_GRADIENT_NORM / norm)
        )
        return momentum
    scratch = gradient * gradient
    scratch -= second_moment
    scratch *= 1 - SQUARE_DECAY
    second_moment += scratch
    direction = gradient
    bias_correction = math.sqrt(1 - SQUARE_DECAY**step)
    if optimizer != "rmsprop":
        momentum += (1 - MOMENTUM_DECAY) * (gradient - momentum)
        direction = (
            momentum
            if optimizer == "adam"
            else MOMENTUM_DECAY * momentum + (1 - MOMENTUM_DECAY) * gradient
        )
        bias_correction /= 1 - MOMENTUM_DECAY**step
    np.sqrt(second_moment, scratch)
    scratch += 1e-7
    return np.divide(direction * bias_correction, scratch, scratch)


def _iter_mini_batches(
    layers: Layers,
    examples: Examples,
    params: NetworkParams,
    epochs: range,
    rng: np.random.Generator,
) -> Iterator[tuple[int, Inputs, np.ndarray, np.ndarray, Masks]]:
    """Shuffle the examples each epoch and yield mini-batches of near-equal size. Step numbers continue across epochs.

    Each item is (step, inputs, targets, column vector of sample weights divided by the batch size, dropout masks).
    """
    n_rows = len(examples.targets)
    n_batches = math.ceil(n_rows / params.batch_size)
    bounds = [n_rows * batch // n_batches for batch in range(n_batches + 1)]
    sizes = np.diff(bounds)
    for epoch in epochs:
        shuffled_inputs, targets, weights = examples.take(rng.permutation(n_rows))
        loss_weights = (weights / sizes.repeat(sizes).astype(weights.dtype))[:, None]
        epoch_masks = _iter_dropout_masks(sizes.tolist(), params, rng)
        batches = zip(
            map(slice, bounds, bounds[1:]),
            layers.batches(shuffled_inputs, bounds),
            epoch_masks,
        )
        for step, (rows, inputs, masks) in enumerate(batches, epoch * n_batches + 1):
            yield step, inputs, targets[rows], loss_weights[rows], masks


def descend(
    state: np.ndarray,
    sizes: Sequence[int],
    params: NetworkParams,
    examples: Examples,
    epochs: range,
    rng: np.random.Generator,
    arithmetic: type[Layers] = Layers,
) -> None:
    """Run mini-batch gradient descent in place on `state`, whose rows are the weights, momentum and second moment."""
    n_positions = examples.inputs.ids.shape[1]
    optimizer = params.optimizer
    layers, momentum, second_moment = (
        arithmetic(row, sizes, n_positions) for row in state
    )
    gradient = Layers(np.zeros_like(layers.dense), sizes, n_positions)
    base_lr = params.learning_rate or LEARNING_RATES[optimizer]
    learning_rates = Layers(np.full_like(layers.dense, base_lr), sizes, n_positions)
    for matrix in learning_rates.matrices:
        matrix *= BASE_WIDTH / max(len(matrix), BASE_WIDTH)

    # View each embedding row as a single item, which is much faster to write back than individual elements.
    row_dtype = np.dtype((np.void, sizes[1] * state.itemsize))
    weight_rows, momentum_rows, second_moment_rows = (
        part.table.ravel().view(row_dtype) for part in (layers, momentum, second_moment)
    )

    for step, inputs, targets, loss_weights, masks in _iter_mini_batches(
        layers, examples, params, epochs, rng
    ):
        outputs, cache = layers.forward(inputs, params, masks=masks)
        error = (
            (softmax(outputs) if sizes[-1] > 1 else outputs) - targets
        ) * loss_weights
        embedding_gradient = layers.backward(inputs, params, cache, error, gradient)
        layers.dense -= learning_rates.dense * compute_step_direction(
            optimizer, gradient.dense, momentum.dense, second_moment.dense, step
        )
        if embedding_gradient:
            # Sparse update: touch only the embedding rows in this batch, and only the moments this optimiser tracks.
            unique_ids, row_gradients = embedding_gradient
            weights = layers.table.take(unique_ids, 0)
            momenta = (
                None if optimizer == "rmsprop" else momentum.table.take(unique_ids, 0)
            )
            second_moments = (
                None if optimizer == "sgd" else second_moment.table.take(unique_ids, 0)
            )
            weights -= base_lr * compute_step_direction(
                optimizer, row_gradients, momenta, second_moments, step
            )
            for rows, updated in (
                (weight_rows, weights),
                (momentum_rows, momenta),
                (second_moment_rows, second_moments),
            ):
                if updated is not None:
                    rows.put(unique_ids, updated.view(row_dtype))
        if step % 100 == 0:
            # Flush tiny moving averages to zero before they decay into subnormal floats, which are very slow.
            for moving_average in (momentum.dense, second_moment.dense):
                moving_average[np.abs(moving_average) < 1e-20] = 0
