"""A one-hot implementation of `layers`, optimized for large shards with low-cardinality categorical features.

A single multiplication by an indicator matrix replaces the per-id embedding lookups. Networks of the same shape, or
shards of one network, are stacked and updated together. Batches, dropout masks and update rules match `layers.descend`.
Only the summation order differs, and it does not depend on which networks are stacked.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np

from tablewright.models.inputs import FeatureSpace
from tablewright.models.layers import (
    ACTIVATIONS,
    BASE_WIDTH,
    LEARNING_RATES,
    MAX_GRADIENT_NORM,
    MOMENTUM_DECAY,
    SQUARE_DECAY,
    Examples,
    Layers,
    Masks,
    NetworkParams,
)

# On smaller shards, task startup overhead dominates compute time.
MIN_SHARD_ROWS = 10_000
# Matrix multiplication cost scales with the total id count, lookup cost only with the number of categorical features.
MAX_IDS_PER_PLACE = 32
# Approximate number of rows prepared per chunk of a shard, small enough to stay in the CPU cache.
ROWS_AT_ONCE = 1_024
EVAL_BATCH_SIZE = 256
WORD_BITS = 32
SCALED_EPSILON = np.array(1e-7 / math.sqrt(1 - SQUARE_DECAY), np.float32)


class IndicatorBatch(NamedTuple):
    """Dense row layout: numeric features, a constant 1 for the bias, and one indicator column per id.

    `places` maps each id to the index of its categorical feature.
    """

    sizes: tuple[int, ...]
    n_places: int
    places: tuple[int, ...]

    @classmethod
    def of(
        cls, space: FeatureSpace, sizes: Sequence[int], rows_per_shard: float
    ) -> IndicatorBatch | None:
        """Build the layout, or return None if it gives no speedup or there are tokens, which have no fixed position."""
        n_places = len(space.features.categorical)
        if (
            space.features.sequence
            or rows_per_shard < MIN_SHARD_ROWS
            or space.n_ids - 1 > MAX_IDS_PER_PLACE * n_places
        ):
            return None
        feature_indices = [
            index for index, levels in enumerate(space.levels.values()) for _ in levels
        ]
        return cls(tuple(sizes), n_places, (0, *feature_indices) if n_places else ())

    @property
    def first_id(self) -> int:
        """The column index of id 0, which represents a missing value. This column is always zero."""
        return self.sizes[0] + 1

    @property
    def width(self) -> int:
        """The number of columns."""
        return self.first_id + len(self.places)

    @property
    def n_words(self) -> int:
        """The number of 32-bit words in a bitmask with one bit per column, or 0 if there are no ids."""
        return math.ceil(self.width / WORD_BITS) if self.places else 0

    def packed(self, examples: Examples) -> np.ndarray:
        """Pack each example into one uint32 row, so that a single read fetches it.

        A row holds the numeric features, a constant 1, the id bitmask, the targets and the sample weight.
        """
        (values, ids, _), targets, weights = examples
        id_bits = np.packbits(
            np.eye(len(self.places), WORD_BITS * self.n_words, self.first_id, bool),
            axis=1,
        )
        id_bits[:1], bitmasks = 0, np.zeros((len(ids), self.n_words), np.uint32)
        for feature_ids in ids.T:
            bitmasks |= id_bits.view(np.uint32).take(feature_ids, 0)
        blocks = (
            values,
            np.ones((len(ids), 1), np.float32),
            bitmasks,
            targets,
            weights[:, None],
        )
        return np.hstack([block.view(np.uint32) for block in blocks])

    def written_out(self, batches: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each batch of `packed` rows along the first axis in dense form, reusing one output buffer."""
        values = batches[..., : self.first_id].view(np.float32)
        if not self.places:
            yield from values
            return
        bitmasks = (
            batches[..., self.first_id : self.first_id + self.n_words]
            .copy()
            .view(np.uint8)
        )
        buffer = np.empty((*batches.shape[1:-1], WORD_BITS * self.n_words), np.float32)
        flat = buffer.ravel()
        numeric = buffer[..., : self.first_id]
        rows = buffer[..., : self.width]
        for batch_values, batch_bitmasks in zip(values, bitmasks):
            flat[...], numeric[...] = np.unpackbits(batch_bitmasks), batch_values
            yield rows

    def storage_order(self, n_weights: int) -> np.ndarray:
        """Return the index of each `_StackedWeights` weight in the `Layers` weight vector."""
        indices = Layers(np.arange(n_weights), self.sizes, self.n_places)
        dense = [
            array for pair in zip(indices.matrices, indices.biases) for array in pair
        ]
        return np.concatenate(
            [*dense[:2], indices.table, *dense[2:], indices.gains], axis=None
        )

    def raw_outputs(
        self,
        weights: np.ndarray,
        params: NetworkParams,
        rows: np.ndarray,
        column_mask: np.ndarray,
    ) -> np.ndarray:
        """Compute the `Layers.forward` outputs for each row of `weights`, indexed by that row, output and `packed` row.

        Only the columns selected by `column_mask` contribute.
        """
        activate, _ = ACTIVATIONS[params.activation]
        stacked = _StackedWeights(
            np.empty(weights.size, np.float32), self, (len(weights),)
        )
        stacked.flat[stacked.cells()] = weights
        stacked.table *= stacked.gains[:, list(self.places)]
        stacked.first *= column_mask[:, None]
        first = np.concatenate(stacked.first.mT)
        upper = [(matrix.mT.copy(), bias.mT) for matrix, bias in stacked.upper]
        batches = np.resize(
            rows,
            (math.ceil(len(rows) / EVAL_BATCH_SIZE), EVAL_BATCH_SIZE, rows.shape[1]),
        )
        outputs = np.empty(
            (len(weights), self.sizes[-1], *batches.shape[:2]), np.float32
        )
        # NumPy compares against an array of zeros several times faster than against a scalar zero.
        zeros = [
            np.zeros((len(weights), units, EVAL_BATCH_SIZE), np.float32)
            for units in params.hidden
        ]
        for batch_index, dense_batch in enumerate(self.written_out(batches)):
            x = (first @ dense_batch.T).reshape(zeros[0].shape)
            for (matrix, bias), layer_zeros in zip(upper, zeros):
                x = (
                    np.maximum(x, layer_zeros, out=x)
                    if params.activation == "relu"
                    else activate(x)
                )
                x = matrix @ x
                x += bias
            outputs[:, :, batch_index] = x
        return outputs.reshape(*outputs.shape[:2], -1)[..., : len(rows)]

    def descend(
        self,
        states: np.ndarray,
        params: NetworkParams,
        rows: Sequence[np.ndarray],
        column_mask: np.ndarray,
        epoch: int,
        rngs: Sequence[np.random.Generator],
    ) -> None:
        """Train for one epoch, updating `states` (in `layers.descend` format, indexed by group and network) in place.

        Networks in a group share their `packed` rows and RNG. Each uses only the columns selected by `column_mask`.
        """
        optimizer = _StackedOptimizer(states, self, params, column_mask)
        n_batches = np.array(
            [math.ceil(len(shard) / params.batch_size) for shard in rows]
        )
        chunk_iterators = [
            _padded_batches(shard, params, n_batches.max(), rng)
            for shard, rng in zip(rows, rngs)
        ]
        steps_done = 0
        final_steps = set(n_batches.tolist())
        for chunks in zip(*chunk_iterators):
            batches, row_scales, *masks = (
                np.stack(arrays, 1)[:, :, None] for arrays in zip(*chunks)
            )
            bitmasks, targets, weights = np.split(
                batches[..., self.first_id :].mT.copy(), [self.n_words, -1], -2
            )
            steps = zip(
                self.written_out(batches),
                optimizer.column_kinds(bitmasks),
                targets.view(np.float32).copy(),
                row_scales[..., None, :] * weights.view(np.float32),
                _bias_corrections(
                    params,
                    epoch * n_batches
                    + steps_done
                    + 1
                    + np.arange(len(batches))[:, None],
                ),
                zip(
                    *(masks.pop(0) if rate else repeat(None) for rate in params.dropout)
                ),
            )
            for (
                dense_batch,
                kinds,
                batch_targets,
                loss_weights,
                bias_correction,
                dropout_masks,
            ) in steps:
                optimizer.find_gradient(
                    dense_batch, batch_targets, loss_weights, dropout_masks
                )
                optimizer.move(kinds, bias_correction)
                steps_done += 1
                if steps_done % 100 == 0:
                    # Flush tiny moving averages to zero before they become subnormal floats, which are very slow.
                    optimizer.state[1:] *= np.abs(optimizer.state[1:]) >= 1e-20
                if steps_done in final_steps:
                    states[n_batches == steps_done] = optimizer.states()[
                        n_batches == steps_done
                    ]


def _padded_batches(
    rows: np.ndarray, params: NetworkParams, n_steps: int, rng: np.random.Generator
) -> Iterator:
    """Yield chunks of shuffled batches, padded with zero-weight rows, as rows, per-row loss scales and dropout masks."""
    n_rows = len(rows)
    positions = np.arange(params.batch_size)
    n_batches = math.ceil(n_rows / params.batch_size)
    chunk_size = math.ceil(ROWS_AT_ONCE / params.batch_size)
    bounds = np.minimum(n_rows * np.arange(n_steps + 1) // n_batches, n_rows)
    starts, sizes = bounds[:-1], np.diff(bounds)
    # Pad by repeating the batch's first row, so that padding introduces no new ids.
    is_valid = positions < sizes[:, None]
    order = rng.permutation(n_rows).take(
        starts[:, None] + positions * is_valid, mode="clip"
    )
    row_scales = is_valid / np.maximum(sizes[:, None], 1).astype(np.float32)
    dropout_widths = [
        units for units, rate in zip(params.hidden, params.dropout) if rate
    ]
    # A uniform sample is the top 24 bits of one half of a raw 64-bit draw. Comparing the halves avoids converting them.
    bit_generator = rng.bit_generator
    n_units = sum(dropout_widths)
    draws = np.array(
        [bit_generator.state["uinteger"]] * bit_generator.state["has_uint32"], np.uint32
    )
    thresholds = [
        math.ceil(np.float32(rate) * 2**24) << 8 for rate in params.dropout if rate
    ]
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, n_steps, chunk_size)
    ):
        n_draws = sizes[chunk].sum() * n_units
        offsets = (starts[chunk] - starts[chunk.start]) * n_units
        raw = bit_generator.random_raw(
            (n_draws + params.batch_size * n_units - len(draws) + 1) // 2
        )
        draws = np.concatenate([draws, raw.view(np.uint32)])
        arrays = [rows.take(order[chunk], 0), row_scales[chunk]]
        for units, threshold in zip(dropout_widths, thresholds):
            shape = len(draws) - params.batch_size * units + 1, params.batch_size, units
            arrays.append(
                np.ndarray(shape, bool, draws >= threshold, strides=(1, units, 1))[
                    offsets
                ]
            )
            offsets = offsets + sizes[chunk] * units
        draws = draws[n_draws:]
        yield arrays


def _bias_corrections(
    params: NetworkParams, steps: np.ndarray
) -> Iterable[np.ndarray | None]:
    """Return the moving-average bias correction factors for each row of `steps`, or None per row if all are 1."""
    if params.optimizer == "sgd":
        return repeat(None)
    factors = np.sqrt(1 - SQUARE_DECAY**steps) / (
        1 if params.optimizer == "rmsprop" else 1 - MOMENTUM_DECAY**steps
    )
    factors = factors.astype(np.float32)[..., None, None, None]
    return repeat(None) if (factors == 1).all() else factors


class _StackedWeights:
    """Views into the flat weight buffer of several networks, which are stacked within each array in `pieces`.

    The `first` matrix includes its bias and the embedding table as extra rows. `upper` holds a (matrix, bias) pair for
    each later layer.
    """

    def __init__(
        self, flat: np.ndarray, layout: IndicatorBatch, stack_shape: tuple[int, ...]
    ):
        sizes = layout.sizes
        self.flat = flat
        self.layout = layout
        self.together = stack_shape
        upper = [
            shape for pair in pairwise(sizes[1:]) for shape in (pair, (1, pair[1]))
        ]
        shapes = [
            (*stack_shape, *shape)
            for shape in [(layout.width, sizes[1]), *upper, (layout.n_places, sizes[1])]
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.pieces = [
            block.reshape(shape) for block, shape in zip(np.split(flat, ends), shapes)
        ]
        self.first, *arrays, self.gains = self.pieces
        self.upper = list(zip(arrays[::2], arrays[1::2]))
        self.numbers, self.bias, self.table = np.split(
            self.first, [sizes[0], layout.first_id], -2
        )

    def cells(self) -> np.ndarray:
        """Return the indices into `flat` of each network's weights, in `Layers` order."""
        index_views = _StackedWeights(
            np.arange(len(self.flat)), self.layout, self.together
        )
        indices = np.concatenate(
            [block.reshape(*self.together, -1) for block in index_views.pieces], -1
        )
        return indices[..., np.argsort(self.layout.storage_order(indices.shape[-1]))]


class _StackedOptimizer:
    """Optimizer state for stacked networks, with buffers that are reused across steps.

    The layers use the weights multiplied by `factors`, which holds the gains and the inverted dropout scaling. Both
    moving averages are stored as decayed sums. Embedding rows that a batch does not use get decay factors of 1 and a
    learning rate of 0.
    """

    def __init__(
        self,
        states: np.ndarray,
        layout: IndicatorBatch,
        params: NetworkParams,
        column_mask: np.ndarray,
    ):
        self.layout = layout
        self.params = params
        optimizer = params.optimizer
        stack_shape = states.shape[:-2]
        lr, units = params.learning_rate or LEARNING_RATES[optimizer], layout.sizes[1]
        if optimizer != "sgd":
            lr *= (1 if optimizer == "rmsprop" else 1 - MOMENTUM_DECAY) / math.sqrt(
                1 - SQUARE_DECAY
            )
        # Append two constant gain rows: ones for the non-id columns, and zeros for the masked-out columns.
        buffer = np.zeros((3, states.size // 3 + 2 * units), np.float32)
        self.state, self.read, buffer[0, -2 * units : -units] = (
            buffer[:, : -2 * units],
            column_mask,
            1,
        )
        self.weights, self.momentum, self.square = (
            _StackedWeights(self.state[0], layout, stack_shape),
            *self.state[1:],
        )
        self.cells = self.weights.cells()
        self.average_per_sum = np.float32(
            [[1], [1 if optimizer == "sgd" else 1 - MOMENTUM_DECAY], [1 - SQUARE_DECAY]]
        )
        self.state[:, self.cells] = np.moveaxis(states / self.average_per_sum, -2, 0)
        (
            self.gradient,
            self.scratch,
            self.penalized,
            self.factors,
            self.rates,
            self.momentum_kept,
            self.square_kept,
        ) = (
            _StackedWeights(np.full_like(self.momentum, value), layout, stack_shape)
            for value in (0, 0, 0, 1, lr, MOMENTUM_DECAY, SQUARE_DECAY)
        )
        for layer, dropout in enumerate(params.dropout):
            self.rates.upper[layer][0][:] *= BASE_WIDTH / max(
                params.hidden[layer], BASE_WIDTH
            )
            self.factors.upper[layer][0][:], self.penalized.upper[layer][0][:] = (
                1 / (1 - dropout),
                1,
            )
        self.has_factors = (
            bool(layout.places) or any(params.dropout) or not column_mask.all()
        )

        # Column kinds: 0 = unused id, 1 = used id, 2 = bias, 3 = numeric feature.
        self.kinds = np.array(
            [3] * layout.sizes[0] + [2] + [0] * len(layout.places), np.intp
        )
        self.by_kind = []
        for array, values, needs_update in (
            (
                self.rates,
                [0, lr, lr, lr * BASE_WIDTH / max(layout.sizes[0], BASE_WIDTH)],
                optimizer != "rmsprop",
            ),
            (self.momentum_kept, [1] + [MOMENTUM_DECAY] * 3, optimizer != "rmsprop"),
            (self.square_kept, [1] + [SQUARE_DECAY] * 3, optimizer != "sgd"),
            (self.penalized, [0, 1, 0, 1], params.l1 or params.l2),
        ):
            lookup = np.array(values, np.float32)[:, None].repeat(units, 1)
            array.first[:] = lookup[np.maximum(self.kinds, 1)]
            if needs_update and layout.places:
                self.by_kind.append((lookup, array.first))

        feature_indices = np.array([-1] * layout.first_id + list(layout.places))
        self.gain_rows = buffer[0, -self.weights.gains.size - 2 * units :].reshape(
            -1, units
        )
        gain_offsets = (
            np.arange(math.prod(stack_shape)).reshape(*stack_shape, 1) * layout.n_places
        )
        self.gain_of_column = np.where(
            feature_indices < 0, len(self.gain_rows) - 2, gain_offsets + feature_indices
        )
        self.gain_of_column[~column_mask] = len(self.gain_rows) - 1
        self.factors.first[:] = self.gain_rows[self.gain_of_column]
        self.columns_by_place = np.float32(
            (np.arange(layout.n_places)[:, None] == feature_indices)
            & column_mask[..., None, :]
        )
        self.ones = np.ones((1, params.batch_size), np.float32)
        self.padded = [
            np.zeros((*stack_shape, 2, size), np.float32)
            for size in (params.batch_size, params.hidden[-1])
        ]

    def states(self) -> np.ndarray:
        """Return the current states in `layers.descend` format."""
        return np.moveaxis(self.state[:, self.cells], 0, -2) * self.average_per_sum

    def column_kinds(self, bitmasks: np.ndarray) -> Iterable[np.ndarray | None]:
        """Return the kind of every column in each batch, given its id bitmasks indexed by 32-bit word and row."""
        if not self.by_kind:
            return repeat(None)
        is_used = np.unpackbits(
            np.bitwise_or.reduce(bitmasks, -1).view(np.uint8), -1, self.layout.width
        )
        return (is_used & self.read) + self.kinds

    def _activated(
        self, pre_activation: np.ndarray, kept: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the activations and their derivatives, with the dropout mask `kept` applied to both."""
        activate, derivative_fn = ACTIVATIONS[self.params.activation]
        if self.params.activation == "relu":
            is_active = derivative_fn(pre_activation)
            derivative = (
                (is_active if kept is None else is_active & kept)
                .view(np.uint8)
                .astype(np.float32)
            )
            return np.multiply(pre_activation, derivative, pre_activation), derivative
        activations = activate(pre_activation)
        derivative = derivative_fn(activations)
        if kept is not None:
            dropout_mask = kept.view(np.uint8).astype(np.float32)
            activations *= dropout_mask
            derivative *= dropout_mask
        return activations, derivative

    def find_gradient(
        self,
        rows: np.ndarray,
        targets: np.ndarray,
        loss_weights: np.ndarray,
        masks: Masks,
    ) -> None:
        weights = self.weights
        gradient = self.gradient
        scratch = self.scratch
        has_table = bool(self.layout.places)
        if has_table:
            self.gain_rows.take(self.gain_of_column, 0, self.factors.first, "clip")
        if self.has_factors:
            np.multiply(weights.flat, self.factors.flat, scratch.flat)
        effective_weights = scratch if self.has_factors else weights
        forward_cache = [self._activated(rows @ effective_weights.first, masks[0])]
        for (matrix, bias), dropout_mask in zip(effective_weights.upper, masks[1:]):
            pre_activation = forward_cache[-1][0] @ matrix
            pre_activation += bias
            forward_cache.append(self._activated(pre_activation, dropout_mask))

        # Use one row per output, so that reductions over the few outputs are vectorized along whole rows.
        matrix, bias = effective_weights.upper[-1]
        scores = matrix.mT @ forward_cache[-1][0].mT
        scores += bias.mT
        if scores.shape[-2] > 1:
            scores -= np.maximum.reduce(scores, -2, keepdims=True)
            scores /= np.add.reduce(np.exp(scores, scores), -2, keepdims=True)
        scores -= targets
        scores *= loss_weights
        error = scores.mT
        for layer in reversed(range(len(forward_cache))):
            (activations, derivative), (matrix_grad, bias_grad) = (
                forward_cache[layer],
                gradient.upper[layer],
            )
            np.matmul(activations.mT, error, matrix_grad)
            np.matmul(self.ones, error, bias_grad)
            transposed = effective_weights.upper[layer][0].mT
            if layer == len(forward_cache) - 1 and error.shape[-1] == 1:
                # Zero-pad the inner dimension to 2, because NumPy's matmul is much slower when it is 1.
                padded_error, padded_matrix = self.padded
                padded_error[..., :1, :], padded_matrix[..., :1, :] = scores, transposed
                error, transposed = padded_error.mT, padded_matrix
            error = error @ transposed
            error *= derivative
        np.matmul(rows.mT, error, gradient.first)
        if has_table:
            np.matmul(
                self.columns_by_place,
                np.multiply(gradient.first, weights.first, scratch.first),
                gradient.gains,
            )
        if self.has_factors:
            gradient.flat *= self.factors.flat

    def _limit_gradient(self) -> None:
        """Clip the gradient norm separately for the embedding table and for all other weights."""
        gradient = self.gradient
        for blocks in (
            [gradient.table],
            [gradient.numbers, gradient.bias, *gradient.pieces[1:]],
        ):
            vectors = [block.reshape(*gradient.together, 1, 1, -1) for block in blocks]
            norms = np.sqrt(sum(np.vecdot(vector, vector) for vector in vectors))
            for block in blocks:
                block *= MAX_GRADIENT_NORM / np.maximum(norms, MAX_GRADIENT_NORM)

    def move(
        self, kinds: np.ndarray | None, bias_correction: np.ndarray | None
    ) -> None:
        params = self.params
        momentum = self.momentum
        square = self.square
        weights = self.weights.flat
        step = self.gradient.flat
        scratch = self.scratch.flat
        for lookup, array in self.by_kind:
            lookup.take(kinds, 0, array, "clip")
        if params.l1 or params.l2:
            step += (
                params.l1 * np.sign(weights) + 2 * params.l2 * weights
            ) * self.penalized.flat
        # Skip clipping if the combined norm is safely below the limit, since no single network can then exceed it.
        if (
            params.optimizer == "sgd"
            and not step.dot(step) < 0.99 * MAX_GRADIENT_NORM**2
        ):
            self._limit_gradient()
        direction = step
        if params.optimizer != "rmsprop":
            momentum *= self.momentum_kept.flat
            momentum += step
            direction = (
                MOMENTUM_DECAY * momentum + step
                if params.optimizer == "nadam"
                else momentum
            )
        if params.optimizer != "sgd":
            square *= self.square_kept.flat
            square += np.multiply(step, step, scratch)
            np.sqrt(square, scratch)
            scratch += SCALED_EPSILON
            direction = np.divide(direction, scratch, step)
        np.multiply(direction, self.rates.flat, step)
        if bias_correction is not None:
            for block in self.gradient.pieces:
                block *= bias_correction
        weights -= step
