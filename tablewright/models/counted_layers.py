"""A count-matrix implementation of `layers` for large shards with text or high-cardinality categorical features.

Each batch is encoded as a small count matrix over only the ids it uses, so one matrix multiplication replaces an
embedding lookup and a sum per occurrence. Batches, dropout masks and update rules are unchanged. Only the summation
order differs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from tablewright.models.inputs import FeatureSpace, Inputs
from tablewright.models.layers import Layers, NetworkParams, ForwardCache
from tablewright.runtime.ragged import find_run_offsets

# On smaller shards, task startup overhead outweighs compute time.
MIN_SHARD_ROWS = 10_000
# The count matrix grows quadratically with the batch size.
MAX_BATCH_ROWS = 256
BATCHES_AT_ONCE = 32


class CountBatch(NamedTuple):
    """A batch's numeric `values`, its distinct `ids`, and a `counts` matrix of rows by (id, field) pairs.

    For each pair, `places` holds its field index and `positions` holds the index of its id in `ids`. Bag-of-words
    tokens use an extra field after the last one and are weighted by their share of the bag.
    """

    values: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    positions: np.ndarray


def select_layers_class(
    space: FeatureSpace, params: NetworkParams, rows_per_shard: float
) -> type[Layers]:
    """Return `CountLayers` when count matrices are expected to be faster, otherwise the lookup-based `Layers`."""
    use_counts = (
        space.levels
        and rows_per_shard >= MIN_SHARD_ROWS
        and params.batch_size <= MAX_BATCH_ROWS
    )
    return CountLayers if use_counts else Layers


def _unique_with_inverse(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values of a sorted array and each element's index into them."""
    bounds = find_run_offsets(sorted_values)
    return sorted_values.take(bounds[:-1]), np.arange(len(bounds) - 1).repeat(
        np.diff(bounds)
    )


class CountLayers(Layers):
    """Layers whose `forward` and `backward` take `CountBatch` inputs."""

    def batches(self, inputs: Inputs, bounds: Sequence[int]) -> Iterator[CountBatch]:
        """Yield a batch for each pair of consecutive bounds, sorting the ids of several batches in one call."""
        for start in range(0, len(bounds) - 1, BATCHES_AT_ONCE):
            chunk_bounds = np.array(bounds[start : start + BATCHES_AT_ONCE + 1])
            yield from self._counted(
                inputs.take(slice(chunk_bounds[0], chunk_bounds[-1])),
                chunk_bounds - chunk_bounds[0],
            )

    def _counted(self, inputs: Inputs, bounds: np.ndarray) -> Iterator[CountBatch]:
        rows, fields = np.nonzero(inputs.ids)
        ids, weights = inputs.ids[rows, fields], np.ones(len(rows), np.float32)
        if inputs.bags:
            bag_entries = (
                *inputs.bags.shares(),
                inputs.bags.ids,
                np.full(len(inputs.bags.ids), len(self.gains)),
            )
            rows, weights, ids, fields = map(
                np.append, (rows, weights, ids, fields), bag_entries
            )
        n_ids = len(self.table)
        n_fields = len(self.gains) + 1
        batch_range = np.arange(len(bounds))
        batch_ids = batch_range[:-1].repeat(np.diff(bounds)).take(rows)
        keys = (batch_ids * n_ids + ids) * n_fields + fields
        order = np.argsort(keys)
        batch_ids, rows, weights, keys = (
            array.take(order) for array in (batch_ids, rows, weights, keys)
        )
        pairs, columns = _unique_with_inverse(keys)
        id_keys, positions = _unique_with_inverse(pairs // n_fields)
        id_bounds = id_keys.searchsorted(batch_range * n_ids)
        pair_bounds = pairs.searchsorted(batch_range * n_ids * n_fields)
        cells = (
            (rows - bounds.take(batch_ids)) * np.diff(pair_bounds).take(batch_ids)
            + columns
            - pair_bounds.take(batch_ids)
        )
        ids = id_keys % n_ids
        fields = pairs % n_fields
        positions = positions - id_bounds[:-1].repeat(np.diff(pair_bounds))
        slices = (
            starmap(slice, pairwise(offsets))
            for offsets in (
                bounds,
                batch_ids.searchsorted(batch_range),
                pair_bounds,
                id_bounds,
            )
        )
        for row_slice, cell_slice, pair_slice, id_slice in zip(*slices):
            counts = np.zeros(
                (row_slice.stop - row_slice.start, pair_slice.stop - pair_slice.start),
                np.float32,
            )
            np.add.at(counts.ravel(), cells[cell_slice], weights[cell_slice])
            yield CountBatch(
                inputs.values[row_slice],
                ids[id_slice],
                counts,
                fields[pair_slice],
                positions[pair_slice],
            )

    def _add_table(self, pre_activation: np.ndarray, inputs: CountBatch) -> np.ndarray:
        embeddings, gains = lookups = np.empty(
            (2, len(inputs.places), pre_activation.shape[1]), np.float32
        )
        self.table.take(inputs.ids.take(inputs.positions), 0, embeddings, "clip")
        np.vstack([self.gains, np.ones(pre_activation.shape[1], np.float32)]).take(
            inputs.places, 0, gains, "clip"
        )
        pre_activation += inputs.counts @ (embeddings * gains)
        return lookups

    def _table_gradient(
        self,
        inputs: CountBatch,
        cache: ForwardCache,
        error: np.ndarray,
        gradient: Layers,
    ) -> tuple[np.ndarray, np.ndarray]:
        (embeddings, gains), pair_grads = cache.table_rows, inputs.counts.T @ error
        field_one_hot = np.eye(
            len(self.gains) + 1, len(self.gains), dtype=np.float32
        ).take(inputs.places, 0)
        np.matmul(
            field_one_hot.T,
            np.multiply(embeddings, pair_grads, embeddings),
            gradient.gains,
        )
        pair_grads *= gains
        if len(inputs.ids) == len(pair_grads):
            return inputs.ids, pair_grads
        is_duplicate = np.append(False, inputs.positions[1:] == inputs.positions[:-1])
        id_grads = pair_grads.compress(~is_duplicate, 0)
        duplicate_grads = pair_grads.compress(is_duplicate, 0)
        dtype = np.float32 if id_grads.shape[1] % 2 else np.complex64
        cells = self._summed_cells[1].take(inputs.positions[is_duplicate], 0)
        np.add.at(
            id_grads.ravel().view(dtype),
            cells.ravel(),
            duplicate_grads.ravel().view(dtype),
        )
        return inputs.ids, id_grads
