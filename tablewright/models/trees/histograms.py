"""Aggregate row statistics into histograms by node, slot (feature index) and bin, and find the best splits in them.

A row's statistics are its weight, the loss gradient for each output and then the hessian for each output. They are
quantized to integer multiples of small units, so sums are exact and a tree does not depend on the row partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewright.models.trees.nodes import MAX_CELLS_PER_ENTRY, DenseRows, SparseRows
from tablewright.runtime.ragged import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)

# A cell key bit-packs a node, a 1-based slot and a bin into one integer. Slot 0 holds the node's totals.
SLOT_SHIFT, NODE_SHIFT = 11, 42
ZERO_BIN = 1 << SLOT_SHIFT - 1
BIN_BITS = (1 << SLOT_SHIFT) - 1
CODE_BITS = (1 << NODE_SHIFT) - 1
# Up to this many possible cells per entry, cells are indexed with a dense lookup table instead of by sorting.
POSSIBLE_CELLS_PER_ENTRY = 8
# Number of entries summed at a time, chosen so that the arrays stay in the CPU cache.
SUM_CHUNK_SIZE = 32_768
# Columns are bundled and summed together while each combination of node and bins averages at least this many rows.
MIN_ROWS_PER_COMBINATION = 8
# A gain below this fraction of the node's own loss reduction is treated as rounding error.
NOISE_TOLERANCE = 1e-12
# Safety margin for the estimated loss reduction, whose relative error is far smaller than this.
ESTIMATE_MARGIN = 1e-9


@lru_cache(maxsize=1_024)
def _salt(seeds: tuple[int, ...]) -> np.uint64:
    return np.random.SeedSequence(seeds).generate_state(1, np.uint64)[0]


def hash_to_uniform(keys: np.ndarray, *seeds: int) -> np.ndarray:
    """Hash each 64-bit key to a uniform value in [0, 1) that depends only on the key and the seeds."""
    return (splitmix64(keys.view(np.uint64) ^ _salt(seeds)) >> 11) * 2.0**-53


def _decode_slots(cells: np.ndarray) -> np.ndarray:
    return ((cells & CODE_BITS) >> SLOT_SHIFT) - 1


def _decode_bins(cells: np.ndarray) -> np.ndarray:
    return (cells & BIN_BITS) - ZERO_BIN


def _sum_by_cell(
    stats: np.ndarray, entry_rows: np.ndarray, cell_indices: np.ndarray, n_cells: int
) -> np.ndarray:
    """Sum the statistics of each entry's row by cell, packing two statistics at a time into complex numbers."""
    sums = np.empty((len(stats), n_cells))
    for first in range(0, len(stats), 2):
        second = min(first + 1, len(stats) - 1)
        pair = np.empty(stats.shape[1], complex)
        total = np.zeros(n_cells, complex)
        pair.real, pair.imag = stats[first], stats[second]
        for start in range(0, len(cell_indices), SUM_CHUNK_SIZE):
            chunk = slice(start, start + SUM_CHUNK_SIZE)
            np.add.at(total, cell_indices[chunk], pair.take(entry_rows[chunk]))
        sums[first], sums[second] = total.real, total.imag
    return sums


def _bundle_columns(
    codes: np.ndarray, max_combinations: int
) -> list[list[tuple[int, int, int]]]:
    """Group `(slot, min_bin, n_bins)` tuples into bundles with at most `max_combinations` bin combinations each."""
    offsets = find_run_offsets(_decode_slots(codes))
    bundles = [[]]
    min_bins = np.minimum(_decode_bins(codes[offsets[:-1]]), 0)
    bin_counts = np.maximum(_decode_bins(codes[offsets[1:] - 1]), 0) - min_bins + 1
    columns = zip(
        _decode_slots(codes[offsets[:-1]]).tolist(),
        min_bins.tolist(),
        bin_counts.tolist(),
    )
    for column in sorted(columns, key=lambda column: column[-1]):
        if (
            bundles[-1]
            and math.prod(n_bins for *_, n_bins in (*bundles[-1], column))
            > max_combinations
        ):
            bundles.append([])
        bundles[-1].append(column)
    return bundles


class EncodedRows(NamedTuple):
    """Binned rows in CSR layout, where `places` index into the sorted `codes` (cell keys without the node)."""

    bounds: np.ndarray
    places: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, rows: SparseRows) -> EncodedRows:
        """Dictionary-encode sparse rows whose values are bin indices."""
        codes, indices = np.unique(
            (rows.slots + 1 << SLOT_SHIFT) + ZERO_BIN + rows.values, return_inverse=True
        )
        return cls(
            lengths_to_offsets(np.bincount(rows.owners, minlength=rows.n_rows)),
            indices.astype(np.int32),
            codes,
        )

    def sparse(self) -> SparseRows:
        """Decode to sparse rows holding each entry's slot and bin."""
        slots = _decode_slots(self.codes)
        bins = _decode_bins(self.codes).astype(np.int16)
        return SparseRows.of(
            np.diff(self.bounds), slots.take(self.places), bins.take(self.places)
        )

    def indexed(self) -> SparseRows | DenseRows:
        """Decode to sparse or dense rows, whichever is faster for tree traversal."""
        n_rows = len(self.bounds) - 1
        slots = _decode_slots(self.codes)
        width = int(slots.max(initial=0)) + 2
        if n_rows * width > MAX_CELLS_PER_ENTRY * len(self.places):
            return self.sparse()
        values = np.zeros(n_rows * width, np.int16)
        flat_indices = (slots * n_rows).take(self.places)
        flat_indices += np.arange(n_rows).repeat(np.diff(self.bounds))
        values[flat_indices] = (
            _decode_bins(self.codes).astype(np.int16).take(self.places)
        )
        return DenseRows(n_rows, width, values)

    def columns(self, slots: np.ndarray) -> DenseRows:
        """Decode only the given sorted slots to dense rows, renumbering the slots from 0."""
        n_rows = len(self.bounds) - 1
        code_slots = _decode_slots(self.codes)
        filtered = self.only(np.isin(code_slots, slots))
        values = np.zeros(n_rows * (len(slots) + 1), np.int16)
        flat_indices = (np.searchsorted(slots, code_slots) * n_rows).take(
            filtered.places
        )
        flat_indices += np.arange(n_rows).repeat(np.diff(filtered.bounds))
        values[flat_indices] = (
            _decode_bins(self.codes).astype(np.int16).take(filtered.places)
        )
        return DenseRows(n_rows, len(slots) + 1, values)

    def take(self, row_indices: np.ndarray) -> EncodedRows:
        """Select rows by index, at a cost that depends only on the selected rows."""
        starts = self.bounds[row_indices]
        sizes = self.bounds[row_indices + 1] - starts
        return EncodedRows(
            lengths_to_offsets(sizes),
            self.places.take(concat_ranges(starts, sizes)),
            self.codes,
        )

    def only(self, code_mask: np.ndarray) -> EncodedRows:
        """Filter each row to the entries whose code is selected by `code_mask`."""
        if code_mask.all():
            return self
        entry_indices = np.flatnonzero(code_mask.take(self.places))
        return EncodedRows(
            np.searchsorted(entry_indices, self.bounds),
            self.places.take(entry_indices),
            self.codes,
        )


class GrowthRules(NamedTuple):
    """Hyperparameters for one tree. `units` are the quantization steps for weights and hessians, and for gradients."""

    n_outputs: int
    units: tuple[float, float]
    seeds: tuple[int, ...]
    max_depth: float = math.inf
    min_leaf_weight: float = 0.0
    min_gain: float = 0.0
    l2: float = 0.0
    max_step: float = math.inf
    column_share: float = 1.0
    slots: np.ndarray | None = None
    split_slots: int | None = None

    def sees(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the codes the tree may split on: a random feature sample, limited to `slots` if set."""
        slots = _decode_slots(codes)
        is_sampled = hash_to_uniform(slots, *self.seeds) < self.column_share
        return (
            is_sampled
            if self.slots is None
            else is_sampled & np.isin(slots, self.slots)
        )

    def visible(self, rows: EncodedRows) -> EncodedRows:
        """Filter the rows to the entries that the tree may split on."""
        return rows.only(self.sees(rows.codes))

    def statistics(
        self, weights: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> np.ndarray:
        """Weight and quantize derivatives of shape (rows, outputs) into an array of shape (statistics, rows)."""
        stats = np.empty((1 + 2 * self.n_outputs, len(weights)))
        stats[0] = weights / self.units[0]
        np.multiply(
            gradients.T, weights / self.units[1], out=stats[1 : 1 + self.n_outputs]
        )
        np.multiply(hessians.T, stats[0], out=stats[1 + self.n_outputs :])
        return np.rint(stats, out=stats)

    def newton(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the Newton step per output and the resulting loss reduction for each column of summed statistics."""
        gradients = sums[1 : 1 + self.n_outputs] * self.units[1]
        hessians = (
            np.maximum(sums[1 + self.n_outputs : 1 + 2 * self.n_outputs], 1)
            * self.units[0]
            + self.l2
        )
        steps = -gradients / hessians
        if self.max_step < math.inf:
            steps.clip(-self.max_step, self.max_step, out=steps)
        return steps, -(steps * (gradients + hessians * steps / 2)).sum(axis=0)

    def fall_bound(self, sums: np.ndarray) -> np.ndarray:
        """Return a cheap upper bound on the loss reduction from `newton` by ignoring `max_step`."""
        scores = np.square(sums[1 : 1 + self.n_outputs], dtype=float)
        scores /= (
            np.maximum(sums[1 + self.n_outputs : 1 + 2 * self.n_outputs], 1)
            + self.l2 / self.units[0]
        )
        return (scores[0] if len(scores) == 1 else scores.sum(axis=0)) * (
            self.units[1] ** 2 / self.units[0] / 2
        )


class Splits(NamedTuple):
    """The best split per node. `left` and `total` hold the left child's and the node's statistics, one row per node.

    A node that should remain a leaf has a gain of 0. `luck` is a random tiebreaker for equal gains; the higher wins.
    """

    node: np.ndarray
    gain: np.ndarray
    luck: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    total: np.ndarray


class Histogram(NamedTuple):
    """A sparse histogram: sorted non-empty `cells` and their `sums` by statistic and cell. Zero values have no cell."""

    cells: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, rows: EncodedRows, nodes: np.ndarray, stats: np.ndarray) -> Histogram:
        """Build a histogram from encoded rows, given each row's node and statistics."""
        codes = np.append(0, rows.codes)
        entry_rows = np.repeat(np.arange(len(nodes)), np.diff(rows.bounds))
        entry_rows = np.append(np.arange(len(nodes)), entry_rows)
        cells = (nodes * len(codes)).take(entry_rows)
        n_possible = (nodes.max(initial=0) + 1) * len(codes)
        cells[len(nodes) :] += rows.places + 1
        if n_possible > POSSIBLE_CELLS_PER_ENTRY * len(cells):
            used_cells, cell_indices = np.unique(cells, return_inverse=True)
        else:
            is_used = np.zeros(n_possible, bool)
            is_used[cells] = True
            used_cells = np.flatnonzero(is_used)
            cell_indices = (np.cumsum(is_used) - 1).take(cells)
        sums = _sum_by_cell(stats, entry_rows, cell_indices, len(used_cells))
        return cls(
            used_cells // len(codes) << NODE_SHIFT | codes[used_cells % len(codes)],
            sums,
        )

    @classmethod
    def of_columns(
        cls,
        rows: DenseRows,
        codes: np.ndarray,
        row_indices: np.ndarray,
        nodes: np.ndarray,
        stats: np.ndarray,
    ) -> Histogram:
        """Build a histogram from the dense rows at `row_indices` over the slots in `codes`, omitting zero cells."""
        n_nodes = int(nodes.max(initial=0)) + 1
        pairs = np.zeros((-(-len(stats) // 2), len(nodes)), complex)
        pairs.real, pairs.imag[: len(stats) // 2] = stats[::2], stats[1::2]
        cells, sums = [], []
        for bundle in _bundle_columns(
            codes, len(nodes) // MIN_ROWS_PER_COMBINATION // n_nodes
        ):
            index = nodes.astype(np.int32)
            shape = (n_nodes, *(n_bins for *_, n_bins in bundle))
            for slot, min_bin, n_bins in bundle:
                index *= n_bins
                index += rows.column(slot).take(row_indices)
                index -= min_bin
            index = index.astype(np.intp)
            joint = np.zeros((len(pairs), math.prod(shape)), complex)
            for total, pair in zip(joint, pairs):
                np.add.at(total, index, pair)
            joint = np.stack([joint.real, joint.imag], 1).reshape(-1, *shape)[
                : len(stats)
            ]
            for slot, min_bin, n_bins in bundle:
                marginal = joint.reshape(len(joint), n_nodes * n_bins, -1).sum(axis=2)
                joint = joint.sum(axis=2)
                marginal[:, -min_bin::n_bins] = 0
                used = np.flatnonzero(marginal.any(axis=0))
                cells.append(
                    used // n_bins << NODE_SHIFT
                    | (slot + 1 << SLOT_SHIFT) + ZERO_BIN + min_bin + used % n_bins
                )
                sums.append(marginal.take(used, 1))
        nonempty_nodes = np.flatnonzero(np.bincount(nodes))
        cells = np.concatenate([nonempty_nodes << NODE_SHIFT, *cells])
        order = np.argsort(cells)
        return cls(
            cells[order],
            np.hstack([joint.take(nonempty_nodes, 1), *sums]).take(order, 1),
        )

    @classmethod
    def merged(cls, histograms: Sequence[Histogram]) -> Histogram:
        """Merge the histograms of several shards by summing matching cells."""
        cells, stats = map(np.hstack, zip(*histograms))
        encoded = pa.array(cells).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        index = encoded.indices.to_numpy().astype(np.intp)
        order = np.argsort(distinct)
        return cls(
            distinct[order],
            np.array([np.bincount(index, values)[order] for values in stats], float),
        )

    def divided(self, n_nodes: int, n_parts: int) -> Iterator[tuple[int, Histogram]]:
        """Yield independently searchable partitions with their IDs. Each has whole slots of a node and its totals."""
        parts_per_node = math.ceil(n_parts / n_nodes)
        is_total = self.cells % (1 << NODE_SHIFT) == 0
        source_indices = np.repeat(
            np.arange(len(self.cells)), np.where(is_total, parts_per_node, 1)
        )
        cells = self.cells[source_indices]
        bucket = (
            np.where(
                is_total[source_indices],
                np.arange(len(source_indices)),
                _decode_slots(cells),
            )
            % parts_per_node
        )
        part_ids = ((cells >> NODE_SHIFT) * parts_per_node + bucket) % n_parts
        order = np.argsort(part_ids, kind="stable")
        for start, end in pairwise(find_run_offsets(part_ids[order])):
            indices = source_indices[order[start:end]]
            yield int(part_ids[order[start]]), Histogram(
                self.cells[indices], self.sums.take(indices, 1)
            )

    def only(self, mask: np.ndarray) -> Histogram:
        """Filter the cells by a boolean mask."""
        return (
            self
            if mask.all()
            else Histogram(self.cells[mask], self.sums.compress(mask, axis=1))
        )

    def _is_drawn(self, rules: GrowthRules) -> np.ndarray:
        """Return a mask of each node's totals and the cells of `split_slots` features sampled from those varying in it.

        Sampling is seeded by the node's totals rather than its index, which depends on where the node is grown.
        """
        offsets = find_run_offsets(self.cells >> SLOT_SHIFT)
        slot_starts = offsets[:-1]
        slots = _decode_slots(self.cells[offsets[:-1]])
        node_starts = np.flatnonzero(slots < 0)
        node_indices = np.cumsum(slots < 0) - 1
        totals = (
            self.sums[: 1 + rules.n_outputs]
            .take(slot_starts[node_starts], axis=1)
            .astype(np.int64)
        )
        node_hashes = reduce(
            lambda acc, total: splitmix64(acc) ^ total, totals.view(np.uint64)
        )
        sort_keys = hash_to_uniform(
            node_hashes[node_indices] ^ splitmix64(slots.view(np.uint64)), *rules.seeds
        )
        sort_keys = np.where(
            slots < 0,
            -1,
            sort_keys + (self.sums[0, slot_starts] == totals[0, node_indices]),
        )
        ranks = np.empty_like(slots)
        ranks[np.lexsort((sort_keys, node_indices))] = (
            np.arange(len(slots)) - node_starts[node_indices]
        )
        return np.repeat(ranks <= rules.split_slots, np.diff(offsets))

    def best_splits(self, rules: GrowthRules) -> Splits:
        """Try a split between every cell and zero. The side with the zeros is the node totals minus the other side."""
        candidates = self.only((self.sums[0] > 0) | (self.cells & CODE_BITS == 0))
        candidates = (
            candidates.only(candidates._is_drawn(rules))
            if rules.split_slots
            else candidates
        )
        prefix_sums = np.zeros(
            (len(candidates.sums), len(candidates.cells) + 1), np.int64
        )
        np.cumsum(
            candidates.sums.astype(np.int64, copy=False), axis=1, out=prefix_sums[:, 1:]
        )
        return find_best_splits(candidates.cells, prefix_sums, rules)


def find_best_splits(
    cells: np.ndarray, prefix_sums: np.ndarray, rules: GrowthRules
) -> Splits:
    """Find the best split of each node from its sorted cells and the `prefix_sums` before and after each cell."""
    # A segment is one slot's negative cells or its positive cells. A node's totals form a segment of their own.
    bounds = find_run_offsets(cells >> SLOT_SHIFT - 1)
    segment_starts = bounds[:-1]
    segment_ends = bounds[1:]
    heads = cells.take(segment_starts)
    sizes = segment_ends - segment_starts
    is_negative = heads & ZERO_BIN == 0
    node_starts = segment_starts[heads & CODE_BITS == 0]
    node_sizes = np.append(node_starts[1:], len(cells)) - node_starts
    segment_nodes = np.cumsum(heads & CODE_BITS == 0) - 1
    totals = prefix_sums.take(node_starts + 1, 1) - prefix_sums.take(node_starts, 1)

    offsets = totals.take(segment_nodes, 1) - prefix_sums.take(segment_ends, 1)
    offsets[:, is_negative] = -prefix_sums.take(segment_starts[is_negative], 1)
    left, negative_indices = offsets.repeat(sizes, 1), concat_ranges(
        segment_starts[is_negative], sizes[is_negative]
    )
    left += prefix_sums[:, :-1]
    left[:, negative_indices] += prefix_sums.take(
        negative_indices + 1, 1
    ) - prefix_sums.take(negative_indices, 1)
    right = totals.repeat(node_sizes, 1)
    right -= left
    has_min_weight = np.minimum(left[0], right[0]) >= math.ceil(
        max(1, rules.min_leaf_weight / rules.units[0])
    )

    def compute_loss_reduction(split_indices: np.ndarray) -> np.ndarray:
        return (
            rules.newton(left.take(split_indices, 1))[1]
            + rules.newton(right.take(split_indices, 1))[1]
        )

    # Prune splits whose upper bound is below the loss reduction of the most promising split, as they cannot be best.
    upper_bound = (rules.fall_bound(left) + rules.fall_bound(right)) * has_min_weight
    cutoff = np.maximum.reduceat(upper_bound, node_starts)
    if rules.max_step < math.inf:
        top_indices = np.flatnonzero(upper_bound == cutoff.repeat(node_sizes))
        cutoff = compute_loss_reduction(
            top_indices[top_indices.searchsorted(node_starts)]
        )
    is_candidate = upper_bound > (cutoff * (1 - ESTIMATE_MARGIN)).repeat(node_sizes)
    is_candidate[node_starts] = True
    candidates = np.flatnonzero(is_candidate)
    slots = _decode_slots(cells.take(candidates))
    node_indices = np.cumsum(slots < 0) - 1
    starts = np.flatnonzero(slots < 0)
    # Memory layout determines the summation order across many outputs, and a gain's last digits seed its tiebreaker.
    baseline = rules.newton(np.asfortranarray(totals))[1][node_indices]
    gain = compute_loss_reduction(candidates) - baseline
    gain = np.where(
        has_min_weight[candidates]
        & (gain >= rules.min_gain)
        & (gain > NOISE_TOLERANCE * baseline),
        gain,
        -1.0 * (slots >= 0),
    )

    # Break ties randomly, since otherwise feature importance would be biased toward earlier slots.
    tiebreaker = hash_to_uniform(
        splitmix64(slots.view(np.uint64)) ^ gain.view(np.uint64), *rules.seeds
    )
    tiebreaker[gain < np.maximum.reduceat(gain, starts)[node_indices]] = -1
    is_best = tiebreaker == np.maximum.reduceat(tiebreaker, starts)[node_indices]
    best = np.maximum.reduceat(is_best * np.arange(len(candidates)), starts)
    best_indices = candidates[best]
    # Place the threshold halfway to the neighboring cell toward zero, or halfway to zero if there is none.
    best_cells = cells[best_indices]
    neighbors = cells.take(
        np.where(best_cells & ZERO_BIN, best_indices - 1, best_indices + 1), mode="clip"
    )
    has_neighbor = (neighbors != best_cells) & (
        neighbors >> SLOT_SHIFT - 1 == best_cells >> SLOT_SHIFT - 1
    )
    threshold = (_decode_bins(best_cells) + _decode_bins(neighbors) * has_neighbor) // 2
    return Splits(
        best_cells >> NODE_SHIFT,
        gain[best],
        tiebreaker[best],
        slots[best],
        threshold,
        left[:, best_indices].T,
        totals.T,
    )
