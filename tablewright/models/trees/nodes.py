"""An array-based decision tree, and the sparse and dense feature matrices that it routes to its leaves."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Densify rows for faster lookups if the dense matrix needs at most this many cells per stored entry.
MAX_CELLS_PER_ENTRY = 8
# With at least this many rows, traverse the top nodes of a tree using vectorized whole-column comparisons.
MIN_COMPARED_ROWS, COMPARED_NODES = 2_000, 127


class DenseRows(NamedTuple):
    """A dense feature matrix in column-major order. Out-of-range slots map to the last of the `width` columns."""

    n_rows: int
    width: int
    values: np.ndarray

    def at(self, row_ids: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the value at each (row, slot) pair."""
        return self.values.take(
            np.minimum(slots, self.width - 1, dtype=np.int64) * self.n_rows + row_ids
        )

    def column(self, slot: int) -> np.ndarray:
        """Return the values of one slot for all rows."""
        return self.values.reshape(self.width, self.n_rows)[min(slot, self.width - 1)]


class SparseRows(NamedTuple):
    """A sparse feature matrix sorted by `keys`, which pack the row index (high bits) and the slot (low 32 bits)."""

    n_rows: int
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, row_sizes: np.ndarray, slots: np.ndarray, values: np.ndarray
    ) -> SparseRows:
        """Build a matrix from the number of entries in each row and the flattened slots and values."""
        return cls(
            len(row_sizes),
            np.repeat(np.arange(len(row_sizes)) << 32, row_sizes) | slots,
            values,
        )

    @classmethod
    def of_lists(cls, slots: pa.Array, values: pa.Array) -> SparseRows:
        """Build a matrix from two Arrow list columns. Null and non-finite values are replaced with zero."""
        flat_values = np.nan_to_num(
            values.flatten().to_numpy(zero_copy_only=False), posinf=0, neginf=0
        )
        return cls.of(
            slots.value_lengths().fill_null(0).to_numpy(),
            slots.flatten().to_numpy(),
            flat_values,
        )

    @property
    def owners(self) -> np.ndarray:
        """The row index of each entry."""
        return self.keys >> 32

    @property
    def slots(self) -> np.ndarray:
        """The slot (feature index) of each entry."""
        return self.keys & 0xFFFFFFFF

    def at(self, row_ids: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the value at each (row, slot) pair."""
        if not len(self.keys):
            return np.zeros(len(row_ids))
        lookup_keys = row_ids << 32 | slots
        positions = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        return np.where(self.keys[positions] == lookup_keys, self.values[positions], 0)

    def indexed(self) -> SparseRows | DenseRows:
        """Return a dense copy to speed up repeated `at` lookups, or this matrix if it is too sparse to densify."""
        slots = self.slots
        width = int(slots.max(initial=0)) + 2
        if self.n_rows * width > MAX_CELLS_PER_ENTRY * len(slots):
            return self
        values = np.zeros(self.n_rows * width, self.values.dtype)
        values[slots * self.n_rows + self.owners] = self.values
        return DenseRows(self.n_rows, width, values)


class Tree(NamedTuple):
    """A decision tree as parallel arrays indexed by node, root first. `gain` is each split's reduction in total loss.

    A row goes to the child `left` if its value in `slot` is at most `threshold`, and to `left + 1` otherwise. Leaves
    have a `left` of 0. `value` has one column per output.
    """

    slot: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    depth: np.ndarray
    value: np.ndarray

    @classmethod
    def of_leaves(cls, depth: np.ndarray, value: np.ndarray) -> Tree:
        """Create leaf nodes with the given depths and values."""
        zeros = np.zeros(len(depth), np.int64)
        return cls(zeros - 1, zeros * 0.0, zeros, zeros * 0.0, depth, value)

    def splits_beyond(self, slots: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that split on a slot not in `slots`."""
        return (self.left > 0) & ~np.isin(self.slot, slots)

    def steps(
        self,
        rows: SparseRows | DenseRows,
        start_nodes: np.ndarray,
        row_ids: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse from `start_nodes`, yielding (active rows, parents, children) per level for all rows or `row_ids`."""
        active = np.flatnonzero(self.left[start_nodes])
        parents = start_nodes[active]
        while len(active):
            values = rows.at(
                active if row_ids is None else row_ids.take(active), self.slot[parents]
            )
            children = self.left[parents] + (values > self.threshold[parents])
            yield active, parents, children
            is_internal = self.left[children] > 0
            active, parents = (
                (active, children)
                if is_internal.all()
                else (active[is_internal], children[is_internal])
            )

    def _through_first_nodes(self, rows: DenseRows) -> np.ndarray:
        nodes = np.zeros(rows.n_rows, np.int8)
        splits = np.flatnonzero((self.left > 0) & (self.left < COMPARED_NODES))
        thresholds = (
            self.threshold[splits]
            if rows.values.dtype.kind == "f"
            else np.floor(self.threshold[splits])
        )
        for node, threshold in zip(
            splits.tolist(),
            thresholds.astype(np.result_type(rows.values, int)).tolist(),
        ):
            offsets = (rows.column(self.slot[node]) > threshold).view(np.int8)
            offsets += int(self.left[node]) - node
            offsets *= (nodes == node).view(np.int8)
            nodes += offsets
        return nodes

    def leaves(
        self, rows: SparseRows | DenseRows, row_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf index of each row, optionally restricted to `row_ids`."""
        use_column_scan = (
            isinstance(rows, DenseRows) and rows.n_rows >= MIN_COMPARED_ROWS
        )
        nodes = (
            self._through_first_nodes(rows)
            if use_column_scan
            else np.zeros(rows.n_rows, np.int8)
        )
        nodes = (nodes if row_ids is None else nodes.take(row_ids)).astype(np.int64)
        if not use_column_scan or len(self.left) > COMPARED_NODES:
            for active, _, children in self.steps(rows, nodes, row_ids):
                nodes[active] = children
        return nodes

    def predict(
        self, rows: SparseRows | DenseRows, row_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf values for each row, optionally restricted to `row_ids`."""
        return self.value.take(self.leaves(rows, row_ids), 0)
