"""Grow a subtree to completion within a single task.

Deep levels have nearly as many histogram cells as entries, so hashing or sorting them dominates the cost. The entries
are therefore sorted by slot and bin once, and stably partitioned into child nodes to preserve that order.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tablewright.models.trees.growth import GrowingTree
from tablewright.models.trees.histograms import (
    NODE_SHIFT,
    SLOT_SHIFT,
    ZERO_BIN,
    Histogram,
    GrowthRules,
    Splits,
    find_best_splits,
)
from tablewright.models.trees.nodes import SparseRows, Tree
from tablewright.runtime.ragged import find_run_offsets

# Search for splits in chunks of whole nodes with roughly this many entries, so the arrays fit in the CPU cache.
ENTRIES_PER_CHUNK = 32_768
# Above this average number of entries per cell, sum each cell directly instead of using a prefix sum over all entries.
FULL_CELL_ENTRIES = 8


def grow_subtree(
    growing_tree: GrowingTree,
    rows: SparseRows,
    labels: np.ndarray,
    statistics: np.ndarray,
    leaf_ids: np.ndarray | None = None,
) -> Tree:
    """Grow a tree on binned rows until no node can be split. Finished rows and nodes add no cost to later levels.

    `leaf_ids` holds each row's current leaf (the root by default) and is updated in place.
    """
    rules, frontier, n_nodes = (
        growing_tree.rules,
        growing_tree.frontier,
        len(growing_tree.tree.left),
    )
    statistics, leaf_ids = statistics.astype(np.int64), (
        np.zeros(rows.n_rows, np.int64) if leaf_ids is None else leaf_ids
    )
    weight_factors = [
        2 * np.array_equal(statistic, 2 * statistics[0]) for statistic in statistics
    ]
    row_nodes = growing_tree.places(leaf_ids)
    row_sides = np.zeros(rows.n_rows, np.int8)
    active = np.flatnonzero(row_nodes >= 0)
    is_active_entry = (row_nodes >= 0).take(rows.owners)
    rows = SparseRows(
        rows.n_rows, rows.keys[is_active_entry], rows.values[is_active_entry]
    )
    bin_keys = np.append(
        0 * active, (rows.slots + 1 << SLOT_SHIFT) + ZERO_BIN + rows.values
    )
    row_ids = np.append(active, rows.owners)
    indexed_rows = rows.indexed()
    order = np.argsort(row_nodes.take(row_ids) << NODE_SHIFT | bin_keys)
    preallocated = Tree.of_leaves(
        np.zeros(2 * len(active), np.int64),
        np.zeros((2 * len(active), rules.n_outputs)),
    )
    tree = Tree(*map(np.concatenate, zip(growing_tree.tree, preallocated)))
    while len(order):
        bin_keys = bin_keys.take(order)
        row_ids = row_ids.take(order)
        level = GrowingTree(
            rules,
            Tree.of_leaves(tree.depth[frontier], tree.value[frontier]),
            np.arange(len(frontier)),
        )
        level = level.grown(
            _search_splits(
                row_nodes.take(row_ids),
                bin_keys,
                row_ids,
                statistics,
                weight_factors,
                rules,
            )
        )
        level_tree = level.tree
        n_children = len(level.tree.left) - len(frontier)
        node_ids, n_nodes = (
            np.append(frontier, n_nodes + np.arange(n_children)),
            n_nodes + n_children,
        )
        for tree_array, level_array in zip(
            tree,
            level_tree._replace(left=node_ids[level_tree.left] * (level_tree.left > 0)),
        ):
            tree_array[node_ids] = level_array
        parents = row_nodes[active]
        goes_right = (
            indexed_rows.at(active, level_tree.slot.clip(0)[parents])
            > level_tree.threshold[parents]
        )
        left = level_tree.left[parents]
        next_nodes = np.where(left, left + goes_right, parents)
        leaf_ids[active] = node_ids[next_nodes]

        # Left children have odd IDs. Put them first in the frontier, so two filters order the entries without a sort.
        impure_nodes = level.frontier[
            _is_impure(next_nodes, labels[active], len(node_ids))[level.frontier]
        ]
        is_left = node_ids[impure_nodes] & 1 == 1
        level = level._replace(
            frontier=np.append(impure_nodes[is_left], impure_nodes[~is_left])
        )
        frontier = node_ids[level.frontier]
        positions = level.places(next_nodes)
        row_nodes[active], row_sides[active] = positions, np.where(
            positions < 0, -1, goes_right
        )
        active = active[positions >= 0]
        entry_sides = row_sides.take(row_ids)
        order = np.append(
            np.flatnonzero(entry_sides == 0), np.flatnonzero(entry_sides == 1)
        )
    return Tree(*(array[:n_nodes] for array in tree))


def prune_tree(tree: Tree, rules: GrowthRules) -> tuple[GrowingTree, np.ndarray]:
    """Prune splits on slots not in `rules`. Return the tree, ready to regrow, and a map from old to new node IDs."""
    is_pruned = tree.splits_beyond(rules.slots)
    node_ids = np.arange(len(tree.left))
    split_nodes = np.flatnonzero(tree.left)
    ancestors = np.zeros_like(node_ids)
    topmost_pruned = np.where(is_pruned, node_ids, len(node_ids))
    ancestors[tree.left[split_nodes]] = ancestors[tree.left[split_nodes] + 1] = (
        split_nodes
    )
    # Pointer jumping: each iteration doubles the distance covered. Ancestors have lower IDs, so the minimum is topmost.
    for _ in range(int(np.ptp(tree.depth)).bit_length()):
        topmost_pruned = np.minimum(topmost_pruned, topmost_pruned.take(ancestors))
        ancestors = ancestors.take(ancestors)
    is_retained = topmost_pruned >= node_ids
    new_ids = np.cumsum(is_retained) - 1
    pruned_tree = tree._replace(
        left=np.where(is_pruned, 0, new_ids.take(tree.left)),
        gain=np.where(is_pruned, 0, tree.gain),
    )
    growing_tree = GrowingTree(
        rules,
        Tree(*(array[is_retained] for array in pruned_tree)),
        new_ids[is_pruned & is_retained],
    )
    return growing_tree, new_ids.take(np.minimum(topmost_pruned, node_ids))


def _search_splits(
    nodes: np.ndarray,
    bin_keys: np.ndarray,
    row_ids: np.ndarray,
    statistics: np.ndarray,
    weight_factors: list[int],
    rules: GrowthRules,
) -> Splits:
    """Find the best splits for entries sorted by node and bin key. A nonzero factor means statistic = factor * weight."""
    node_offsets = find_run_offsets(nodes)
    chunk_splits = []
    for start, end in pairwise(
        node_offsets[find_run_offsets(node_offsets[:-1] // ENTRIES_PER_CHUNK)]
    ):
        cell_keys = nodes[start:end] << NODE_SHIFT | bin_keys[start:end]
        offsets = find_run_offsets(cell_keys)
        prefix_sums = np.zeros((len(statistics), len(offsets)), np.int64)
        first_indices = offsets[:-1]
        last_indices = offsets[1:] - 1
        for sums, statistic, factor in zip(prefix_sums, statistics, weight_factors):
            if factor:
                np.multiply(prefix_sums[0], factor, out=sums)
            elif len(cell_keys) > FULL_CELL_ENTRIES * len(first_indices):
                sums[1:] = np.add.reduceat(
                    statistic.take(row_ids[start:end]), first_indices
                ).cumsum()
            else:
                sums[1:] = (
                    statistic.take(row_ids[start:end]).cumsum().take(last_indices)
                )
        if rules.split_slots:
            chunk_splits.append(
                Histogram(
                    cell_keys.take(first_indices), np.diff(prefix_sums)
                ).best_splits(rules)
            )
        else:
            chunk_splits.append(
                find_best_splits(cell_keys.take(first_indices), prefix_sums, rules)
            )
    return Splits(*map(np.concatenate, zip(*chunk_splits)))


def _is_impure(leaf_ids: np.ndarray, labels: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return a mask of the nodes with more than one distinct label. Splitting a pure node yields no gain."""
    reference_labels = np.zeros(n_nodes)
    reference_labels[leaf_ids] = labels
    return np.bincount(leaf_ids, labels != reference_labels[leaf_ids], n_nodes) > 0
