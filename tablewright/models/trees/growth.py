"""Spark job that splits the frontier nodes of any number of trees in a single pass over the shards."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from tablewright.models.trees.binning import BinnedRows, Shard
from tablewright.models.trees.histograms import (
    CODE_BITS,
    NODE_SHIFT,
    Histogram,
    GrowthRules,
    Splits,
)
from tablewright.models.trees.nodes import Tree
from tablewright.runtime.arrays import Batches, matrix_to_list_array
from tablewright.runtime.ragged import iter_rows

# Collect histograms whose worst-case total size fits this limit. Larger ones are shuffled and searched on executors.
MAX_COLLECTED_BYTES = 32 << 20
MERGED_BYTES_PER_TASK = 64 << 20
# One node may hold nearly all rows. To avoid skew, frontiers up to this size spread every node across all partitions.
SPREAD_NODES = 32
# Once entries times outputs reaches this threshold, caching a level's histogram is cheaper than recomputing it. A cached
# histogram's query plan includes those of all earlier levels, so only a tree's first levels are cached.
MIN_KEPT_ENTRIES, KEPT_LEVELS = 50_000_000, 4
HISTOGRAM_COLUMNS = ["tree", "part", "is_above", "cells", "sums"]
HISTOGRAM_SCHEMA = "tree long, part long, is_above boolean, cells binary, sums binary"
SPLIT_SCHEMA = "node long, gain double, luck double, slot long, threshold long, left array<long>, total array<long>"

# Takes a shard, the Arrow row it was read from, a tree index and candidate row indices within the shard. Returns the
# indices of the rows used to train that tree, and their statistics.
StatisticsFn = Callable[
    [Shard, pa.StructScalar, int, np.ndarray], tuple[np.ndarray, np.ndarray]
]


class GrowingTree(NamedTuple):
    """A partially grown tree, whose `frontier` holds the leaves still to be searched for a split."""

    rules: GrowthRules
    tree: Tree
    frontier: np.ndarray

    @classmethod
    def start(cls, rules: GrowthRules, depth: int = 0) -> GrowingTree:
        """Create a tree with only a root node."""
        return cls(
            rules,
            Tree.of_leaves(np.array([depth]), np.zeros((1, rules.n_outputs))),
            np.array([0]),
        )

    def places(self, leaves: np.ndarray) -> np.ndarray:
        """Return each leaf's position in the frontier, or -1 if it is not in the frontier."""
        positions = np.full(len(self.tree.left), -1)
        positions[self.frontier] = np.arange(len(self.frontier))
        return positions[leaves]

    def grown(
        self,
        splits: Splits,
        frontier_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> GrowingTree:
        """Grow the tree one level. `frontier_filter` selects the next frontier by the new leaves' summed statistics."""
        nodes = self.frontier[splits.node]
        is_split = splits.gain > 0
        parents = nodes[is_split]
        left = splits.left[is_split]
        n_nodes = len(self.tree.left)
        sums = (
            np.stack([left, splits.total[is_split] - left], axis=1)
            .reshape(2 * len(left), left.shape[1])
            .T
        )
        children = Tree.of_leaves(
            np.repeat(self.tree.depth[parents] + 1, 2), self.rules.newton(sums)[0].T
        )
        tree = Tree(*map(np.concatenate, zip(self.tree, children)))
        tree.value[nodes] = self.rules.newton(splits.total.T)[0].T
        tree.slot[parents], tree.threshold[parents] = (
            splits.slot[is_split],
            splits.threshold[is_split],
        )
        tree.left[parents], tree.gain[parents] = (
            n_nodes + 2 * np.arange(len(parents)),
            splits.gain[is_split],
        )
        in_frontier = (children.depth < self.rules.max_depth) & (
            frontier_filter(sums) if frontier_filter else True
        )
        return GrowingTree(self.rules, tree, n_nodes + np.flatnonzero(in_frontier))


class LevelSplits(NamedTuple):
    """The best splits of a tree's frontier nodes, and their histogram if it was collected to the driver.

    A larger histogram may be cached in the DataFrame `kept` until `unpersist_levels` is called.
    """

    splits: Splits
    histogram: Histogram | None = None
    kept: DataFrame | None = None

    @property
    def heavier_children(self) -> np.ndarray:
        """The index, among all of the level's children, of each split's child with the greater total weight."""
        is_split = self.splits.gain > 0
        return 2 * np.arange(is_split.sum()) + (
            2 * self.splits.left[is_split, 0] < self.splits.total[is_split, 0]
        )

    def of_all_children(self, lighter: Histogram) -> Histogram:
        """Build the next level's histogram by subtraction: a heavier child is its parent minus its lighter sibling."""
        heavier_child = np.full(self.splits.node.max() + 1, -1)
        heavier_child[self.splits.node[self.splits.gain > 0]] = self.heavier_children
        cells = (
            heavier_child[self.histogram.cells >> NODE_SHIFT] << NODE_SHIFT
            | self.histogram.cells & CODE_BITS
        )
        parent_hist = Histogram(cells, self.histogram.sums).only(cells >= 0)
        merged = Histogram.merged(
            [
                lighter,
                parent_hist,
                Histogram(lighter.cells ^ 1 << NODE_SHIFT, -lighter.sums),
            ]
        )
        return merged.only(merged.sums.any(axis=0))


def unpersist_levels(levels: Iterable[LevelSplits]) -> None:
    """Unpersist the cached histograms of the given levels."""
    for cached_df in {level.kept for level in levels} - {None}:
        cached_df.unpersist()


def find_splits(
    rows: BinnedRows,
    shards: DataFrame,
    trees: Sequence[GrowingTree],
    statistics_fn: StatisticsFn,
    parent_levels: Sequence[LevelSplits | None] = (),
) -> list[LevelSplits]:
    """Find the best split of every frontier node. `shards` are those of `rows`, possibly with extra columns.

    If a frontier holds all children of its level in `parent_levels`, only the lighter children need be aggregated.
    Tasks are stateless, so a failed task can simply be retried.
    """
    n_cells = [
        min(rows.n_entries, len(growing.frontier) * rows.n_bins) for growing in trees
    ]
    cell_bytes = 8 * (3 + 2 * trees[0].rules.n_outputs)
    can_collect = (
        sum(min(rows.n_entries, n * rows.n_shards) for n in n_cells) * cell_bytes
        <= MAX_COLLECTED_BYTES
    )
    # Each level is a short job, so avoid scheduling more task waves than its size requires.
    n_cores = shards.sparkSession.sparkContext.defaultParallelism
    # Cached histograms need the same partitioning on every level.
    can_cache = (
        bool(parent_levels)
        and not can_collect
        and rows.n_entries * trees[0].rules.n_outputs >= MIN_KEPT_ENTRIES
    )
    max_cells = max(
        *n_cells, can_cache * min(rows.n_entries, 2**KEPT_LEVELS * rows.n_bins)
    )
    n_parts, n_tasks = (
        max(n_cores, n * cell_bytes // MERGED_BYTES_PER_TASK)
        for n in (max_cells, sum(n_cells))
    )
    depths = [int(growing.tree.depth.max()) for growing in trees]
    can_cache = can_cache and max(depths) <= KEPT_LEVELS
    reusable_levels = {
        tree_id: level
        for tree_id, level in enumerate(parent_levels)
        if level
        and (level.histogram if can_collect else can_cache and level.kept is not None)
    }
    skipped_nodes = {
        tree_id: level.heavier_children for tree_id, level in reusable_levels.items()
    }

    def iter_histograms(batches: Batches) -> Iterator[tuple[int, Histogram]]:
        for block in iter_rows(batches):
            shard = Shard.read(block)
            for tree_id, growing in enumerate(trees):
                positions = growing.places(np.arange(len(growing.tree.left)))
                leaves = shard.leaves(growing.tree)
                positions[growing.frontier[skipped_nodes.get(tree_id, [])]] = -1
                row_indices, stats = statistics_fn(
                    shard, block, tree_id, np.flatnonzero((positions >= 0).take(leaves))
                )
                yield tree_id, shard.histogram(
                    growing.rules,
                    row_indices,
                    positions.take(leaves.take(row_indices)),
                    stats,
                )

    def build_histograms(batches: Batches) -> Batches:
        for tree_id, histogram in (
            _sum_by_tree(iter_histograms(batches))
            if can_collect
            else iter_histograms(batches)
        ):
            # Per-node feature sampling needs each node in one partition, which passing one node per partition ensures.
            growing = trees[tree_id]
            n_nodes = (
                n_parts
                if growing.rules.split_slots
                else math.ceil(len(growing.frontier) / SPREAD_NODES)
            )
            parts = (
                [(0, histogram)] if can_collect else histogram.divided(n_nodes, n_parts)
            )
            # Offset the partition ID by the tree ID so that each tree starts on a different task.
            if records := [
                (tree_id, tree_id + part, False, *_serialize_histogram(hist))
                for part, hist in parts
            ]:
                yield pa.record_batch(list(zip(*records)), HISTOGRAM_COLUMNS)

    histograms = shards.mapInArrow(build_histograms, HISTOGRAM_SCHEMA)
    rules = [growing.rules for growing in trees]
    if can_collect:
        merged = {
            tree_id: hist
            for tree_id, *_, hist in _merge_histograms(sorted(histograms.collect()))
        }
        merged |= {
            tree_id: level.of_all_children(merged[tree_id])
            for tree_id, level in reusable_levels.items()
        }
        results = {
            tree_id: LevelSplits(hist.best_splits(rules[tree_id]), hist)
            for tree_id, hist in merged.items()
        }
    else:
        cache = can_cache and any(
            depth < min(KEPT_LEVELS, rule.max_depth - 1)
            for depth, rule in zip(depths, rules)
        )
        results = dict(
            _find_splits_distributed(histograms, rules, n_tasks, reusable_levels, cache)
        )
    return [
        results.get(tree_id) or LevelSplits(_empty_splits(rule))
        for tree_id, rule in enumerate(rules)
    ]


def _empty_splits(rules: GrowthRules) -> Splits:
    return Histogram(
        np.zeros(0, np.int64), np.zeros((1 + 2 * rules.n_outputs, 0))
    ).best_splits(rules)


def _sum_by_tree(
    histograms: Iterable[tuple[int, Histogram]],
) -> Iterable[tuple[int, Histogram]]:
    sums = {}
    for tree_id, histogram in histograms:
        sums[tree_id] = (
            Histogram.merged([sums[tree_id], histogram])
            if tree_id in sums
            else histogram
        )
    return sums.items()


def _serialize_histogram(histogram: Histogram) -> tuple[bytes, bytes]:
    return histogram.cells.tobytes(), histogram.sums.tobytes()


def _merge_histograms(
    sorted_rows: Iterable[Sequence],
) -> Iterator[tuple[int, int, bool, Histogram]]:
    """Merge a sorted stream of serialized histograms by tree, partition and level."""
    for key, rows in groupby(
        (row for row in sorted_rows if row[3]), lambda row: row[:3]
    ):
        buffer, n_unmerged_bytes = [], 0
        for *_, cells, sums in rows:
            buffer.append(
                Histogram(
                    np.frombuffer(cells, np.int64),
                    np.frombuffer(sums).reshape(-1, len(cells) // 8),
                )
            )
            n_unmerged_bytes += len(sums)
            if n_unmerged_bytes > MERGED_BYTES_PER_TASK:
                buffer = [Histogram.merged(buffer)]
                n_unmerged_bytes = 0
        yield *key, Histogram.merged(buffer)


@lru_cache(maxsize=64)
def _find_partition_keys(spark: SparkSession, n_tasks: int) -> str:
    """Return a SQL array literal with one key that hashes to each partition, so that no task is left idle."""
    keys = (
        spark.range(64 * n_tasks)
        .groupBy(pmod(F.hash("id"), lit(n_tasks)))
        .min("id")
        .toArrow()[1]
    )
    return f"array({', '.join(f'{key}L' for key in sorted(keys.to_pylist()))})"


def _find_splits_distributed(
    histograms: DataFrame,
    rules: Sequence[GrowthRules],
    n_tasks: int,
    parents: Mapping[int, LevelSplits],
    cache: bool,
) -> Iterator[tuple[int, LevelSplits]]:
    """Find the same splits as a driver-side search, collecting only the best candidate per node and partition."""
    parent_splits = {tree_id: level.splits for tree_id, level in parents.items()}

    def search_partition(batches: Batches) -> Batches:
        merged = _merge_histograms(
            list(row.as_py().values()) for row in iter_rows(batches)
        )
        for (tree_id, part), levels in groupby(merged, lambda row: row[:2]):
            hist, *parent_hists = (row[-1] for row in levels)
            hist = (
                LevelSplits(parent_splits[tree_id], *parent_hists).of_all_children(hist)
                if parent_hists
                else hist
            )
            splits = hist.best_splits(rules[tree_id])
            # Store the partition's histogram only on the row of its first split.
            records = [
                (
                    tree_id,
                    part,
                    True,
                    *(_serialize_histogram(hist) if cache else (b"", b"")),
                )
            ]
            records += [(tree_id, part, False, b"", b"")] * (len(splits.node) - 1)
            columns = splits._replace(
                left=matrix_to_list_array(splits.left),
                total=matrix_to_list_array(splits.total),
            )
            yield pa.record_batch(
                [*zip(*records), *columns], [*HISTOGRAM_COLUMNS, *Splits._fields]
            )

    for tree_id, level in parents.items():
        histograms = histograms.union(
            level.kept.filter(f"is_above and tree = {tree_id}").drop(*Splits._fields)
        )
    keys = _find_partition_keys(histograms.sparkSession, n_tasks)
    partitioned_df = histograms.repartition(n_tasks, expr(f"{keys}[part % {n_tasks}]"))
    sorted_df = partitioned_df.sortWithinPartitions("tree", "part", "is_above")
    splits_df = sorted_df.mapInArrow(
        search_partition, f"{HISTOGRAM_SCHEMA}, {SPLIT_SCHEMA}"
    )
    cached_df = splits_df.persist() if cache else None
    candidates = sorted(splits_df.drop(*HISTOGRAM_COLUMNS[1:]).collect())
    if not candidates:
        splits_df.unpersist()
    for tree_id, rows in groupby(candidates, lambda row: row.tree):
        best_by_node = {row.node: row[1:] for row in rows}
        yield tree_id, LevelSplits(
            Splits(*map(np.array, zip(*best_by_node.values()))), kept=cached_df
        )
