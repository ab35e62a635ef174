"""Random forests of any depth on sparse rows, used to evaluate features by importance and held-out error.

As in PLANET (Panda et al., 2009), the top levels of every tree are split in distributed passes over all shards. Once a
node's rows fit in one task, they are shuffled there and its subtree is grown locally by the same rules. Fully grown
trees are as large as their training data, so they are never collected to the driver: Spark aggregates their split
gains, and the held-out rows are shuffled to the subtrees for scoring.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tablewright.functions.randomness import DEFAULT_SEED
from tablewright.models.trees.binning import (
    MAX_SHARD_ENTRIES,
    BinnedRows,
    Shard,
    encode_targets,
)
from tablewright.models.trees.growth import GrowingTree, find_splits
from tablewright.models.trees.histograms import GrowthRules, hash_to_uniform
from tablewright.models.trees.nodes import SparseRows, Tree
from tablewright.models.trees.subtrees import prune_tree, grow_subtree
from tablewright.runtime.arrays import Batches, matrix_to_list_array
from tablewright.runtime.blocks import BLOCK_COL, by_block
from tablewright.runtime.ragged import (
    to_binary_array,
    get_bytes_and_offsets,
    iter_rows,
    find_run_offsets,
)
from tablewright.runtime.reuse import IterativeState
from tablewright.runtime.sizing import create_local_df, get_num_partitions

# Poisson(1) CDF: the probability that a bootstrap sample contains a row at most 0, 1, 2, ... times.
POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
# Shuffle records hold a shard's rows for one subtree as packed arrays. The block id encodes the node and the tree.
SHUFFLE_ROW_DTYPES = {
    "ids": np.int64,
    "parts": np.int32,
    "labels": np.float64,
    "n_drawn": np.int8,
    "sizes": np.int32,
}
SHUFFLE_DTYPES = SHUFFLE_ROW_DTYPES | {"slots": np.int32, "bins": np.int16}
SHUFFLE_SCHEMA = f"{BLOCK_COL} long, piece long" + "".join(
    f", {name} binary" for name in SHUFFLE_DTYPES
)
# Approximate limit on large subtrees per task, because a task sorts the rows of all its subtrees before it starts.
SUBTREES_PER_TASK = 8
# `amount` is a feature's split gain or, for negative slots (one per output), one tree's residual on held-out row `id`.
TREE_STATS_SCHEMA = "forest long, slot long, id long, amount double"
# A finished subtree, its sorted row ids and their leaf assignments, as packed arrays for reuse in the next fit.
SUBTREE_DTYPES = (
    *Tree(np.int32, np.int16, np.int32, np.float64, np.int32, np.float64),
    np.int64,
    np.int32,
)
SUBTREE_SCHEMA = f"{BLOCK_COL} long, piece long, kept array<binary>"
# One tree's class probabilities for a held-out row, stored as fixed-point integers so that their sums are exact.
VOTE_SCHEMA = "forest long, tree long, id long, part int, label int, votes array<int>"
VOTE_UNIT = 2.0**-20


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters.

    Each tree trains on a bootstrap sample (or on every row once if `bootstrap` is false) and a random `column_share`
    of the features. Without `max_depth` it grows until its leaves are pure. With `max_features`, each split considers
    only that many randomly sampled features. Subtrees with up to `task_entries` non-zero values are finished in a
    single task; this threshold does not affect the results.
    """

    n_trees: int = 10
    max_depth: int | None = None
    min_leaf_rows: int = 1
    column_share: float = 1.0
    seed: int = DEFAULT_SEED
    task_entries: int = MAX_SHARD_ENTRIES
    max_features: int | None = None
    bootstrap: bool = True


class ForestPlan(NamedTuple):
    """The feature slots a forest may use, the data parts to train it on, and the held-out parts to test it on."""

    features: Sequence[int]
    train_on: Sequence[int] = (0,)
    test_on: Sequence[int] = ()


class ForestResult(NamedTuple):
    """Feature importances (shares of the squared error reduction) and the held-out MSE, if any rows were held out.

    For classification, errors are computed on class probabilities, which yields Gini importances.
    """

    importances: dict[int, float]
    mse: float | None

    @property
    def features(self) -> list[int]:
        """The feature slots available to the forest."""
        return list(self.importances)

    def strongest(self, n_features: int) -> list[int]:
        """Return the `n_features` most important features in their original order, breaking ties with a seeded hash."""
        tiebreakers = hash_to_uniform(np.array(self.features, np.int64), DEFAULT_SEED)
        ranked = sorted(
            zip(self.importances.values(), tiebreakers, self.features), reverse=True
        )
        return sorted(feature for *_, feature in ranked[:n_features])


class _TreeSpec(NamedTuple):
    """The fixed training configuration of one tree in one forest."""

    forest: int
    plan: ForestPlan
    rules: GrowthRules
    n_classes: int | None
    center: np.ndarray
    number: int
    bootstrap: bool

    def draws(self, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's bootstrap count and a mask of the rows that are either sampled or held out."""
        n_drawn = (
            np.searchsorted(
                POISSON_CDF, hash_to_uniform(shard.draws, *self.rules.seeds)
            )
            if self.bootstrap
            else 1
        )
        n_drawn *= np.isin(shard.parts, self.plan.train_on)
        return n_drawn, (n_drawn > 0) | np.isin(shard.parts, self.plan.test_on)

    def deviations(self, labels: np.ndarray) -> np.ndarray:
        """Return the mean-centered targets that the tree is fitted to."""
        return encode_targets(labels, self.n_classes) - self.center

    def statistics(self, labels: np.ndarray, n_drawn: np.ndarray) -> np.ndarray:
        gradients = -2 * self.deviations(labels)
        return (
            self.rules.statistics(
                np.ones(len(labels)), gradients, np.full(gradients.shape, 2.0)
            )
            * n_drawn
        )


class _Subtree(NamedTuple):
    """A finished subtree, its sorted training `own_ids` and their `leaves`, and held-out rows with predicted `values`."""

    tree: Tree
    own_ids: np.ndarray
    leaves: np.ndarray
    ids: np.ndarray
    parts: np.ndarray
    labels: np.ndarray
    values: np.ndarray


def _build_tree_specs(
    rows: BinnedRows, plans: Sequence[ForestPlan], params: ForestParams
) -> list[_TreeSpec]:
    limits = {
        "max_depth": params.max_depth or math.inf,
        "min_leaf_weight": params.min_leaf_rows,
    }
    limits["split_slots"] = params.max_features
    specs = []
    for forest_idx, plan in enumerate(plans):
        column_params = {
            "column_share": params.column_share,
            "slots": np.array(plan.features, np.int64),
        }
        for tree_idx in range(params.n_trees):
            rules = GrowthRules(
                len(rows.center),
                rows.units,
                (params.seed, tree_idx),
                **limits,
                **column_params,
            )
            spec_args = rules, rows.n_classes, rows.center, tree_idx, params.bootstrap
            specs.append(_TreeSpec(forest_idx, plan._replace(features=()), *spec_args))
    return specs


def fit_forests(
    rows: BinnedRows, plans: Sequence[ForestPlan], params: ForestParams = ForestParams()
) -> list[ForestResult]:
    """Fit one forest per plan, sharing each pass over the data among all trees."""
    specs = _build_tree_specs(rows, plans, params)
    top_trees, searched_nodes = _grow_top_levels(rows, specs, params.task_entries)
    subtree_stats_df = _finish_subtrees(
        rows, specs, top_trees, searched_nodes, _subtree_stats, TREE_STATS_SCHEMA
    )
    return _summarize_forests(rows, plans, params, top_trees, subtree_stats_df)


@contextmanager
def shrinking_forests(
    rows: BinnedRows, params: ForestParams = ForestParams()
) -> Iterator[Callable[[Sequence[ForestPlan], bool], list[ForestResult]]]:
    """Yield an incremental `fit_forests` for plans whose feature sets only shrink between calls.

    A call with `keep` caches its trees for the next call. The best split stays the best when other features are
    removed, so a cached tree is regrown only below splits on removed features. The subtrees are stored in a table,
    and the results are identical to those of a fresh fit.
    """
    cached_top_trees: dict[int, tuple[Tree, list]] = {}

    def fit(plans: Sequence[ForestPlan], keep: bool) -> list[ForestResult]:
        specs = _build_tree_specs(rows, plans, params)
        grown = {
            i: entry
            for i, entry in cached_top_trees.items()
            if not entry[0].splits_beyond(specs[i].rules.slots).any()
        }
        is_valid = col("kept").isNotNull() & (col(BLOCK_COL) % len(specs)).isin(
            list(grown)
        )
        cached_subtrees_df = (
            state.current.filter(is_valid).select(*_parse_field_names(SUBTREE_SCHEMA))
            if grown
            else None
        )
        stale = [tree_idx for tree_idx in range(len(specs)) if tree_idx not in grown]
        grown.update(
            zip(
                stale,
                zip(
                    *_grow_top_levels(
                        rows,
                        [specs[tree_idx] for tree_idx in stale],
                        params.task_entries,
                    )
                ),
            )
        )
        top_trees, searched_nodes = zip(
            *(grown[tree_idx] for tree_idx in sorted(grown))
        )
        cached_top_trees.clear()
        # With `max_features`, a split's candidate features depend on the whole feature set, so trees can't be reused.
        keep = keep and not params.max_features
        # Requesting only the affected rows costs an extra shuffle, which is not worthwhile for a small table.
        incremental_trees = (
            set(grown).difference(stale) if rows.n_entries > params.task_entries else ()
        )
        results_df = _finish_subtrees(
            rows,
            specs,
            top_trees,
            searched_nodes,
            _subtree_stats,
            TREE_STATS_SCHEMA,
            cached_subtrees_df,
            keep,
            incremental_trees,
        )
        if keep:
            cached_top_trees.update(grown)
            state.advance(results_df)
            results_df = state.current.filter(isnull("kept")).select(
                *_parse_field_names(TREE_STATS_SCHEMA)
            )
        return _summarize_forests(rows, plans, params, top_trees, results_df)

    with IterativeState(
        create_local_df(rows.shards.sparkSession, [], SUBTREE_SCHEMA)
    ) as state:
        yield fit


def _summarize_forests(
    rows: BinnedRows,
    plans: Sequence[ForestPlan],
    params: ForestParams,
    top_trees: Sequence[Tree],
    subtree_stats_df: DataFrame,
) -> list[ForestResult]:
    """Aggregate the split gains of the top levels and the subtree statistics into one result per forest."""
    top_stats = pa.concat_tables(
        _gain_stats(tree_idx // params.n_trees, top_tree)
        for tree_idx, top_tree in enumerate(top_trees)
    )
    stats_df = subtree_stats_df.union(
        subtree_stats_df.sparkSession.createDataFrame(top_stats).coalesce(1)
    )
    totals_df = stats_df.groupBy("forest", "slot", "id").agg(
        F.sum("amount").alias("amount")
    )
    if any(plan.test_on for plan in plans):
        squared_error = when(
            col("slot") < 0, (col("amount") / params.n_trees) ** 2 * len(rows.center)
        )
        totals_df = totals_df.groupBy("forest", greatest("slot", lit(-1))).agg(
            avg(coalesce(squared_error, "amount"))
        )
    amounts = {
        (forest_idx, slot): amount
        for forest_idx, slot, amount in totals_df.drop("id").collect()
    }

    def build_result(forest_idx: int, plan: ForestPlan) -> ForestResult:
        gains = np.array(
            [amounts.get((forest_idx, slot), 0.0) for slot in plan.features]
        )
        # Round so that floating-point noise from the summation order cannot affect the feature ranking.
        importances = (gains / (gains.sum() or 1)).round(13).tolist()
        return ForestResult(
            dict(zip(plan.features, importances)), amounts.get((forest_idx, -1))
        )

    return [build_result(forest_idx, plan) for forest_idx, plan in enumerate(plans)]


def classify_held_out(
    rows: BinnedRows,
    plans: Sequence[ForestPlan],
    params: ForestParams,
    sizes: Sequence[int] = (),
) -> DataFrame:
    """Return `forest, n_trees, part, label, prediction` for each plan's held-out rows, with the plan index as `forest`.

    The prediction is the class with the highest mean probability; ties go to the lowest class index. A smaller forest
    is a prefix of a larger one, so a single fit covers all `sizes` up to `n_trees`, which is the default size.
    """
    specs = _build_tree_specs(rows, plans, params)
    sizes = sizes or [params.n_trees]
    votes_df = _finish_subtrees(
        rows,
        specs,
        *_grow_top_levels(rows, specs, params.task_entries),
        _votes,
        VOTE_SCHEMA,
    )

    def aggregate_votes(size: int) -> Column:
        included_votes = when(col("tree") < size, col("votes"))
        totals = F.array(
            *(F.sum(included_votes[index]) for index in range(rows.n_classes))
        )
        prediction = array_position(totals, array_max(totals)) - 1
        return struct(
            lit(size).alias("n_trees"), prediction.cast("double").alias("prediction")
        )

    predictions_df = votes_df.groupBy("forest", "id", "part", "label").agg(
        F.array(*map(aggregate_votes, sizes)).alias("verdicts")
    )
    return predictions_df.select("forest", "part", "label", inline("verdicts"))


def _grow_top_levels(
    rows: BinnedRows, specs: Sequence[_TreeSpec], task_entries: int
) -> tuple[list[Tree], list[list]]:
    """Split every root, then every node too large for one task. Return the trees and the nodes searched for splits."""
    top_trees = [GrowingTree.start(spec.rules) for spec in specs]
    searched_nodes = [[] for _ in specs]
    while unfinished := [
        tree_idx
        for tree_idx, top_tree in enumerate(top_trees)
        if len(top_tree.frontier)
    ]:

        def compute_row_stats(
            shard: Shard, _: pa.StructScalar, position: int, row_indices: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            spec = specs[unfinished[position]]
            n_drawn, is_used = spec.draws(shard)
            row_indices = row_indices[is_used[row_indices]]
            sizes = 1 + np.diff(shard.coded.bounds)[row_indices]
            return row_indices, np.vstack(
                [
                    spec.statistics(shard.labels[row_indices], n_drawn[row_indices]),
                    sizes,
                ]
            )

        split_results = find_splits(
            rows,
            rows.shards,
            [top_trees[tree_idx] for tree_idx in unfinished],
            compute_row_stats,
        )
        for tree_idx, (splits, *_) in zip(unfinished, split_results):
            searched_nodes[tree_idx] += top_trees[tree_idx].frontier.tolist()
            top_trees[tree_idx] = top_trees[tree_idx].grown(
                splits, lambda sums: sums[-1] > task_entries
            )
    return [top_tree.tree for top_tree in top_trees], searched_nodes


def _finish_subtrees(
    rows: BinnedRows,
    specs: Sequence[_TreeSpec],
    top_trees: Sequence[Tree],
    searched_nodes: Sequence[list],
    result_fn: Callable[[_TreeSpec, _Subtree], pa.Table],
    schema: str,
    cached_subtrees_df: DataFrame | None = None,
    keep: bool = False,
    incremental_trees: Collection[int] = (),
) -> DataFrame:
    """Shuffle the rows of each leaf in `top_trees` to a task, grow its subtree, and return the output of `result_fn`.

    With `keep`, each subtree is also returned as a `SUBTREE_SCHEMA` row. `cached_subtrees_df` holds such rows to resume
    from. For the cached trees in `incremental_trees`, only the training rows under reopened nodes are shuffled.
    """

    def request_rows(batches: Batches) -> Batches:
        for subtree in iter_rows(batches):
            tree_idx = subtree[BLOCK_COL].as_py() % len(top_trees)
            root, ids, leaves = _reopen_subtree(subtree["kept"], specs[tree_idx].rules)
            ids = ids[root.places(leaves) >= 0]
            yield pa.record_batch({"tree": np.full(len(ids), tree_idx), "ids": ids})

    def route_rows(batches: Batches) -> Batches:
        for block in iter_rows(batches):
            shard = Shard.read(block)
            for tree_idx, (spec, top_tree) in enumerate(zip(specs, top_trees)):
                leaves, (n_drawn, is_used) = top_tree.leaves(shard.rows), spec.draws(
                    shard
                )
                # A finished leaf can be arbitrarily large, so shuffle only its held-out rows, grouped by source shard.
                is_finished = np.isin(leaves, searched_nodes[tree_idx]) | (
                    top_tree.depth[leaves] >= spec.rules.max_depth
                )
                skip_training = is_finished | (tree_idx in incremental_trees)
                if tree_idx in incremental_trees:
                    trees, ids = (
                        block[name].values.to_numpy()
                        for name in ("asking_trees", "asked_ids")
                    )
                    skip_training[
                        np.searchsorted(shard.ids, ids[trees == tree_idx])
                    ] = False
                selected = np.flatnonzero(is_used & ~(skip_training & (n_drawn > 0)))
                selected = selected[np.argsort(leaves[selected], kind="stable")]
                coded, bounds = spec.rules.visible(
                    shard.coded.take(selected)
                ), find_run_offsets(leaves[selected])
                row_arrays = (
                    shard.ids[selected],
                    shard.parts[selected],
                    shard.labels[selected],
                    n_drawn[selected],
                    np.diff(coded.bounds),
                )
                entries = coded.sparse()
                first_rows = selected[bounds[:-1]]
                packed = [
                    *(
                        to_binary_array(values.astype(dtype), bounds)
                        for values, dtype in zip(
                            row_arrays, SHUFFLE_ROW_DTYPES.values()
                        )
                    ),
                    to_binary_array(
                        entries.slots.astype(np.int32), coded.bounds[bounds]
                    ),
                    to_binary_array(entries.values, coded.bounds[bounds]),
                ]
                shuffle_keys = (
                    leaves[first_rows] * len(top_trees) + tree_idx,
                    is_finished[first_rows] * shard.ids[0],
                )
                yield pa.record_batch(
                    [*shuffle_keys, *packed], _parse_field_names(SHUFFLE_SCHEMA)
                )

    def fit_subtree(group: pa.Table) -> pa.Table:
        node, tree_idx = divmod(group[BLOCK_COL][0].as_py(), len(top_trees))
        subtree = _finish_subtree(specs[tree_idx], top_trees[tree_idx], node, group)
        result = result_fn(specs[tree_idx], subtree)
        if not keep:
            return result
        subtree_arrays = *subtree.tree, subtree.own_ids, subtree.leaves
        serialized = [
            array.astype(dtype).tobytes()
            for array, dtype in zip(subtree_arrays, SUBTREE_DTYPES)
        ]
        subtree_row = pa.table(
            [group[BLOCK_COL][:1], group["piece"][:1], [serialized]],
            _parse_field_names(SUBTREE_SCHEMA),
        )
        return pa.concat_tables([result, subtree_row], promote_options="default")

    n_subtrees = sum(int((top_tree.left == 0).sum()) for top_tree in top_trees)
    n_full_tasks = (
        min(n_subtrees, len(top_trees) * rows.n_entries // MAX_SHARD_ENTRIES)
        // SUBTREES_PER_TASK
    )
    n_tasks = max(get_num_partitions(rows.shards.sparkSession), n_full_tasks)
    shards_df = (
        rows.with_requests(
            cached_subtrees_df.mapInArrow(request_rows, "tree long, ids long")
        )
        if incremental_trees
        else rows.shards
    )
    records_df = shards_df.mapInArrow(route_rows, SHUFFLE_SCHEMA)
    if cached_subtrees_df is not None:
        records_df = records_df.unionByName(
            cached_subtrees_df, allowMissingColumns=True
        )
    return by_block(records_df, n_tasks, "piece").applyInArrow(
        fit_subtree, f"{schema}, {SUBTREE_SCHEMA}" if keep else schema
    )


def _reopen_subtree(
    kept: pa.ListScalar, rules: GrowthRules
) -> tuple[GrowingTree, np.ndarray, np.ndarray]:
    """Deserialize a cached subtree and prune it to satisfy `rules`. Return it with its row ids and their new nodes."""
    *nodes, values, ids, leaves = (
        np.frombuffer(packed.as_buffer(), dtype)
        for packed, dtype in zip(kept, SUBTREE_DTYPES)
    )
    root, node_mapping = prune_tree(
        Tree(*nodes, values.reshape(len(nodes[0]), -1)), rules
    )
    return root, ids, node_mapping[leaves]


def _finish_subtree(
    planting: _TreeSpec, top_tree: Tree, node: int, group: pa.Table
) -> _Subtree:
    arrays = (
        get_bytes_and_offsets(group[name].fill_null(b""))[0].view(dtype)
        for name, dtype in SHUFFLE_DTYPES.items()
    )
    ids, parts, labels, n_drawn, sizes, slots, bins = arrays

    def select_rows(row_mask: np.ndarray) -> SparseRows:
        entry_mask = np.repeat(row_mask, sizes)
        return SparseRows.of(sizes[row_mask], slots[entry_mask], bins[entry_mask])

    root = GrowingTree.start(planting.rules, top_tree.depth[node])
    in_bag = n_drawn > 0
    held_out = n_drawn == 0
    root.tree.value[0] = top_tree.value[node]
    train_ids = np.sort(ids[in_bag])
    leaves = np.zeros(in_bag.sum(), np.int64)
    if "kept" in group.column_names and len(
        cached_subtrees := group["kept"].drop_null()
    ):
        root, train_ids, leaves = _reopen_subtree(cached_subtrees[0], planting.rules)
    positions = np.searchsorted(train_ids, ids[in_bag])
    is_open = root.places(leaves[positions]) >= 0
    refit_mask = in_bag.copy()
    refit_mask[in_bag], row_nodes = is_open, leaves[positions[is_open]]
    statistics = planting.statistics(labels[refit_mask], n_drawn[refit_mask])
    tree = grow_subtree(
        root, select_rows(refit_mask), labels[refit_mask], statistics, row_nodes
    )
    leaves[positions[is_open]], predictions = row_nodes, tree.predict(
        select_rows(held_out).indexed()
    )
    return _Subtree(
        tree,
        train_ids,
        leaves,
        ids[held_out],
        parts[held_out],
        labels[held_out],
        predictions,
    )


def _subtree_stats(planting: _TreeSpec, subtree: _Subtree) -> pa.Table:
    errors = subtree.values - planting.deviations(subtree.labels)
    ids, outputs = np.meshgrid(subtree.ids, np.arange(errors.shape[1]), indexing="ij")
    error_stats = _build_stats_table(
        planting.forest, -1 - outputs.ravel(), ids.ravel(), errors.ravel()
    )
    return pa.concat_tables([_gain_stats(planting.forest, subtree.tree), error_stats])


def _votes(planting: _TreeSpec, subtree: _Subtree) -> pa.Table:
    votes = np.rint((subtree.values + planting.center) / VOTE_UNIT).astype(np.int32)
    tree_columns = (
        np.full(len(votes), index) for index in (planting.forest, planting.number)
    )
    row_columns = subtree.ids, subtree.parts, subtree.labels.astype(np.int32)
    return pa.table(
        [*tree_columns, *row_columns, matrix_to_list_array(votes)],
        _parse_field_names(VOTE_SCHEMA),
    )


def _gain_stats(forest_idx: int, tree: Tree) -> pa.Table:
    slots, inverse = np.unique(tree.slot[tree.left > 0], return_inverse=True)
    return _build_stats_table(
        forest_idx,
        slots,
        0 * slots,
        np.bincount(inverse, tree.gain[tree.left > 0]).astype(float),
    )


def _build_stats_table(
    forest_idx: int, slots: np.ndarray, ids: np.ndarray, amounts: np.ndarray
) -> pa.Table:
    return pa.table(
        [np.full(len(slots), forest_idx), slots, ids, amounts],
        _parse_field_names(TREE_STATS_SCHEMA),
    )


def _parse_field_names(schema: str) -> list[str]:
    return schema.split()[::2]
