"""Test random forests against an exhaustive search, and feature elimination on synthetic data with known signals."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from tablewright.models import forest as forest_module
from tablewright.models.forest import (
    ForestResult,
    ForestParams,
    ForestPlan,
    fit_forests,
)
from tablewright.models.sparse_inputs import IndicatorInputs
from tablewright.models.trees.binning import BinnedRows
from tablewright.models.trees.growth import GrowingTree
from tablewright.models.trees.histograms import EncodedRows, Histogram, GrowthRules
from tablewright.models.trees.nodes import SparseRows
from tablewright.models.trees.subtrees import grow_subtree
from tests.support.trees import make_sparse_df


def test_splits_and_elimination_are_unbiased_across_identical_features(spark):
    values = np.random.default_rng(0).normal(size=300)
    rows = BinnedRows.of(
        make_sparse_df(spark, np.tile(values[:, None], 4), y=np.sin(40 * values)),
        "id",
        "y",
    )
    assert min(fit_forests(rows, [ForestPlan(range(4))])[0].importances.values()) > 0.1
    assert (
        30
        < np.mean(ForestResult(dict.fromkeys(range(100), 0.0), None).strongest(20))
        < 70
    )


def test_feature_importance_handles_over_ten_thousand_categories(spark):
    columns = [
        "id",
        *(f"if(id % 5 = {n}, 'usual', string(id)) as c{n}" for n in range(5)),
        "int(id % 5 = 3) as label",
    ]
    df = spark.range(2_600).selectExpr(*columns)
    encoder = IndicatorInputs.fit(df, [], [f"c{n}" for n in range(5)])
    names, _ = encoder.describe()
    (forest,) = fit_forests(
        BinnedRows.of(encoder.transform(df), "id", "label"),
        [ForestPlan(range(len(names)))],
    )
    assert len(names) == 10_405 and names[forest.strongest(1)[0]] == "c3_usual"


def test_rows_are_shuffled_to_subtrees_in_one_record_per_shard(spark, monkeypatch):
    record_counts = []
    original_by_block = forest_module.by_block

    def by_block_spy(records, *args):
        record_counts.append(records.count())
        return original_by_block(records, *args)

    monkeypatch.setattr(forest_module, "by_block", by_block_spy)
    matrix = np.random.default_rng(0).normal(size=(500, 3))
    rows = BinnedRows.of(make_sparse_df(spark, matrix, y=matrix[:, 1]), "id", "y")
    assert fit_forests(rows, [ForestPlan(range(3))], ForestParams(n_trees=3))[
        0
    ].strongest(1) == [1]
    assert record_counts == [3 * 2 * rows.n_shards]


def test_sort_based_subtree_matches_level_wise_histogram_tree():
    rng = np.random.default_rng(0)
    rules = GrowthRules(1, (2.0**-20, 2.0**-20), (1, 2))
    bins = rng.integers(-5, 20, (6_000, 6))
    labels, (row_ids, feature_ids) = (
        bins[:, 0] * bins[:, 1] + rng.normal(size=6_000)
    ).round(), np.nonzero(bins)
    rows = SparseRows(
        6_000, row_ids << 32 | feature_ids, bins[row_ids, feature_ids].astype(np.int16)
    )
    statistics = rules.statistics(
        np.ones(6_000), -2 * labels[:, None], np.full((6_000, 1), 2.0)
    )
    reference = GrowingTree.start(rules)
    while len(reference.frontier):
        nodes = reference.places(reference.tree.leaves(rows))
        active_rows = np.flatnonzero(nodes >= 0)
        histogram = Histogram.of(
            EncodedRows.of(rows).take(active_rows),
            nodes[active_rows],
            statistics[:, active_rows],
        )
        reference = reference.grown(histogram.best_splits(rules))
    subtree = grow_subtree(GrowingTree.start(rules), rows, labels, statistics)
    splits = [
        sorted(zip(tree.depth, tree.slot, tree.threshold, tree.gain))
        for tree in (subtree, reference.tree)
    ]
    assert splits[0] == splits[1]
    np.testing.assert_array_equal(subtree.predict(rows), reference.tree.predict(rows))


def test_exact_gain_is_computed_only_for_best_split_candidates(monkeypatch):
    rng = np.random.default_rng(0)
    rules = GrowthRules(1, (2.0**-20, 2.0**-20), (1, 2))
    bins = rng.integers(-30, 30, (2_000, 8))
    split_counts = []
    original_newton = GrowthRules.newton
    labels, (row_ids, feature_ids) = (bins[:, 5] > -7) + 0.1 * rng.normal(
        size=2_000
    ), np.nonzero(bins)
    rows = EncodedRows.of(
        SparseRows(2_000, row_ids << 32 | feature_ids, bins[row_ids, feature_ids])
    )
    statistics = rules.statistics(
        np.ones(2_000), -2 * labels[:, None], np.full((2_000, 1), 2.0)
    )
    monkeypatch.setattr(
        GrowthRules,
        "newton",
        lambda self, sums: split_counts.append(sums.shape[1])
        or original_newton(self, sums),
    )
    splits = Histogram.of(rows, np.zeros(2_000, int), statistics).best_splits(rules)
    assert (*splits.slot, *splits.threshold) == (5, -7) and max(split_counts) < 5
