"""Tests that columnar and per-entry tree operations produce the same leaves and histograms."""

from __future__ import annotations

import numpy as np
import pytest

from tablewright.models.trees.growth import GrowingTree
from tablewright.models.trees.histograms import EncodedRows, Histogram, GrowthRules
from tablewright.models.trees.nodes import COMPARED_NODES, MIN_COMPARED_ROWS, SparseRows
from tablewright.models.trees.subtrees import grow_subtree

RNG = np.random.default_rng(3)
BINS = RNG.integers([0, -1, -3, 1, -300], [2, 2, 0, 5, 300], (2 * MIN_COMPARED_ROWS, 5))
SPARSE_ROWS = SparseRows.of(
    (BINS != 0).sum(axis=1), BINS.nonzero()[1], BINS[BINS != 0].astype(np.int16)
)
LABELS = BINS[:, :4].sum(axis=1) + BINS[:, 4] / 100 + RNG.normal(size=len(BINS))
SAMPLED_INDICES = np.flatnonzero(RNG.random(len(BINS)) < 0.7)
SPLIT_RULES = GrowthRules(1, (2.0**-20, 2.0**-20), (1, 2))
GRADIENT_STATS = SPLIT_RULES.statistics(
    np.ones(len(BINS)), -2 * LABELS[:, None], np.full((len(BINS), 1), 2.0)
)


@pytest.mark.parametrize("slots", [None, [1, 4], []])
@pytest.mark.parametrize(
    "chosen",
    [SAMPLED_INDICES, SAMPLED_INDICES[:1], SAMPLED_INDICES[:0]],
    ids=["many", "one", "none"],
)
def test_columnar_histogram_matches_per_entry_histogram(slots, chosen):
    encoded = EncodedRows.of(SPARSE_ROWS)
    rules = SPLIT_RULES._replace(slots=slots)
    nodes = chosen % 3 * 2
    actual = Histogram.of_columns(
        encoded.indexed(),
        encoded.codes[rules.sees(encoded.codes)],
        chosen,
        nodes,
        GRADIENT_STATS[:, chosen],
    )
    np.testing.assert_equal(
        actual,
        Histogram.of(
            rules.visible(encoded.take(chosen)), nodes, GRADIENT_STATS[:, chosen]
        ),
    )


@pytest.mark.parametrize("depth", [3, 10])
@pytest.mark.parametrize("kind", [np.int16, np.float64])
def test_columnar_traversal_matches_stepwise_traversal(depth, kind):
    tree = grow_subtree(
        GrowingTree.start(SPLIT_RULES._replace(max_depth=depth)),
        SPARSE_ROWS,
        LABELS,
        GRADIENT_STATS,
    )
    assert (len(tree.left) > COMPARED_NODES) == (depth == 10)
    indexed_rows = SPARSE_ROWS._replace(
        values=SPARSE_ROWS.values.astype(kind)
    ).indexed()
    np.testing.assert_array_equal(indexed_rows.column(4), BINS[:, 4])
    np.testing.assert_array_equal(tree.leaves(indexed_rows), tree.leaves(SPARSE_ROWS))
    np.testing.assert_array_equal(
        tree.predict(indexed_rows, SAMPLED_INDICES),
        tree.predict(SPARSE_ROWS)[SAMPLED_INDICES],
    )
