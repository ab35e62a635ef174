"""Test that training on per-batch id counts matches training with embedding lookups."""

from __future__ import annotations

import numpy as np
import pytest

from tablewright.models import counted_layers
from tablewright.models.counted_layers import CountLayers, select_layers_class
from tablewright.models.inputs import WordBags, Features, FeatureSpace, Inputs
from tablewright.models.layers import LEARNING_RATES, Layers, NetworkParams
from tablewright.models.network import Network
from tablewright.models.shards import (
    Objective,
    Shard,
    TrainingRound,
    initial_state,
    run_round,
)

LEVELS = {"colour": list("abc"), "words": list("defghijklmnopqrstuvw")}


def assert_same_training_round(
    features: Features, inputs: Inputs, params: NetworkParams
) -> None:
    space = FeatureSpace(
        features, {name: LEVELS[name] for name in (*features.categorical, "words")}
    )
    network = Network(
        space,
        params,
        [0, 1, 2],
        0.0,
        1.0,
        np.zeros(1),
        np.ones(1),
        np.arange(space.n_ids) > 0,
    )
    row_ids = np.arange(len(inputs.ids))
    lookup_objective = Objective(network, [0], np.array([1, 2, 0.5]))
    shard = Shard(0, inputs, row_ids % 3 * 1.0, row_ids % 5 // 4)
    training_round = TrainingRound(initial_state(network), range(2))
    training_round.state[0, -30:] += 0.1
    assert (
        select_layers_class(space, params, 100),
        select_layers_class(space, params, 10**6),
    ) == (Layers, CountLayers)
    count_update = run_round(
        lookup_objective._replace(arithmetic=CountLayers), training_round, shard, 2
    )
    for actual, expected in zip(
        count_update, run_round(lookup_objective, training_round, shard, 2)
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-4, atol=1e-3)


@pytest.mark.parametrize("optimizer", LEARNING_RATES)
@pytest.mark.parametrize("units, filled_share", [(8, 0.7), (5, 0.7), (8, 0.01), (8, 0)])
def test_word_sequence_training_matches_lookup(
    optimizer, units, filled_share, monkeypatch
):
    monkeypatch.setattr(counted_layers, "BATCHES_AT_ONCE", 3)
    rng = np.random.default_rng(0)
    ids = rng.integers([1, 4, 4, 4], [4, 24, 24, 24], (192, 4)) * (
        rng.random((192, 4)) < filled_share
    )
    features = Features(["x"], ["colour"], sequence="words", sequence_length=3)
    params = NetworkParams([units], [0.3], "tanh", optimizer, batch_size=16, l2=0.001)
    assert_same_training_round(features, Inputs(rng.normal(size=(192, 1)), ids), params)


@pytest.mark.parametrize("optimizer", LEARNING_RATES)
@pytest.mark.parametrize("categories", [[], ["colour"]])
def test_bag_of_words_training_matches_lookup_with_duplicates_and_empty_bags(
    optimizer, categories, monkeypatch
):
    monkeypatch.setattr(counted_layers, "BATCHES_AT_ONCE", 3)
    rng = np.random.default_rng(0)
    sizes = rng.integers(12, size=203)
    bags = WordBags.of_sizes(rng.integers(4, 21, sizes.sum()), sizes)
    inputs = Inputs(
        rng.normal(size=(203, 1)), rng.integers(4, size=(203, len(categories))), bags
    )
    params = NetworkParams([8], [0.3], "tanh", optimizer, batch_size=16)
    assert_same_training_round(
        Features(["x"], categories, sequence="words"), inputs, params
    )
