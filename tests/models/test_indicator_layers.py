"""Test networks trained together on one-hot inputs against networks trained individually with embedding lookups."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from tablewright.models import indicator_layers, stored_states
from tablewright.models import shards as shards_module
from tablewright.models import trainer as trainer_module
from tablewright.models.indicator_layers import IndicatorBatch
from tablewright.models.inputs import Features, FeatureSpace, Inputs
from tablewright.models.layers import LEARNING_RATES, NetworkParams
from tablewright.models.network import Network
from tablewright.models.shards import (
    Objective,
    Shard,
    TrainingRound,
    initial_state,
    run_round,
    run_rounds,
)
from tablewright.models.trainer import Candidate, network_trainer
from tablewright.operators.splitting import TRAIN, in_split
from tests.support.planted import NUMERIC_COLS

LEVELS = {"colour": list("abc"), "town": list("defghijklmnopqrstuvw")}
NETWORK_CONFIGS = [
    NetworkParams([8], [0.0], "relu"),
    NetworkParams([8, 5], [0.3, 0.5], "sigmoid", l1=0.001, l2=0.01),
    NetworkParams([6, 7], [0.0, 0.2], "tanh"),
]


def make_random_shard(shard_id: int, n_rows: int, n_id_cols: int) -> Shard:
    rng = np.random.default_rng(shard_id)
    ids = rng.integers([1, 4], [4, 24], (n_rows, 2)) * (rng.random((n_rows, 2)) < 0.9)
    inputs = Inputs(rng.normal(size=(n_rows, 2)), ids[:, :n_id_cols].astype(np.int32))
    return Shard(
        shard_id, inputs, ids[:, 0] % 3 * 1.0, (np.arange(n_rows) % 5 == 0) * 1
    )


@pytest.mark.parametrize("optimizer", LEARNING_RATES)
@pytest.mark.parametrize("shape", NETWORK_CONFIGS)
@pytest.mark.parametrize(
    "classes, levels", [(None, LEVELS), ([0, 1, 2], LEVELS), ([0, 1, 2], {})]
)
def test_updates_match_lookup_and_are_independent_of_shard_grouping(
    optimizer, shape, classes, levels, monkeypatch
):
    monkeypatch.setattr(indicator_layers, "ROWS_AT_ONCE", 40)
    space = FeatureSpace(Features(["x", "y"], list(levels)), levels)
    params = replace(shape, optimizer=optimizer, batch_size=16)
    id_mask = np.arange(space.n_ids) % 7 > 0
    network = Network(
        space, params, classes, 1.0, 0.02, np.zeros(2), np.ones(2), id_mask
    )
    lookup_objective = Objective(network, [0], np.array([1, 2, 0.5]))
    one_hot_objective = lookup_objective._replace(
        indicators=IndicatorBatch.of(space, network.sizes, 10**6)
    )
    shards = [
        make_random_shard(shard_id, n_rows, len(levels))
        for shard_id, n_rows in enumerate([150, 1, 203, 7])
    ]
    training_round = TrainingRound(initial_state(network)[[0, 0, 1, 2]], range(3, 5))
    training_round.state[0, -10:] += 0.1
    grouped_updates = list(
        run_rounds(
            [(0, one_hot_objective, training_round, shard) for shard in shards], 2
        )
    )
    assert sorted(shard_id for _, shard_id, _ in grouped_updates) == [0, 1, 2, 3]
    for _, shard_id, update in grouped_updates:
        np.testing.assert_equal(
            update, run_round(one_hot_objective, training_round, shards[shard_id], 2)
        )
        expected = run_round(lookup_objective, training_round, shards[shard_id], 2)
        np.testing.assert_allclose(update.tallies, expected.tallies, rtol=1e-5)
        np.testing.assert_allclose(update.dense, expected.dense, rtol=1e-3, atol=1e-2)
        np.testing.assert_allclose(
            update.table[expected.ids], expected.table, rtol=1e-3, atol=1e-2
        )
        assert not np.delete(update.table, expected.ids, axis=0).any()


def test_falls_back_to_lookup_for_small_shards_high_cardinality_and_sequences():
    low_cardinality = FeatureSpace(Features([], list(LEVELS)), LEVELS)
    high_cardinality = replace(
        low_cardinality, levels=LEVELS | {"town": list(map(str, range(1_000)))}
    )
    with_sequence = FeatureSpace(
        Features([], ["colour"], sequence="town", sequence_length=3), LEVELS
    )
    assert IndicatorBatch.of(
        low_cardinality, [0, 8, 1], 10**6
    ) and not IndicatorBatch.of(low_cardinality, [0, 8, 1], 1_000)
    assert not IndicatorBatch.of(
        high_cardinality, [0, 8, 1], 10**6
    ) and not IndicatorBatch.of(with_sequence, [0, 8, 1], 10**6)


def test_shared_tasks_give_same_weights_as_one_task_per_shard(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(
        trainer_module,
        "shard_count",
        lambda _: spark.sparkContext.defaultParallelism + 3,
    )
    space = FeatureSpace.fit(
        planted.filter(in_split(TRAIN)), Features(NUMERIC_COLS, ["zone"])
    )
    params = NetworkParams([8], [0.2], "tanh", batch_size=32, max_epochs=2)
    candidates = [Candidate(params), Candidate(params, ["x1", "zone_north"])]
    with network_trainer(planted, "id", "y", space) as trainer:
        lookup_fits = trainer.fit(candidates)
        monkeypatch.setattr(indicator_layers, "MIN_SHARD_ROWS", 0)
        shared_task_fits = trainer.fit(candidates)
        monkeypatch.setattr(trainer_module, "MAX_TRAVELLING_BYTES", 0)
        separate_task_fits = trainer.fit(candidates)
    for expected, shared, separate in zip(
        lookup_fits, shared_task_fits, separate_task_fits
    ):
        np.testing.assert_array_equal(shared.network.weights, separate.network.weights)
        np.testing.assert_allclose(
            shared.network.weights, expected.network.weights, atol=1e-5
        )


def test_shards_share_tasks_with_distributed_state(spark, planted, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    task_counts = []
    original_after_each_shard = stored_states._after_each_shard

    def after_each_shard_spy(blocks, states):
        task_counts.append(blocks.rdd.getNumPartitions())
        return original_after_each_shard(blocks, states)

    monkeypatch.setattr(stored_states, "_after_each_shard", after_each_shard_spy)
    monkeypatch.setattr(trainer_module, "shard_count", lambda _: n_cores + 3)
    monkeypatch.setattr(trainer_module, "MAX_TRAVELLING_BYTES", 0)
    monkeypatch.setattr(indicator_layers, "MIN_SHARD_ROWS", 0)
    with network_trainer(
        planted, "id", "y", FeatureSpace(Features(NUMERIC_COLS))
    ) as trainer:
        (fitted,) = trainer.fit([Candidate(NetworkParams(max_epochs=1))])
    assert task_counts == [n_cores] * 2 and fitted.scores[TRAIN].n_rows == 1_800


def test_classification_metrics_from_logits_handle_ties_and_extreme_values():
    space = FeatureSpace(Features(["x", "y"]))
    shard = make_random_shard(0, 300, 0)
    network = Network(
        space,
        NETWORK_CONFIGS[0],
        [0, 1, 2],
        0.0,
        1.0,
        np.zeros(2),
        np.ones(2),
        np.zeros(1, bool),
    )
    examples = shards_module._build_examples(
        Objective(network, [0], np.array([1, 2, 0.5])), shard
    )
    logits = np.random.default_rng(0).choice(np.float32([-200, 0, 1]), (3, 300))
    expected = shards_module._evaluate_outputs(
        network, network.finished(logits.T), examples, shard, 2
    )
    np.testing.assert_allclose(
        shards_module._evaluate_raw_outputs(network, logits, examples, shard, 2),
        expected,
        rtol=1e-6,
    )


@pytest.mark.parametrize("shape", NETWORK_CONFIGS)
@pytest.mark.parametrize("levels", [LEVELS, {}])
def test_feature_subsets_share_batches(shape, levels, monkeypatch):
    space = FeatureSpace(Features(["x", "y"], list(levels)), levels)
    objectives = []
    batch_calls = []
    for subset in (None, ["x", "town_e", "colour_b"], ["y"]):
        is_selected, id_mask = space.masks(subset)
        network = Network(
            space,
            replace(shape, batch_size=16),
            None,
            1.0,
            1.0,
            np.zeros(2),
            is_selected * 2.0,
            id_mask,
        )
        indicators = IndicatorBatch.of(space, network.sizes, 10**6)
        objectives.append(
            Objective(network, [0], None, indicators, full_scale=np.full(2, 2.0))
        )
    shards = [make_random_shard(n, 100 + 30 * n, len(levels)) for n in (0, 1)]
    training_round = TrainingRound(initial_state(network), range(1))
    original_padded_batches = indicator_layers._padded_batches
    monkeypatch.setattr(
        indicator_layers,
        "_padded_batches",
        lambda *args: batch_calls.append(1) or original_padded_batches(*args),
    )
    updates = list(
        run_rounds(
            [
                (*indexed_objective, training_round, shard)
                for shard in shards
                for indexed_objective in enumerate(objectives)
            ],
            2,
        )
    )
    assert (len(updates), len(batch_calls)) == (6, 2)
    for index, shard_id, update in updates:
        np.testing.assert_equal(
            update, run_round(objectives[index], training_round, shards[shard_id], 2)
        )
        expected = run_round(
            objectives[index]._replace(indicators=None),
            training_round,
            shards[shard_id],
            2,
        )
        np.testing.assert_allclose(update.tallies, expected.tallies, rtol=1e-5)
        np.testing.assert_allclose(update.dense, expected.dense, rtol=1e-3, atol=1e-3)
        np.testing.assert_allclose(
            update.table[expected.ids], expected.table, rtol=1e-3, atol=1e-3
        )
        assert not np.delete(update.table, expected.ids, axis=0).any()
