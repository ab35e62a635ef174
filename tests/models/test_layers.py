"""Test network gradients, optimizers and early stopping without Spark."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tablewright.errors import InputError
from tablewright.models import layers as layers_module
from tablewright.models.inputs import Inputs
from tablewright.models.layers import (
    ACTIVATIONS,
    LEARNING_RATES,
    Examples,
    Layers,
    NetworkParams,
    descend,
    softmax,
)
from tablewright.models.trainer import EarlyStopping


@pytest.mark.parametrize("activation", ACTIVATIONS)
@pytest.mark.parametrize("n_outputs", [1, 3])
def test_gradients_equal_finite_differences(activation, n_outputs):
    rng = np.random.default_rng(0)
    params = NetworkParams(
        hidden=[4, 3], dropout=[0.3, 0.0], activation=activation, l1=0.01, l2=0.02
    )
    sizes, n_id_cols = [2, 4, 3, n_outputs], 2
    weights = rng.normal(
        size=len(Layers.initial_weights(sizes, n_id_cols, n_ids=4, seed=0))
    )
    layers = Layers(weights, sizes, n_id_cols)
    layers.table[0] = 0
    inputs = Inputs(
        rng.normal(size=(5, 2)), np.array([[1, 1], [0, 2], [3, 0], [0, 0], [2, 3]])
    )
    targets = np.eye(n_outputs)[rng.integers(n_outputs, size=5)]

    def forward():
        return layers.forward(inputs, params, np.random.default_rng(1))

    def compute_loss() -> float:
        outputs, _ = forward()
        loss = (
            ((outputs - targets) ** 2).sum() / 2
            if n_outputs == 1
            else -(targets * np.log(softmax(outputs))).sum()
        )
        return loss + sum(
            params.l1 * np.abs(w).sum() + params.l2 * (w**2).sum()
            for w in [*layers.matrices, layers.table]
        )

    outputs, cache = forward()
    analytic_grad = np.zeros_like(weights)
    grad_layers = Layers(analytic_grad, sizes, n_id_cols)
    used_ids, embedding_grads = layers.backward(
        inputs,
        params,
        cache,
        (softmax(outputs) if n_outputs > 1 else outputs) - targets,
        grad_layers,
    )
    grad_layers.table[used_ids] = embedding_grads
    numeric_grad = np.zeros_like(weights)
    for i, weight in enumerate(weights.copy()):
        weights[i] = weight + 1e-6
        loss_plus = compute_loss()
        weights[i] = weight - 1e-6
        numeric_grad[i], weights[i] = (loss_plus - compute_loss()) / 2e-6, weight
    Layers(numeric_grad, sizes, n_id_cols).table[0] = 0
    np.testing.assert_allclose(analytic_grad, numeric_grad, atol=1e-5)


@pytest.mark.parametrize("optimizer", LEARNING_RATES)
@pytest.mark.parametrize(
    "hidden, activation", [([32], "relu"), ([512, 128], "sigmoid"), ([512], "relu")]
)
def test_optimizers_converge_across_layer_widths(optimizer, hidden, activation):
    rng = np.random.default_rng(0)
    inputs = Inputs(
        rng.normal(size=(640, 3)).astype(np.float32), np.zeros((640, 0), int)
    )
    targets = inputs.values[:, :1]
    params = NetworkParams(
        hidden, [0.25] * len(hidden), activation, optimizer, batch_size=32
    )
    sizes = [3, *hidden, 1]
    state = Layers.initial_weights(sizes, 0, 0, seed=0) * np.float32([[1], [0], [0]])
    descend(
        state,
        sizes,
        params,
        Examples(inputs, targets, np.ones(640, np.float32)),
        range(30),
        rng,
    )
    assert (
        np.mean((Layers(state[0], sizes, 0).forward(inputs, params)[0] - targets) ** 2)
        < 0.3
    )


@pytest.mark.parametrize(
    "losses, settings, best",
    [
        ([5, 3, 3, 4], {"patience": 2}, 2),
        ([5, 3, math.nan], {}, 2),
        ([math.nan], {}, 1),
        ([5, 4, 3], {"max_epochs": 3}, 3),
        ([100, 99.999, 99.998, 100, 100], {"patience": 2}, 3),
    ],
)
def test_early_stopping_triggers_at_expected_epoch(losses, settings, best):
    early_stopping = EarlyStopping(NetworkParams(**settings))
    for epoch, loss in enumerate(losses, 1):
        assert not early_stopping.is_over
        early_stopping.record(epoch, loss)
    assert early_stopping.is_over and early_stopping.best_epoch == best


@pytest.mark.parametrize(
    "settings", [{"activation": "step"}, {"optimizer": "luck"}, {"hidden": [8, 8]}]
)
def test_rejects_invalid_params(settings):
    with pytest.raises(InputError):
        NetworkParams(**settings)


@pytest.mark.parametrize("optimizer", LEARNING_RATES)
@pytest.mark.parametrize(
    "hidden, dropout", [([8, 4], [0.3, 0.5]), ([5, 4], [0.0, 0.2])]
)
def test_low_cardinality_training_skips_sorting_and_gives_same_weights(
    monkeypatch, optimizer, hidden, dropout
):
    rng = np.random.default_rng(0)
    sizes = [2, *hidden, 1]
    inputs = Inputs(
        rng.normal(size=(203, 2)).astype(np.float32), rng.integers(30, size=(203, 3))
    )
    examples = Examples(
        inputs, (inputs.ids[:, :1] % 2).astype(np.float32), np.ones(203, np.float32)
    )
    params = NetworkParams(
        hidden, dropout, optimizer=optimizer, batch_size=16, l2=0.001
    )

    def train() -> np.ndarray:
        state = Layers.initial_weights(sizes, 3, 30, seed=0) * np.float32(
            [[1], [0], [0]]
        )
        descend(state, sizes, params, examples, range(2), np.random.default_rng(1))
        return state

    with monkeypatch.context() as patch:
        patch.setattr(np, "unique", None)
        fast_path_state = train()
    monkeypatch.setattr(layers_module, "MAX_SUMMED_ROWS_PER_ID", 0)
    monkeypatch.setattr(layers_module, "DRAWN_AT_ONCE", 1)
    np.testing.assert_array_equal(train(), fast_path_state)
