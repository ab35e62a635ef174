"""Tests for distributed network training on synthetic data with known signals."""

from __future__ import annotations

import math
import random
import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import avg, col, lit, when

from tablewright.errors import InputError
from tablewright.models import shards, stored_states
from tablewright.models import trainer as trainer_module
from tablewright.models.inputs import Features, FeatureSpace, Inputs
from tablewright.models.layers import NetworkParams
from tablewright.models.network import Network
from tablewright.models.search import tune_network
from tablewright.models.trainer import Candidate, network_trainer
from tablewright.operators.evaluation import mse
from tablewright.operators.splitting import TEST, TRAIN, VALID, in_split
from tablewright.runtime.sizing import estimate_size_bytes
from tests.support.plans import get_physical_plan
from tests.support.planted import CLASS_LABELS, NUMERIC_COLS

PARAMS = NetworkParams(
    hidden=[32], dropout=[0.0], batch_size=32, epochs_per_sync=10, max_epochs=50
)
SHORT_TRAINING_PARAMS = replace(PARAMS, dropout=[0.3], epochs_per_sync=1, max_epochs=2)


@pytest.fixture(scope="module")
def space(planted):
    return FeatureSpace.fit(
        planted.filter(in_split(TRAIN)), Features(NUMERIC_COLS, ["zone"])
    )


@pytest.fixture(scope="module")
def fits(planted, space):
    with network_trainer(planted, "id", "y", space) as trainer:
        return trainer.fit([Candidate(PARAMS), Candidate(PARAMS, ["x1", "zone_north"])])


def compute_model_mse(model, df) -> float:
    return model.transform(df).agg(mse("y", col("outputs")[0])).first()[0]


def get_short_training_weights(df, space, n_candidates: int = 1) -> np.ndarray:
    with network_trainer(df, "id", "y", space) as trainer:
        return trainer.fit([Candidate(SHORT_TRAINING_PARAMS)] * n_candidates)[
            -1
        ].network.weights


def test_reported_loss_matches_restored_weights(planted, fits):
    network, scores, history = fits[0]
    assert scores[VALID].loss == min(epoch.scores[VALID].loss for epoch in history)
    assert compute_model_mse(network, planted.filter(in_split(VALID))) == pytest.approx(
        scores[VALID].loss, rel=1e-3
    )
    assert (scores[TRAIN].n_rows, scores[VALID].n_rows) == (1_800, 600)


def test_unselected_features_have_no_effect(planted, fits):
    df = planted.withColumn("x1", lit(1.0)).filter("zone != 'north'")
    assert fits[1].network.transform(df).select("outputs").distinct().count() == 1


def test_missing_and_extreme_values_get_finite_predictions_and_unseen_levels_count_as_null(
    table, fits
):
    invalid_rows = [
        (value, value, value, value, value, zone)
        for value in (None, math.nan, -math.inf)
        for zone in (None, "new")
    ]
    df = table(
        ", ".join(f"{name} double" for name in NUMERIC_COLS) + ", zone string",
        [*invalid_rows, (*[1e308] * 5, "north")],
    )
    *invalid_preds, extreme_pred = [
        row.outputs[0] for row in fits[0].network.transform(df).collect()
    ]
    assert (
        len(set(invalid_preds)) == 1
        and math.isfinite(invalid_preds[0])
        and math.isfinite(extreme_pred)
    )


def test_loaded_network_gives_same_predictions_without_shuffle(
    spark, planted, fits, out
):
    fits[0].network.save(spark, out)
    scored_df = Network.load(spark, out).transform(planted).select("id", "outputs")
    assert "Exchange" not in get_physical_plan(scored_df)
    assert dict(scored_df.collect()) == dict(
        fits[0]
        .network.transform(planted.repartition(3))
        .select("id", "outputs")
        .collect()
    )


def test_weights_are_independent_of_partitioning_test_rows_and_other_candidates(
    planted, space
):
    modified_df = planted.withColumn("y", when(in_split(TEST), 0).otherwise(col("y")))
    np.testing.assert_array_equal(
        get_short_training_weights(planted, space),
        get_short_training_weights(modified_df.repartition(5), space, 3),
    )


@pytest.mark.parametrize("bound", ["FAN_IN", "MAX_RECEIVED_BYTES"])
def test_multistage_averaging_and_candidate_batching_preserve_weights(
    planted, space, monkeypatch, bound
):
    expected = get_short_training_weights(planted, space)
    monkeypatch.setattr(shards, bound, 2)
    monkeypatch.setattr(trainer_module, "MAX_BROADCAST_BYTES", 3 * expected.nbytes)
    np.testing.assert_allclose(
        get_short_training_weights(planted, space, 2), expected, atol=1e-5
    )


def test_large_networks_reach_same_weights_without_collecting_updates(
    planted, space, monkeypatch
):
    candidates = [
        Candidate(SHORT_TRAINING_PARAMS),
        Candidate(
            replace(SHORT_TRAINING_PARAMS, epochs_per_sync=3, max_epochs=8, patience=2)
        ),
    ]
    collected = []
    original_to_arrow = type(planted).toArrow

    def spy_to_arrow(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    with network_trainer(planted, "id", "y", space) as trainer:
        expected = trainer.fit(candidates)
        monkeypatch.setattr(trainer_module, "MAX_TRAVELLING_BYTES", 0)
        monkeypatch.setattr(type(planted), "toArrow", spy_to_arrow)
        actual = trainer.fit(candidates)
    for actual_fit, expected_fit in zip(actual, expected):
        np.testing.assert_array_equal(
            actual_fit.network.weights, expected_fit.network.weights
        )
        assert actual_fit.history == expected_fit.history
    assert sum(table.nbytes for table in collected) < 1.1 * sum(
        fitted.network.weights.nbytes for fitted in actual
    )


def test_class_weights_increase_minority_class_recall(planted, space):
    with network_trainer(planted, "id", "kind", space, CLASS_LABELS) as trainer:
        fitted = trainer.fit(
            [
                Candidate(replace(PARAMS, max_epochs=10, balance_classes=balance))
                for balance in (False, True)
            ]
        )
    minority_df = planted.filter("kind != 'common'")
    unweighted_count, weighted_count = (
        fit.network.transform(minority_df)
        .filter("outputs[0] < array_max(outputs)")
        .count()
        for fit in fitted
    )
    assert weighted_count > 1.2 * unweighted_count


def test_sequence_model_learns_word_order(table):
    rng = random.Random(0)
    sequences = [rng.sample(["a", "b", "c", "d"], 3) for _ in range(1_000)]
    df = table(
        "id int, words array<string>, last string, split_name string",
        [(n, words, words[-1], TRAIN) for n, words in enumerate(sequences)],
    )
    space = FeatureSpace.fit(df, Features(sequence="words", sequence_length=4))
    with network_trainer(df, "id", "last", space, ["a", "b", "c", "d"]) as trainer:
        assert (
            trainer.fit([Candidate(replace(PARAMS, max_epochs=30))])[0]
            .scores[TRAIN]
            .accuracy
            > 0.95
        )


def test_high_cardinality_levels_get_separate_weights_and_unseen_levels_count_as_null(
    spark, table
):
    df = spark.range(60_000).selectExpr(
        "id", "string(id) as level", "id % 2 as y", "'train' as split_name"
    )
    space = FeatureSpace.fit(df, Features(categorical=["level"]), min_word_count=7)
    assert len(space.levels["level"]) == 60_000
    with network_trainer(df, "id", "y", space) as trainer:
        network = trainer.fit(
            [
                Candidate(
                    replace(
                        SHORT_TRAINING_PARAMS, hidden=[4], dropout=[0.0], batch_size=512
                    )
                )
            ]
        )[0].network
    means = dict(
        network.transform(df).groupBy("y").agg(avg(col("outputs")[0])).collect()
    )
    assert means[1] > means[0]
    unseen_df = table("level string", [(None,), ("new",), ("other",)])
    assert network.transform(unseen_df).select("outputs").distinct().count() == 1


def test_unused_levels_do_not_affect_predictions(planted, space):
    def fit_and_predict(n_unused: int) -> dict:
        padded_space = replace(
            space, levels={"zone": [*space.levels["zone"], *map(str, range(n_unused))]}
        )
        with network_trainer(planted, "id", "y", padded_space) as trainer:
            return dict(
                trainer.fit([Candidate(SHORT_TRAINING_PARAMS)])[0]
                .network.transform(planted)
                .select("id", "outputs")
                .collect()
            )

    assert fit_and_predict(0) == fit_and_predict(1) == fit_and_predict(500)


def test_bag_of_words_includes_first_word_of_long_text(table):
    rng = random.Random(0)
    texts = [
        [rng.choice(["wet", "dry"]), *rng.choices(["a", "b", "c", "d"], k=99)]
        for _ in range(1_000)
    ]
    df = table(
        "id int, words array<string>, y string",
        [(n, words, words[0]) for n, words in enumerate(texts)],
    )
    space = FeatureSpace.fit(df, Features(sequence="words"))
    with network_trainer(
        df.withColumn("split_name", lit(TRAIN)), "id", "y", space, ["dry", "wet"]
    ) as trainer:
        (fitted,) = trainer.fit([Candidate(replace(PARAMS, max_epochs=30))])
    assert fitted.scores[TRAIN].accuracy > 0.95
    no_known_words_df = table("words array<string>", [(None,), ([],), (["new", None],)])
    assert (
        fitted.network.transform(no_known_words_df).select("outputs").distinct().count()
        == 1
    )


def test_tuned_network_logs_every_epoch_and_respects_early_stopping_patience(
    planted, space
):
    with network_trainer(planted, "id", "y", space) as trainer:
        history = tune_network(
            trainer, 1, hidden=[8], dropout=[0.5], patience=3
        ).history
    assert [epoch.number for epoch in history] == list(range(1, len(history) + 1))
    assert (
        min(history, key=lambda epoch: epoch.scores[VALID].loss).number
        == len(history) - 3
    )


def test_weights_do_not_depend_on_the_number_of_cores(planted, space, monkeypatch):
    expected = get_short_training_weights(planted, space)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    np.testing.assert_array_equal(get_short_training_weights(planted, space), expected)


def test_empty_training_split_raises_input_error(planted, space):
    with network_trainer(
        planted.filter(~in_split(TRAIN)), "id", "y", space
    ) as trainer, pytest.raises(InputError):
        trainer.fit([Candidate(SHORT_TRAINING_PARAMS)])


def test_no_extra_epochs_are_trained_after_early_stopping(planted, space, monkeypatch):
    trained_epochs = []
    original_average = shards.average
    monkeypatch.setattr(
        shards,
        "average",
        lambda *args: trained_epochs.extend(args[2].epochs) or original_average(*args),
    )
    stalled_params = replace(PARAMS, learning_rate=1e-30, epochs_per_sync=3, patience=5)
    with network_trainer(planted, "id", "y", space) as trainer:
        (fitted,) = trainer.fit([Candidate(stalled_params)])
    assert [epoch.number for epoch in fitted.history] == [1, 2, 3, 4, 5, 6] and len(
        trained_epochs
    ) == 6


def test_switching_to_distributed_state_at_collect_limit_preserves_weights(
    planted, space, monkeypatch
):
    candidates = [
        Candidate(replace(SHORT_TRAINING_PARAMS, max_epochs=epochs, epochs_per_sync=2))
        for epochs in (1, 4, 10)
    ]
    collected = []
    original_to_arrow = type(planted).toArrow
    monkeypatch.setattr(
        type(planted),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    with network_trainer(planted, "id", "y", space) as trainer:
        collected.clear()
        expected = trainer.fit(candidates)
        max_bytes = sum(table.nbytes for table in collected) * 0.6
        collected.clear()
        monkeypatch.setattr(trainer_module, "MAX_COLLECTED_BYTES", max_bytes)
        actual = trainer.fit(candidates)
    assert (
        0
        < sum(table.nbytes for table in collected if "dense" in table.column_names)
        < 1.1 * max_bytes
    )
    for actual_fit, expected_fit in zip(actual, expected):
        np.testing.assert_array_equal(
            actual_fit.network.weights, expected_fit.network.weights
        )
        assert actual_fit.history == expected_fit.history


def test_stored_state_size_estimate_stays_bounded_across_passes(
    planted, space, monkeypatch
):
    sizes, original_settle = [], stored_states.settle
    monkeypatch.setattr(
        stored_states,
        "settle",
        lambda df: sizes.append(estimate_size_bytes(df)) or original_settle(df),
    )
    monkeypatch.setattr(trainer_module, "MAX_TRAVELLING_BYTES", 0)
    with network_trainer(planted, "id", "y", space) as trainer:
        trainer.fit([Candidate(replace(SHORT_TRAINING_PARAMS, max_epochs=4))])
    assert len(sizes) == 5 and sizes[-1] <= 10 * sizes[1]


def test_training_with_distributed_state_cleans_up_shuffle_files(
    spark, planted, space, monkeypatch
):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    monkeypatch.setattr(trainer_module, "MAX_TRAVELLING_BYTES", 0)
    with network_trainer(planted, "id", "y", space) as trainer:
        files_before = list_shuffle_files()
        trainer.fit([Candidate(SHORT_TRAINING_PARAMS)])
        assert list_shuffle_files() <= files_before


def test_standardize_copies_input_values_at_most_once():
    space = FeatureSpace(Features(list("abcde")))
    scale = np.array([2, 2, 2, 2, 0])
    network = Network(
        space,
        SHORT_TRAINING_PARAMS,
        None,
        0.0,
        1.0,
        np.ones(5),
        scale,
        np.zeros(1, bool),
    )
    inputs = Inputs(
        np.tile([3, math.nan, 1e308, -1e12, 7], (50_000, 1)),
        np.zeros((50_000, 0), np.int32),
    )
    tracemalloc.start()
    values = network.standardize(inputs, np.float32).values
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (values == [4, 0, 1e9, -1e9, 0]).all() and peak < 2 * inputs.values.nbytes
