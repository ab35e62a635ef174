"""Tests for tree feature encoding and MLlib learners on synthetic data with known signals."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import SparseVector

from tablewright.functions.classes import class_index
from tablewright.functions.randomness import DEFAULT_SEED
from tablewright.models.comparison import LEARNERS, evaluate_learner
from tablewright.models.dense_inputs import TargetEncodedInputs, fitting_rows
from tablewright.models.forest_grid import (
    UNLIMITED_DEPTH,
    ForestGridPoint,
    score_forest,
)
from tablewright.models.sparse_inputs import IndicatorInputs, TfidfInputs
from tablewright.models.tuning import MICRO_F_SCORE, Metric
from tablewright.operators.evaluation import accuracy, mse
from tablewright.operators.splitting import TEST, TRAIN, in_split
from tests.support.planted import CLASS_LABELS, NUMERIC_COLS
from tests.support.tables import assert_same_rows
from tests.support.trees import make_sparse_df


@pytest.fixture(scope="module")
def examples(planted):
    encoded_df = IndicatorInputs.fit(planted, NUMERIC_COLS, ["zone"]).transform(planted)
    with fitting_rows(
        encoded_df,
        "id",
        "id",
        "split_name",
        "y",
        class_index("kind", CLASS_LABELS).alias("label"),
    ) as prepared_df:
        yield prepared_df


def test_target_encoding_shrinks_rare_levels_and_ignores_unseen_levels(
    spark, table, out
):
    train_df = table(
        "x double, level string, y int",
        [(1.0, "many", 1)] * 79 + [(3.0, "once", 1)] + [(None, None, 0)] * 80,
    )
    TargetEncodedInputs.fit(train_df, ["x"], ["level"], "y").save(out)
    df = table("x double, level string", [(2.0, "many"), (None, "once"), (2.0, "new")])
    assert_same_rows(
        TargetEncodedInputs.load(spark, out).transform(df).select("level", "inputs"),
        [("many", [2.0, 39.5 / 99]), ("once", [1.025, 0.5 / 21]), ("new", [2.0, 0.0])],
    )


def test_each_training_term_and_level_gets_its_own_feature(spark, table, out):
    schema = "id int, words array<string>, level string"
    terms = [f"w{n}" for n in range(3_000)]
    TfidfInputs.fit(table(schema, [(1, terms, "x"), (2, ["a"], "y")]), ["level"]).save(
        out
    )
    df = table(schema, [(1, terms, "x"), (2, ["a", "new", "a"], "new"), (3, None, "y")])
    encoded_df = TfidfInputs.load(spark, out).transform(df, "id").orderBy("id")
    many_terms_vec, single_term_vec, no_terms_vec = (
        row.features for row in encoded_df.collect()
    )
    assert many_terms_vec.numNonzeros() == 3_001
    assert (single_term_vec, no_terms_vec) == (
        SparseVector(3_003, {2: 1.0}),
        SparseVector(3_003, {1: 1.0}),
    )


def test_grid_point_matches_uncapped_mllib_forest_and_outperforms_stump(examples):
    train_df = examples.filter(in_split(TRAIN))
    test_df = examples.filter(in_split(TEST))
    forest = RandomForestClassifier(
        numTrees=5, maxDepth=4, featureSubsetStrategy="3", seed=DEFAULT_SEED
    ).fit(train_df)
    forest_score, stump_score = (
        score_forest(train_df, test_df, ForestGridPoint(*params), MICRO_F_SCORE)
        for params in [(5, 3, 4), (1, 3, 1)]
    )
    assert (
        ForestGridPoint(5, 3, UNLIMITED_DEPTH).learner().getMinWeightFractionPerNode()
        == 0
    )
    assert (
        stump_score
        < forest_score
        == forest.copy()
        .transform(test_df)
        .agg(accuracy("label", "prediction"))
        .first()[0]
    )


@pytest.mark.parametrize("learner", LEARNERS)
def test_learners_handle_missing_classes(examples, learner):
    minority_df = examples.filter("label > 0")
    result = evaluate_learner(
        LEARNERS[learner](), minority_df, minority_df.filter(in_split(TEST))
    )
    assert result.quality.test_accuracy > 0.7
    single_class_result = evaluate_learner(
        LEARNERS[learner](), examples.filter("label = 0"), examples
    )
    assert single_class_result.quality == (
        2_400,
        3_000,
        1.0,
        0.8,
        pytest.approx(1.25 * 0.8 / 1.2 / 3),
    )


def test_metric_best_respects_optimization_direction():
    scores = {"none": None, "low": 1, "high": 2, "also high": 2}
    assert (
        MICRO_F_SCORE.best(scores),
        Metric(mse, larger_is_better=False).best(scores),
    ) == ("high", "low")


def test_decision_tree_learner_is_never_collected_and_has_no_depth_limit(spark):
    """Class 1 rows are identified by 40 separate indicators, and each split can isolate only one of them."""
    df = make_sparse_df(
        spark, np.eye(100)[:, :40], label=(np.arange(100) < 40).astype(int)
    )
    assert evaluate_learner(
        LEARNERS["decision_tree"](), df, df.filter("id < 50")
    ).quality == (100, 50, 1.0, 1.0, 1.0)
