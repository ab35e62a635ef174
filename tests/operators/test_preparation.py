"""Tests for validation, cleaning, encoding and PCA projection."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tablewright.errors import InputError
from tablewright.operators import validation
from tablewright.operators.components import compute_principal_components
from tablewright.operators.encoding import (
    FeatureLayout,
    source_column,
    with_noise_controls,
)
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_check_key_rejects_duplicate_and_null_keys(table, keys):
    with pytest.raises(InputError, match="not a usable key"):
        validation.check_key(table("id int", [(key,) for key in keys]), "id")


def test_check_column_order_reports_mismatched_columns():
    validation.check_column_order(["id", "a"], ["id", "label", "a"], ignore=["label"])
    with pytest.raises(InputError, match=r"missing \['a'\], extra \['b'\]"):
        validation.check_column_order(["id", "b"], ["id", "a"])
    with pytest.raises(InputError, match="misplaced"):
        validation.check_column_order(["a", "id"], ["id", "a"])


def test_check_classes_allows_at_most_twenty_classes(spark):
    assert validation.check_classes(
        spark.range(20), "id", validation.MAX_AUTOMATIC_CLASSES
    ) == list(range(20))
    with pytest.raises(InputError):
        validation.check_classes(
            spark.range(21), "id", validation.MAX_AUTOMATIC_CLASSES
        )


def test_split_by_role_separates_numeric_and_categorical_columns(table):
    df = table("n decimal(5,2), s string, b boolean, d date, m map<int,int>", [])
    assert validation.split_by_role(df, ["n", "s", "b", "d"]) == (
        ["n", "b"],
        ["s", "d"],
    )
    with pytest.raises(InputError):
        validation.split_by_role(df, ["m"])


def test_feature_layout_handles_dotted_and_colliding_names_and_ignores_unseen_levels(
    spark, table, out
):
    schema = "id int, n double, a string, a_b string, `co.de` int"
    train_df = table(
        schema,
        [
            (1, 2.5, "b_c", "c", 10),
            (2, 0.0, "B_c", "", 9),
            (3, math.nan, None, None, None),
        ],
    )
    FeatureLayout.fit(train_df, ["n"], ["a", "a_b", "co.de"]).save(out)
    layout = FeatureLayout.load(spark, out)
    encoded_df = layout.encode(
        train_df.union(table(schema, [(4, None, "new", "c", 11)]))
    )
    assert_same_rows(
        encoded_df.select("id", "slots", "indicators"),
        [
            (1, [0, 2, 4, 6], ["a_b_c", "a_b_c", "co.de_10"]),
            (2, [1, 3, 5], ["a_B_c", "a_b_", "co.de_9"]),
            (3, [], []),
            (4, [4], ["a_b_c"]),
        ],
    )
    dense, vector = (
        encoded_df.filter("id = 1")
        .select(layout.dense_values(), layout.vector())
        .first()
    )
    assert dense == [2.5, 0, 1, 0, 1, 0, 1] and vector == Vectors.dense(dense)
    assert_same_rows(
        layout.decode(encoded_df.select("id", "slots")).drop("slots"),
        [
            (1, "b_c", "c", "10"),
            (2, "B_c", "", "9"),
            (3, None, None, None),
            (4, None, "c", None),
        ],
    )


def test_source_column_is_the_longest_match(table):
    features_df = table("f string", [("garage_type_a_b",), ("garage",), ("garages",)])
    assert [
        row[0]
        for row in features_df.select(
            source_column("f", ["garage", "garage_type"])
        ).collect()
    ] == [
        "garage_type",
        "garage",
        None,
    ]


def test_noise_controls_are_independent(spark):
    assert (
        with_noise_controls(spark.range(2_000), "id").drop("id").distinct().count()
        == 20
    )


def test_principal_components_match_numpy(table):
    vectors = np.random.default_rng(0).normal(size=(200, 6)) * [5, 4, 3, 2, 1, 1] + 1
    invalid_vectors = [None, [1.0], [0.0] * 6, [math.nan] * 6, [None, *[1.0] * 5]]
    df = table(
        "id int, v array<double>", enumerate([*vectors.tolist(), *invalid_vectors])
    ).repartition(3)
    centred = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    centred -= centred.mean(axis=0)
    components = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in np.linalg.svd(centred).Vh[:3]
    ]
    assert_same_rows(
        compute_principal_components(df, "id", "v", 6, 3),
        list(enumerate((centred @ np.transpose(components)).tolist())),
    )
    assert compute_principal_components(
        df.filter("id >= 200"), "id", "v", 6, 3
    ).isEmpty()
