"""Tests that splits, samples and folds have exact sizes and depend only on the key and seed."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when

from tablewright.operators import splitting
from tablewright.operators.splitting import SPLIT, TEST, TRAIN, VALID
from tests.support.plans import get_physical_plan


def parts(df, split_expr) -> dict:
    return dict(df.select("id", split_expr).collect())


@pytest.mark.parametrize("n_rows", [0, 1, 2, 7, 1_003])
def test_split_sizes_are_exact(spark, n_rows):
    df = spark.range(n_rows)
    weighted_counts = Counter(
        parts(
            df, splitting.weighted_split(df, "id", {TRAIN: 3, VALID: 1, TEST: 1})
        ).values()
    )
    assert (
        weighted_counts[TRAIN],
        weighted_counts[VALID],
        weighted_counts.total(),
    ) == (3 * n_rows // 5, n_rows // 5, n_rows)
    holdout_counts = Counter(parts(df, splitting.holdout_split(df, "id")).values())
    assert (holdout_counts[TEST], holdout_counts[VALID]) == (
        math.ceil(n_rows / 5),
        math.ceil((n_rows - holdout_counts[TEST]) / 4),
    )


def test_fold_boundaries_do_not_depend_on_number_of_passes(spark, monkeypatch):
    df = spark.range(3_000)
    two_pass_folds = parts(df, splitting.random_folds(df, "id", 7))
    monkeypatch.setattr(splitting, "BITS_PER_PASS", 3)
    assert parts(df, splitting.random_folds(df, "id", 7)) == two_pass_folds
    assert sorted(Counter(two_pass_folds.values()).values()) == [428] * 3 + [429] * 4


def test_split_is_deterministic_per_seed_and_avoids_shuffle(spark):
    df = spark.range(1_000)
    weights = {TRAIN: 4, VALID: 1}
    repartitioned_df = df.orderBy(desc("id")).repartition(5)
    split_expr = splitting.weighted_split(df, "id", weights, seed=1)
    assert parts(df, split_expr) == parts(
        repartitioned_df,
        splitting.weighted_split(repartitioned_df, "id", weights, seed=1),
    )
    assert parts(df, split_expr) != parts(
        df, splitting.weighted_split(df, "id", weights, seed=2)
    )
    assert "Exchange" not in get_physical_plan(df.select(split_expr))


def test_temporal_split(spark):
    split_by_key = parts(
        spark.range(6_000),
        splitting.temporal_split(col("id") >= 5_000, "id", train_share=0.8),
    )
    assert all((split == TEST) == (key >= 5_000) for key, split in split_by_key.items())
    assert abs(Counter(split_by_key.values())[TRAIN] - 4_000) < 150


@pytest.mark.parametrize("size, expected", [(100, 100), (900, 500)])
def test_exact_sample(spark, size, expected):
    keys, positions = zip(
        *splitting.exact_sample(spark.range(500), "id", size)
        .orderBy("position")
        .collect()
    )
    assert positions == tuple(range(1, expected + 1))
    assert len(set(keys)) == expected and list(keys) != sorted(keys)


def test_stratified_folds_are_balanced_per_class_and_overall(spark, as_if_large):
    label = when(col("id") < 3, "rare").when(col("id") < 158, "some").otherwise("most")
    rows = splitting.with_stratified_folds(
        spark.range(1_004).withColumn("label", label), "id", "label", 10
    ).collect()
    for classes in ({"rare"}, {"some"}, {"most"}, {"rare", "some", "most"}):
        sizes = [
            sum(row.fold == fold and row.label in classes for row in rows)
            for fold in range(10)
        ]
        assert max(sizes) - min(sizes) <= 1


def test_duplicates_do_not_leak_between_train_and_test(table, as_if_large):
    base_rows = [
        ("a", None, 1.0),
        (None, "a", 1.0),
        ("", None, math.nan),
        (None, None, math.nan),
        ("null", None, math.nan),
    ]
    rows = [(key, *base_rows[key % 5]) for key in range(100)] + [
        (100, "z", "z", 0.0),
        (101, "z", "z", -0.0),
    ]
    rows += [(key, str(key), "b", 2.0) for key in range(200, 400)]
    result = splitting.holdout_without_duplicates(
        table("id int, p string, q string, x double", rows), "id", 0.2
    ).collect()
    assert all(
        row.copy_group
        == (row.id % 5 if row.id < 100 else 100 if row.id < 200 else row.id)
        for row in result
    )
    holdout_groups = {row.copy_group for row in result if row[SPLIT] == TEST}
    assert all(
        (row[SPLIT] == TRAIN) == (row.copy_group not in holdout_groups)
        for row in result
    )
    assert {row[SPLIT] for row in result} == {TRAIN, TEST, "removed"}
