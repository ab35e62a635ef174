"""Tests for ranking, running totals, quantiles and lookback samples on groups that span many partitions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when, xxhash64

from tablewright.operators.quantiles import (
    compute_exact_quantiles,
    deduplicate_edges,
    compute_quantile_edges,
)
from tablewright.operators.ranking import top_k, with_position, with_running_total
from tablewright.operators.series import build_lookback_samples
from tests.support.plans import max_partition_fraction, get_physical_plan
from tests.support.tables import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    group = when(col("id") % 10 < 8, "hot").when(
        col("id") % 10 == 8, (col("id") % 7).cast("string")
    )
    return spark.range(4_000).select(
        "id",
        group.alias("group"),
        (xxhash64("id") % 50).alias("x"),
        (col("id") % 3).alias("w"),
    )


def test_positions_match_row_number_and_spread_hot_group_across_partitions(skewed):
    order_by = [desc("x"), "id"]
    window = Window.partitionBy("group")
    ranked_df = with_position(skewed, order_by, ["group"], total="n")
    assert_same_rows(
        ranked_df,
        skewed.select(
            "*", row_number().over(window.orderBy(*order_by)), count("*").over(window)
        ),
    )
    assert max_partition_fraction(ranked_df) < 0.6


def test_global_positions_avoid_single_partition_shuffle(skewed):
    ranked_df = with_position(skewed, [desc("id")])
    assert "SinglePartition" not in get_physical_plan(ranked_df)
    assert ranked_df.filter(col("position") != 4_000 - col("id")).isEmpty()


def test_identical_rows_are_spread_across_partitions(spark):
    ranked_df = with_position(
        spark.range(4_000, numPartitions=8).select((col("id") * 0).alias("x")), ["x"]
    )
    assert sorted(row.position for row in ranked_df.collect()) == list(range(1, 4_001))
    assert max_partition_fraction(ranked_df) < 0.4


def test_running_totals_match_window_sum(skewed):
    window = Window.partitionBy("group")
    expected_df = skewed.select(
        "*", F.sum("w").over(window.orderBy("id")) - col("w"), F.sum("w").over(window)
    )
    assert_same_rows(with_running_total(skewed, ["id"], "w", ["group"]), expected_df)


def test_top_k_applies_limit_before_shuffle(skewed):
    top_df = top_k(skewed, [desc("id")], 2, ["group"])
    assert "WindowGroupLimit" in get_physical_plan(top_df)
    assert_same_rows(
        top_df.filter("group = 'hot'").select("id", "position"),
        [(3_997, 1), (3_996, 2)],
    )


def test_quantiles_match_numpy(table):
    rng = random.Random(1)
    groups = {
        "one": [3.0],
        "two": [1.0, 2.0],
        "equal": [7.0] * 9,
        None: [rng.gauss(0, 1) for _ in range(101)],
        "zeros": [0.0] * 400 + [rng.lognormvariate(5, 3) for _ in range(600)] + [-5.0],
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan, math.inf]
    ]
    expected = [
        (name, percentile, float(np.percentile(values, percentile)))
        for name, values in groups.items()
        for percentile in range(101)
    ]
    assert_same_rows(
        compute_exact_quantiles(
            table("g string, x double", rows), "x", range(101), 100, ["g"]
        ),
        expected,
    )


def test_quantile_edges_handle_all_null_and_constant_columns(table):
    assert compute_quantile_edges(table("x double", [(None,)]), "x", 4) == []
    assert deduplicate_edges(
        compute_quantile_edges(table("x int", [(5,), (5,)]), "x", 4)
    ) == [5, 5]


@pytest.mark.parametrize("samples_per_block", [2, 7, 1_000])
def test_lookback_samples_do_not_depend_on_block_size(table, samples_per_block):
    lengths = {"long": 50, "just_enough": 5, "too_short": 4}
    events_df = table(
        "series string, t int",
        [(name, t) for name, n in lengths.items() for t in range(n)],
    )
    expected = [
        (name, t, [t - 3, t - 2, t - 1], t - 2, n - 4)
        for name, n in lengths.items()
        for t in range(3, n - 1)
    ]
    assert_same_rows(
        build_lookback_samples(events_df, "series", ["t"], "t", 3, samples_per_block),
        expected,
    )
