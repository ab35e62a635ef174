"""Tests for the as-of join, checked against a brute-force search for the latest prior change."""

from __future__ import annotations

import random

from tablewright.operators.joins import join_as_of
from tests.support.plans import max_partition_fraction
from tests.support.tables import assert_same_rows


def test_hot_key_is_split_and_sparse_changes_forward_fill_across_partitions(
    table, as_if_large
):
    rng = random.Random(0)
    rows = [
        (rng.choice(["busy"] * 9 + ["quiet", "unknown", None]), rng.randrange(500))
        for _ in range(2_000)
    ]
    rows += [("busy", None), ("busy", 20), ("busy", 21)]
    changes = [
        ("busy", 20),
        ("busy", 21),
        ("busy", 450),
        ("busy", None),
        (None, 3),
        ("unused", 1),
    ]
    changes += [("quiet", time) for time in range(100, 500, 7)]

    def find_latest_change_before(key: str | None, as_of: int | None) -> int | None:
        times = (
            time
            for change_key, time in changes
            if None not in (key, as_of, time) and change_key == key and time < as_of
        )
        return max(times, default=None)

    input_dfs = table("key string, time int", rows).toDF("key", "a.b"), table(
        "key string, time int", changes
    )
    joined_df = join_as_of(*input_dfs, "key", "a.b", "time", "row")
    assert_same_rows(
        joined_df.select("key", "`a.b`", "row.time"),
        [(*row, find_latest_change_before(*row)) for row in rows],
    )
    assert (
        max_partition_fraction(joined_df.filter("key = 'busy' and row is not null"))
        < 0.6
    )


def test_either_side_may_be_empty(table):
    single_row_df, empty_df = (
        table("key string, time int", rows) for rows in ([("a", 1)], [])
    )
    assert_same_rows(
        join_as_of(single_row_df, empty_df, "key", "time", "time", "last"),
        [("a", 1, None)],
    )
    assert join_as_of(empty_df, single_row_df, "key", "time", "time", "last").isEmpty()
