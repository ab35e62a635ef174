"""Tests for skewed joins and reshaping."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, repeat, when

from tablewright.operators.joins import (
    detect_hot_keys,
    join_skewed,
    lookup_join,
    lookup_join_many,
)
from tablewright.operators.reshaping import (
    union_by_name,
    count_by_member,
    project,
    with_global_aggregates,
)
from tablewright.runtime.sizing import MAX_MEASURED_BROADCAST_BYTES
from tablewright.runtime.workspace import settle
from tablewright.sources.baskets import export_member_counts
from tablewright.sources.delimited import read_csv
from tests.support.plans import max_partition_fraction, get_physical_plan
from tests.support.tables import assert_same_rows


@pytest.fixture
def rows(spark):
    key = when(col("id") % 10 < 8, 0).when(col("id") % 10 == 8, col("id"))
    return spark.range(8_000, numPartitions=8).select(key.alias("key"))


@pytest.fixture
def names(spark):
    return spark.range(4_000).select(
        col("id").cast("int").alias("key"), col("id").cast("string").alias("name")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, names, as_if_large, how):
    assert_same_rows(join_skewed(rows, names, "key", how), rows.join(names, "key", how))


def test_salting_spreads_identical_rows_across_partitions(rows, names, as_if_large):
    assert max_partition_fraction(rows.join(names, "key", "left")) >= 0.8
    assert max_partition_fraction(join_skewed(rows, names, "key", "left")) < 0.5


def test_detect_hot_keys_flags_only_frequent_keys(rows):
    assert {
        row.key for row in rows.where(detect_hot_keys(rows, ["key"])["key"]).collect()
    } == {0, None}


def test_lookup_join_broadcasts_only_when_measured_size_is_small(spark, rows, names):
    overestimated_df = settle(names.join(names.select("key"), "key"))
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(rows, overestimated_df, "key")
    )
    oversized_df = overestimated_df.withColumn(
        "name", repeat("name", MAX_MEASURED_BROADCAST_BYTES // 8_000)
    )
    assert "_salt" in get_physical_plan(lookup_join(rows, oversized_df, "key"))


def test_lookup_join_many_adds_one_column_per_key(table, names):
    pairs_df = table("a int, b int", [(1, 2), (None, -1)])
    result_df = lookup_join_many(
        pairs_df, names, {"a_name": col("a"), "b_name": col("b")}
    )
    assert_same_rows(result_df, [(1, 2, "1", "2"), (None, -1, None, None)])


def test_project_and_union_by_name(table):
    projected_df = project(
        table("`a.b` string, c int, d int", [("7", 1, 2), ("x", 3, 4)]),
        drop=["d"],
        rename={"a.b": "a"},
        cast={"a.b": "int"},
    )
    assert_same_rows(
        union_by_name([projected_df, table("e int, a int", [(5, 6)])]),
        [(7, 1, None), (None, 3, None), (6, None, 5)],
    )


def test_global_aggregates_preserve_types_on_empty_input(table):
    assert with_global_aggregates(table("x double", []), total=F.sum("x")).dtypes == [
        ("x", "double"),
        ("total", "double"),
    ]


def test_exported_member_counts_are_zero_filled(spark, table, out):
    counts = count_by_member(
        table("id int, item int", [(1, 7), (1, 7), (2, 10), (2, None)]),
        "id",
        {"item": "item"},
    )
    export_member_counts(
        table("id int, note string", [(1, 'a,"b"\n'), (2, None), (3, "x")]),
        counts,
        "id",
        out,
    )
    wide_df = read_csv(spark, out)
    assert wide_df.columns == ["id", "note", "item_7", "item_10"]
    assert_same_rows(wide_df, [(1, 'a,"b"\n', 2, 0), (2, None, 0, 1)])


def test_member_count_export_supports_thousands_of_columns(spark, out):
    counts = count_by_member(
        spark.range(6_000).selectExpr("id % 3 as id", "id as item"),
        "id",
        {"item": "item"},
    )
    files = Path(export_member_counts(spark.range(3), counts, "id", out)).glob("part-*")
    wide_pdf = pd.concat(
        pd.read_csv(file, index_col="id") for file in files if file.stat().st_size
    )
    assert list(wide_pdf.columns) == [f"item_{n}" for n in range(6_000)]
    assert list(wide_pdf.loc[1]) == [0, 1, 0] * 2_000
