"""Row numbering, running totals and forward fills that scale to groups of any size.

A window function sorts each group in a single task. These operators range-partition the rows instead, so a large
group spans many tasks. Each partition is processed independently and then offset by the preceding partitions. The
window that computes those offsets processes only one row per group and partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tablewright.functions.columns import ColumnOrName, column
from tablewright.runtime.workspace import settle

RANGE_KEYS = ["_group", "_range"]


def _group_key(by: Sequence[str]) -> Column:
    # Wrapping the keys in a struct makes joins on them null-safe.
    return struct(*map(column, by)) if by else lit(0)


def _with_offsets(range_sizes: DataFrame) -> DataFrame:
    window = Window.partitionBy("_group").orderBy("_range")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return range_sizes.withColumns(
        {
            "_offset": F.sum("_size").over(window) - col("_size"),
            "_total": F.sum("_size").over(full_window),
        }
    )


def _join_offsets(df: DataFrame, offsets: DataFrame, by: Sequence[str]) -> DataFrame:
    # Without groups there is one offset per partition, so broadcasting is safe. With groups, skew is bounded because
    # each join key covers at most one range partition.
    return df.join(offsets if by else broadcast(offsets), RANGE_KEYS)


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "position",
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. If `total` is given, also add the group size under that name."""
    # Break ties by source partition ID so that even a large number of identical rows is spread across ranges.
    keys = [column(key) for key in (*by, *order_by, "_source")]
    partitioned = (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    helper_cols = {
        "_group": _group_key(by),
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize the partitions to keep the counts and the final read consistent.
    rows = settle(partitioned.withColumns(helper_cols).drop("_source"))
    offsets = _with_offsets(
        rows.groupBy(*RANGE_KEYS).agg(
            count("*").alias("_size"), F.min("_row").alias("_first")
        )
    )
    new_cols = [(col("_offset") + col("_row") - col("_first") + 1).alias(name)]
    if total:
        new_cols.append(col("_total").alias(total))
    return _join_offsets(rows, offsets, by).select(*map(column, df.columns), *new_cols)


def with_running_total(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    weight: str,
    by: Sequence[str] = (),
    range_filter: Callable[[Column, Column, Column], Column] | None = None,
) -> DataFrame:
    """Add `before`, the sum of `weight` over the group's preceding rows, and `total`, the sum over the whole group.

    The optional predicate `range_filter(before, size, total)` selects which of a group's range partitions to keep.
    The others are pruned before sorting.
    """
    order_by = [column(key) for key in order_by]
    helper_cols = {"_group": _group_key(by), "_range": spark_partition_id()}
    rows = settle(
        df.repartitionByRange(*map(column, by), *order_by).withColumns(helper_cols)
    )
    offsets = _with_offsets(
        rows.groupBy(*RANGE_KEYS).agg(F.sum(column(weight)).alias("_size"))
    )
    if range_filter:
        offsets = offsets.filter(
            range_filter(col("_offset"), col("_size"), col("_total"))
        )
    window = (
        Window.partitionBy(*RANGE_KEYS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _join_offsets(rows, offsets, by).select(
        *map(column, df.columns),
        (col("_offset") + F.sum(column(weight)).over(window) - column(weight)).alias(
            "before"
        ),
        col("_total").alias("total"),
    )


def fill_forward(
    df: DataFrame, name: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls in column `name` with the group's previous non-null value, in ascending `order_by` order."""
    value = column(name)
    keys = list(map(column, order_by))
    partitioned = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        *map(column, by), *keys, "_source"
    )
    rows = settle(
        partitioned.withColumns(
            {"_group": _group_key(by), "_range": spark_partition_id()}
        )
    )
    last_values = rows.groupBy(*RANGE_KEYS).agg(
        max_by(value, when(value.isNotNull(), struct(*keys))).alias("_last")
    )
    preceding_ranges = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = last_values.select(
        *RANGE_KEYS,
        last("_last", ignorenulls=True).over(preceding_ranges).alias("_carried"),
    )
    window = (
        Window.partitionBy(*RANGE_KEYS)
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = coalesce(last(value, ignorenulls=True).over(window), "_carried")
    return (
        _join_offsets(rows, carryover, by)
        .withColumn(name, filled)
        .select(*map(column, df.columns))
    )


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows of each group with their `position`.

    Spark applies the limit within each partition before the shuffle.
    """
    window = Window.partitionBy(*map(column, by)).orderBy(*map(column, order_by))
    return df.withColumn("position", row_number().over(window)).filter(
        col("position") <= k
    )
