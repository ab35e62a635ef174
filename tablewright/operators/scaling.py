"""Numeric feature scaling using training set statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from tablewright.functions.columns import column
from tablewright.operators.reshaping import melt_numbers


def compute_scaling_statistics(
    train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the mean, sample and population standard deviation, min and max of each column's finite values."""
    return (
        melt_numbers(train_df, columns)
        .groupBy("column_name")
        .agg(
            avg("value").alias("mean"),
            stddev_samp("value").alias("stddev_sample"),
            stddev_pop("value").alias("stddev_population"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def scale(
    df: DataFrame, key: str, columns: Sequence[str], stats_df: DataFrame
) -> DataFrame:
    """Standardize and min-max scale `columns`, returning one row per input row and column.

    Outputs `z_sample`, `z_population`, `unit_scaled` (0 to 1 on training rows) and `signed_scaled` (-1 to 1). A column
    that was constant in training gets z-scores of 0 and the lower bound of each range. Missing values stay null.
    """
    value = col("value")
    min_value = col("min_value")
    max_value = col("max_value")
    is_constant = (min_value == max_value) & value.isNotNull()

    def normalize(offset: Column, divisor: Column) -> Column:
        return when(is_constant, 0.0).otherwise(try_divide(value - offset, divisor))

    unit_scaled = normalize(min_value, max_value - min_value)
    # The statistics are safe to broadcast: there is only one row per name in `columns`.
    return (
        melt_numbers(df, columns, [key])
        .join(
            broadcast(stats_df.filter(col("column_name").isin(*columns))),
            "column_name",
            "left",
        )
        .select(
            column(key),
            "column_name",
            normalize(col("mean"), col("stddev_sample")).alias("z_sample"),
            normalize(col("mean"), col("stddev_population")).alias("z_population"),
            unit_scaled.alias("unit_scaled"),
            (unit_scaled * 2 - 1).alias("signed_scaled"),
        )
    )
