"""Pairwise correlations between numeric columns, each computed over the rows where both values are finite.

One aggregate per pair would need a number of expressions quadratic in the column count. Instead, each task reduces its
partition to moments for all pairs with a few matrix products, and Spark merges the partial results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from tablewright.operators.reshaping import project
from tablewright.runtime.arrays import map_arrow_batches
from tablewright.runtime.sizing import check_dense_width, create_local_df

# `xx`, `yy` and `xy` are sums of products of deviations from the partition means.
PAIR_MOMENTS_SCHEMA = (
    "x int, y int, n long, mean_x double, mean_y double, xx double, yy double, xy double, "
    "min_x double, max_x double, min_y double, max_y double"
)


class _PairSums:
    """Running sums in which entry (x, y) summarizes column x over the rows where both x and y are finite."""

    def __init__(self, n_columns: int):
        shape = (n_columns, n_columns)
        self.n, self.total, self.squares, self.products = np.zeros((4, *shape))
        self.low = np.full(shape, np.inf)
        self.high = np.full(shape, -np.inf)
        # Shift each column by its first batch mean before summing, to avoid precision loss from large offsets.
        self.origin = np.zeros(n_columns)

    def add(self, values: np.ndarray) -> None:
        is_finite = np.isfinite(values)
        batch_means = values.sum(axis=0, where=is_finite) / np.maximum(
            is_finite.sum(axis=0), 1
        )
        self.origin = np.where(self.n.diagonal() > 0, self.origin, batch_means)
        shifted = np.where(is_finite, values - self.origin, 0)
        indicator = is_finite.astype(float)
        self.n += indicator.T @ indicator
        self.total += shifted.T @ indicator
        self.squares += (shifted**2).T @ indicator
        self.products += shifted.T @ shifted
        for y, has_y in enumerate(is_finite.T):
            both_finite = is_finite & has_y[:, None]
            self.low[:, y] = np.minimum(
                self.low[:, y], values.min(axis=0, where=both_finite, initial=np.inf)
            )
            self.high[:, y] = np.maximum(
                self.high[:, y], values.max(axis=0, where=both_finite, initial=-np.inf)
            )

    def moments(self) -> pa.RecordBatch:
        offset = self.total / np.maximum(self.n, 1)
        mean = self.origin[:, None] + offset
        squared_deviations = self.squares - self.total * offset
        x, y = np.indices(self.n.shape, dtype=np.int32)
        pair_stats = {
            "x": x,
            "y": y,
            "n": self.n.astype(np.int64),
            "mean_x": mean,
            "mean_y": mean.T,
            "xx": squared_deviations,
            "yy": squared_deviations.T,
            "xy": self.products - self.total * offset.T,
            "min_x": self.low,
            "max_x": self.high,
            "min_y": self.low.T,
            "max_y": self.high.T,
        }
        return pa.record_batch(
            {name: matrix[self.n > 0] for name, matrix in pair_stats.items()}
        )


def _compute_partition_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _PairSums(len(columns))
        for batch in batches:
            sums.add(
                np.array(
                    [values.to_numpy(zero_copy_only=False) for values in batch.columns]
                ).T
            )
        yield sums.moments()

    return map_arrow_batches(
        project(df, columns, cast=dict.fromkeys(columns, "double")),
        reduce_partition,
        PAIR_MOMENTS_SCHEMA,
    )


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge partition moments into one row per pair by adding the within- and between-partition sums of squares."""
    pair_window = Window.partitionBy("x", "y")
    n = col("n")
    global_means = {
        f"center_{side}": F.sum(n * col(f"mean_{side}")).over(pair_window)
        / F.sum(n).over(pair_window)
        for side in "xy"
    }
    dx = col("mean_x") - col("center_x")
    dy = col("mean_y") - col("center_y")
    return (
        moments.withColumns(global_means)
        .groupBy("x", "y", *global_means)
        .agg(
            F.sum(n).alias("n"),
            F.sum(col("xx") + n * dx * dx).alias("xx"),
            F.sum(col("yy") + n * dy * dy).alias("yy"),
            F.sum(col("xy") + n * dx * dy).alias("xy"),
            (F.min("min_x") < F.max("max_x")).alias("x_varies"),
            (F.min("min_y") < F.max("max_y")).alias("y_varies"),
        )
    )


def compute_pairwise_trends(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r and the least-squares line for each ordered pair of columns, or null where undefined.

    The result has the columns `x_column, y_column, n, correlation, r_squared, slope, intercept`.
    """
    check_dense_width(len(columns), "strong_pairs on their categories")
    pairs = [(*first, *second) for first, second in permutations(enumerate(columns), 2)]
    both_vary = col("x_varies") & col("y_varies")
    raw_correlation = try_divide("xy", sqrt("xx") * sqrt("yy"))
    correlation = when(both_vary, greatest(lit(-1.0), least(lit(1.0), raw_correlation)))
    slope = when(both_vary, try_divide("xy", "xx")).when(col("x_varies"), 0.0)
    return (
        create_local_df(
            df.sparkSession, pairs, "x int, x_column string, y int, y_column string"
        )
        .join(
            _merge_moments(_compute_partition_moments(df, columns)), ["x", "y"], "left"
        )
        .select(
            "x_column",
            "y_column",
            coalesce("n", lit(0)).alias("n"),
            correlation.alias("correlation"),
            (correlation**2).alias("r_squared"),
            slope.alias("slope"),
            (col("center_y") - slope * col("center_x")).alias("intercept"),
        )
    )


def flag_correlated_features(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.8
) -> DataFrame:
    """Flag each column whose absolute correlation with any earlier one, even a dropped one, is at least `threshold`."""
    names = lit(list(columns))
    x_position = array_position(names, col("x_column"))
    y_position = array_position(names, col("y_column"))
    abs_correlation = when(y_position < x_position, F.abs("correlation"))
    # Treat correlations that differ only by rounding error as ties, and break ties in favor of the earlier column.
    sort_key = when(
        abs_correlation.isNotNull(), struct(F.round(abs_correlation, 12), -y_position)
    )
    return (
        compute_pairwise_trends(df, columns)
        .groupBy(
            col("x_column").alias("feature"), x_position.cast("int").alias("position")
        )
        .agg(
            F.max(abs_correlation).alias("max_abs_correlation"),
            max_by("y_column", sort_key).alias("partner"),
        )
        .withColumn(
            "dropped", coalesce(col("max_abs_correlation") >= threshold, lit(False))
        )
    )
