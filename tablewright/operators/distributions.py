"""Distribution analysis for numeric columns: histograms, density estimation, normal fit, outliers and correlations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    element_at,
    exp,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from tablewright.functions.columns import column, constant, finite_or_null
from tablewright.operators.quantiles import compute_exact_quantiles
from tablewright.operators.reshaping import fill_grid, melt_numbers

# Fences are subject to floating-point error, so values within this tolerance of a fence are not outliers.
FENCE_TOLERANCE = 1e-9
MIN_DENSITY = 1e-30


def compute_histograms(
    df: DataFrame, columns: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram per column as `column_name, bin, lower_edge, upper_edge, n`.

    Empty bins are included, and the last bin includes the maximum. A constant column uses a range of width 1
    centered on its value.
    """
    melted = melt_numbers(df, columns).dropna()
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = melted.groupBy("column_name").agg(
        (F.min("value") - margin).alias("low"), (F.max("value") + margin).alias("high")
    )
    low = col("low")
    span = col("high") - col("low")
    bin_index = least(
        floor(try_divide(n_bins * (col("value") - low), span)), lit(n_bins - 1)
    )
    # Safe to broadcast: `ranges` has one row per input column.
    counts = (
        melted.join(broadcast(ranges), "column_name")
        .groupBy("column_name", "low", "high", bin_index.cast("int").alias("bin"))
        .agg(count("*").alias("n"))
    )
    grid = {"bin": sequence(lit(0), lit(n_bins - 1))}
    return fill_grid(counts, ["column_name", "low", "high"], grid, ["n"]).select(
        "column_name",
        "bin",
        (low + col("bin") * span / n_bins).alias("lower_edge"),
        (low + (col("bin") + 1) * span / n_bins).alias("upper_edge"),
        "n",
    )


def estimate_density(df: DataFrame, value: str, n_points: int = 100) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth as `point, location, density`.

    The evaluation grid is evenly spaced and extends three bandwidths beyond the minimum and maximum. The result is
    empty if there are fewer than two distinct values.
    """
    values = df.select(finite_or_null(value).alias("x")).dropna()
    n, stddev, low, high = values.agg(
        count("x"), stddev_samp("x"), F.min("x"), F.max("x")
    ).first()
    if low == high:
        return df.sparkSession.createDataFrame(
            [], "point int, location double, density double"
        )
    bandwidth = stddev * n**-0.2
    grid = constant(
        np.linspace(low - 3 * bandwidth, high + 3 * bandwidth, n_points).tolist(),
        "array<double>",
    )
    distance = (col("location") - col("x")) / bandwidth
    density = F.sum(col("count") * exp(-distance * distance / 2)) / (
        n * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        values.groupBy("x")
        .count()
        .select("x", "count", posexplode(grid).alias("point", "location"))
        .groupBy("point", "location")
        .agg(when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"))
    )


def fit_normal_distribution(df: DataFrame, value: str) -> DataFrame:
    """Fit a normal distribution and return Q-Q plot points with the mean, standard deviation and adjusted skewness."""
    x = finite_or_null(value)
    n, mean, stddev, skewness = df.agg(
        count(x), avg(x), stddev_pop(x), F.skewness(x)
    ).first()
    adjusted_skewness = (
        skewness * math.sqrt(n * (n - 1)) / (n - 2) if n >= 3 and stddev else None
    )
    mean, stddev, adjusted_skewness = (
        lit(moment).cast("double") for moment in (mean, stddev, adjusted_skewness)
    )
    z_scores = constant(
        [NormalDist().inv_cdf(percent / 100) for percent in range(1, 100)],
        "array<double>",
    )
    return compute_exact_quantiles(df, value, range(1, 100), 100).select(
        col("step").alias("percent"),
        col("quantile").alias("sample_quantile"),
        (mean + stddev * element_at(z_scores, col("step"))).alias("normal_quantile"),
        mean.alias("mean"),
        stddev.alias("stddev"),
        adjusted_skewness.alias("skewness"),
    )


def _compute_iqr_fences(
    df: DataFrame, columns: Sequence[str], iqr_factor: float
) -> DataFrame:
    q1 = min_by("quantile", "step")
    q3 = max_by("quantile", "step")
    return (
        compute_exact_quantiles(
            melt_numbers(df, columns), "value", [1, 3], 4, ["column_name"]
        )
        .groupBy("column_name")
        .agg(
            (q1 - iqr_factor * (q3 - q1)).alias("lower_fence"),
            (q3 + iqr_factor * (q3 - q1)).alias("upper_fence"),
        )
    )


def nullify_outliers(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str], iqr_factor: float
) -> DataFrame:
    """Replace values more than `iqr_factor` * IQR outside the quartiles of `train_df` with null."""
    fences = _compute_iqr_fences(train_df, columns, iqr_factor).collect()
    return df.withColumns(
        {
            name: when(column(name).between(low, high), column(name))
            for name, low, high in fences
        }
    )


def find_iqr_outliers(
    df: DataFrame, key: str, columns: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Return the values more than `iqr_factor` * IQR outside their column's quartiles, along with the fences."""
    fences = _compute_iqr_fences(df, columns, iqr_factor)
    excess = greatest(
        col("lower_fence") - col("value"), col("value") - col("upper_fence")
    )
    # Safe to broadcast: `fences` has one row per input column.
    return (
        melt_numbers(df, columns, [key])
        .join(broadcast(fences), "column_name")
        .filter(excess > FENCE_TOLERANCE)
        .select(
            column(key),
            "column_name",
            col("value").alias("outlier_value"),
            "lower_fence",
            "upper_fence",
        )
    )


def drop_outliers(
    df: DataFrame, key: str, columns: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Drop rows that have an IQR outlier in any of the given columns."""
    return df.join(find_iqr_outliers(df, key, columns, iqr_factor), key, "left_anti")
