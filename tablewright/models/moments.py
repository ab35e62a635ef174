"""Means and variances for scaling a model's inputs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, posexplode, var_pop

from tablewright.functions.columns import is_finite

SIGNIFICANT_BITS = 20


class Moments(NamedTuple):
    """Summary statistics of finite values. Each is a matrix with one row per group and one column per array position."""

    count: np.ndarray
    mean: np.ndarray
    variance: np.ndarray

    def pooled(self, groups: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's mean and standard deviation across `groups`. Constants get a deviation of exactly 0."""
        count, mean, variance = (
            stat[list(groups)] for stat in (self.count, self.mean, self.variance)
        )
        group_weights = count / np.maximum(count.sum(axis=0), 1)
        overall_mean = np.nan_to_num((group_weights * mean).sum(axis=0))
        stddev = np.sqrt(
            (group_weights * (variance + (mean - overall_mean) ** 2)).sum(axis=0)
        )
        has_variance = np.isfinite(stddev) & (stddev > 1e-12 * np.abs(overall_mean))
        # Summation order affects the last digits, so quantise the results to give reruns identical training inputs.
        resolution = np.exp2(
            np.floor(np.log2(np.where(has_variance, stddev, 1.0))) - SIGNIFICANT_BITS
        )
        return np.rint(overall_mean / resolution) * resolution, np.where(
            has_variance, np.rint(stddev / resolution) * resolution, 0.0
        )


def compute_moments(
    df: DataFrame, group: Column, values: Column, shape: tuple[int, int]
) -> Moments:
    """Compute the moments of an array column by zero-based `group` index. `shape` is (n_groups, n_positions)."""
    exploded_df = df.select(
        group.alias("group"), posexplode(values).alias("place", "value")
    ).filter(is_finite("value"))
    aggregates = [agg_fn("value") for agg_fn in (F.count, avg, var_pop)]
    stats = np.zeros((len(aggregates), *shape))
    for group_index, position, *agg_values in (
        exploded_df.groupBy("group", "place").agg(*aggregates).collect()
    ):
        stats[:, group_index, position] = agg_values
    return Moments(*stats)
