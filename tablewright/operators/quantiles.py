"""Exact quantiles and equal-frequency bins.

Spark's `percentile` holds all distinct values of a group in a single task's memory. This module instead counts the
occurrences of each value, then uses a distributed running total to find the values at the requested positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from tablewright.functions.columns import (
    column,
    constant,
    finite_or_null,
    integer_divide,
)
from tablewright.operators.ranking import with_running_total


def compute_exact_quantiles(
    df: DataFrame,
    value: str,
    steps: Iterable[int],
    n_steps: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the `step / n_steps` quantiles of each group's finite values as `(*by, step, quantile)`.

    Each quantile is linearly interpolated at the zero-based sorted position (n - 1) * step / n_steps. Positions use
    integer arithmetic, so a quantile that falls on a value, or between equal values, is exactly that value.
    """
    requested_steps = constant(sorted(set(steps)), "array<long>")

    def find_steps(offset: Column, size: Column, total: Column) -> Column:
        """Return the requested steps whose position is less than 1 away from an index in [offset, offset + size)."""
        last_index = greatest(total - 1, lit(1))
        min_step = when(offset == 0, 0).otherwise(
            integer_divide((offset - 1) * n_steps, last_index) + 1
        )
        max_step = when(offset + size == total, n_steps).otherwise(
            integer_divide((offset + size) * n_steps - 1, last_index)
        )
        return when(
            min_step <= max_step,
            array_intersect(sequence(min_step, max_step), requested_steps),
        )

    counts = df.select(*map(column, by), finite_or_null(value).alias("_value")).dropna(
        subset="_value"
    )
    counts = counts.groupBy(*map(column, by), "_value").agg(count("*").alias("_count"))
    ranked = with_running_total(
        counts, ["_value"], "_count", by, lambda *args: F.size(find_steps(*args)) > 0
    )
    neighbors = ranked.withColumn(
        "step", explode(find_steps(col("before"), col("_count"), col("total")))
    )
    low, high = F.min("_value"), F.max("_value")
    fraction = (F.max("total") - 1) * col("step") % n_steps / n_steps
    return (
        neighbors.groupBy(*map(column, by), "step")
        .agg((low + (high - low) * fraction).alias("quantile"))
        .withColumn("step", col("step").cast("int"))
    )


def compute_quantile_edges(df: DataFrame, value: str, n_bins: int) -> list[float]:
    """Return the `n_bins` + 1 equal-frequency bin edges from min to max, or an empty list if there are no values."""
    return [
        row.quantile
        for row in sorted(
            compute_exact_quantiles(df, value, range(n_bins + 1), n_bins).collect()
        )
    ]


def deduplicate_edges(edges: Sequence[float]) -> list[float]:
    """Return the sorted, distinct edges. If all edges are equal, return that edge twice to define a single bin."""
    unique_edges = sorted(set(edges))
    return unique_edges * 2 if len(unique_edges) == 1 else unique_edges
