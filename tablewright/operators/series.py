"""Sliding-window samples for supervised learning on time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, explode, greatest, lit, sequence

from tablewright.functions.columns import ColumnOrName, column, integer_divide
from tablewright.operators.ranking import with_position

SAMPLES_PER_BLOCK = 10_000


def build_lookback_samples(
    df: DataFrame,
    series_key: str,
    order: Sequence[ColumnOrName],
    value: ColumnOrName,
    n_steps: int,
    samples_per_block: int = SAMPLES_PER_BLOCK,
) -> DataFrame:
    """Build a sample for each target row with at least `n_steps` preceding rows, excluding the last row of each series.

    Adds `lookback` (the preceding values, oldest first), a 1-based `sample_no` and the series' `n_samples`.
    `value` may be an array or struct of several measures. Long series are partitioned into blocks that overlap by
    `n_steps` rows, so no single task has to sort an entire series.
    """
    ranked_df = with_position(df, order, [series_key], name="_step", total="_length")
    step = col("_step")
    sample_no = step - n_steps
    n_samples = col("_length") - n_steps - 1
    # A row is the target of one sample and an input to the next `n_steps`, so replicate it to all of their blocks.
    target_block = integer_divide(greatest(sample_no - 1, lit(0)), samples_per_block)
    block_ids = sequence(target_block, integer_divide(step - 1, samples_per_block))
    lookback_window = (
        Window.partitionBy(column(series_key), "_block")
        .orderBy(step)
        .rowsBetween(-n_steps, -1)
    )
    return (
        ranked_df.filter(n_samples > 0)
        .withColumn("_block", explode(block_ids))
        .withColumn("lookback", collect_list(column(value)).over(lookback_window))
        .filter((col("_block") == target_block) & sample_no.between(1, n_samples))
        .select(
            *map(column, df.columns),
            "lookback",
            sample_no.alias("sample_no"),
            n_samples.alias("n_samples"),
        )
    )
