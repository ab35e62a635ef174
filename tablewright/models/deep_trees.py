"""Classification with decision trees of unlimited depth.

Such trees grow with the training data, and MLlib holds all their nodes on the driver. These stay on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tablewright.models.dense_inputs import INPUTS, with_feature_vector
from tablewright.models.forest import ForestParams, ForestPlan, classify_held_out
from tablewright.models.trees.binning import BinnedRows
from tablewright.operators.reshaping import union_by_name


def bin_classification_rows(df: DataFrame, part_col: str) -> BinnedRows:
    """Bin rows whose `label` is a class index. As in MLlib, sampling depends on partitioning and row order."""
    n_classes = int(df.agg(F.max("label")).first()[0] or 0) + 1
    return BinnedRows.of(
        df, monotonically_increasing_id(), "label", n_classes, part=part_col
    )


def classify(
    train_df: DataFrame, eval_dfs: Sequence[DataFrame], params: ForestParams
) -> DataFrame:
    """Fit trees on `train_df` and score `eval_dfs`.

    Returns `table, label, prediction` for each row, where `table` is the index of its DataFrame in `eval_dfs`.
    """
    dfs = [train_df, *eval_dfs]
    input_col = INPUTS if all(INPUTS in df.columns for df in dfs) else "features"
    combined_df = union_by_name(
        with_feature_vector(df).select(input_col, "label", lit(-i).alias("part"))
        for i, df in enumerate(dfs)
    )
    binned = bin_classification_rows(combined_df, "part")
    plan = ForestPlan(
        range(get_num_features(train_df)), test_on=range(-len(eval_dfs), 0)
    )
    predictions_df = classify_held_out(binned, [plan], params)
    return predictions_df.select(
        (-1 - col("part")).alias("table"), "label", "prediction"
    )


def get_num_features(df: DataFrame) -> int:
    """Return the length of the `features` vector or `inputs` array."""
    return with_feature_vector(df).select("features").first()[0].size
