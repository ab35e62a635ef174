"""Feature ablation: validate an explanation by zeroing out features and rescoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, explode, lit, when

from tablewright.functions.columns import column
from tablewright.models import OUTPUTS_COLUMN, Model


def ablate_feature_groups(
    df: DataFrame, key: str, model: Model, groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rescore each row with each feature group zeroed out, returning `<key>, zeroed, outputs, ablated_outputs`.

    If the group's features are already zero, `outputs` and `ablated_outputs` are identical.
    """
    group_col = col("zeroed")
    features = dict.fromkeys(name for members in groups.values() for name in members)
    in_group = {
        name: group_col.isin(
            [group for group, members in groups.items() if name in members]
        )
        for name in features
    }
    has_changes = array_contains(
        array(*(cond & ~column(name).eqNullSafe(0) for name, cond in in_group.items())),
        True,
    )
    zeroed_features = {
        name: when(cond, 0).otherwise(column(name)) for name, cond in in_group.items()
    }
    ablated_df = (
        model.transform(df)
        .withColumnRenamed(OUTPUTS_COLUMN, "_original")
        .withColumn("zeroed", explode(lit(list(groups))))
        .withColumn("_changes", has_changes)
        .withColumns(zeroed_features)
    )
    return model.transform(ablated_df).select(
        column(key),
        "zeroed",
        col("_original").alias(OUTPUTS_COLUMN),
        when(col("_changes"), col(OUTPUTS_COLUMN))
        .otherwise(col("_original"))
        .alias("ablated_outputs"),
    )
