"""Data quality checks for binary classifier output with columns `<key>, target_name, actual, probability, decision`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    row_number,
    try_divide,
    try_element_at,
    when,
)

from tablewright.functions.classes import apply_threshold
from tablewright.functions.columns import column, finite_or_null

SCORE_FIELDS = ("actual", "probability", "decision")


def count_score_versions(scores: DataFrame, key: str) -> DataFrame:
    """Count distinct scores per key and target as `n_versions`. The score fields are null if versions conflict."""
    n_versions = count("*")
    return (
        scores.select(column(key), "target_name", *SCORE_FIELDS)
        .distinct()
        .groupBy(column(key), "target_name")
        .agg(
            n_versions.alias("n_versions"),
            *(when(n_versions == 1, F.max(name)).alias(name) for name in SCORE_FIELDS),
        )
    )


def audit_scores(
    scores: DataFrame, source: DataFrame, key: str, label_exprs: Mapping[str, Column]
) -> DataFrame:
    """Check each target for duplicate keys, inconsistent decisions and labels, and rows that a join would drop.

    `label_exprs` maps each target to its ground-truth label, as an expression over `source`, which has one row per key.
    """
    decision = col("decision")
    actual = col("actual")
    n = col("n")
    # Aggregate before joining so that heavily duplicated keys do not skew the join.
    counts = scores.groupBy(column(key), "target_name", "actual").agg(
        count("*").alias("n"),
        count_if(decision == 1 - apply_threshold(finite_or_null("probability"))).alias(
            "n_bad_decision"
        ),
        count(decision == actual).alias("n_judged"),
        count_if(decision == actual).alias("n_right"),
    )
    label_map = map_from_arrays(lit(list(label_exprs)), array(*label_exprs.values()))
    key_window = Window.partitionBy(column(key))
    joined_df = counts.join(
        source.select(column(key), label_map.alias("truths")), key, "left"
    ).withColumns(
        {
            "is_alone": F.min("target_name").over(key_window)
            == F.max("target_name").over(key_window),
            "is_first": row_number().over(
                Window.partitionBy(column(key), "target_name").orderBy(actual)
            )
            == 1,
        }
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, n).otherwise(0))

    return joined_df.groupBy("target_name").agg(
        F.sum(n).alias("n_rows"),
        count_if("is_first").alias("n_keys"),
        F.sum("n_bad_decision").alias("n_bad_decision"),
        count_rows_where(actual != try_element_at("truths", col("target_name"))).alias(
            "n_bad_actual"
        ),
        count_rows_where(col("truths").isNull()).alias("n_unknown"),
        count_rows_where(col("is_alone")).alias("n_unpaired"),
        try_divide(F.sum("n_right"), F.sum("n_judged")).alias("accuracy"),
    )
