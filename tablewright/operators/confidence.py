"""Confidence and calibration reports for a classifier of ordinal bins.

The reports take prediction outcomes: rows with `actual_bin, predicted_bin, max_probability, band, bin_distance`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    forall,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from tablewright.functions.classes import (
    N_CONFIDENCE_BANDS,
    class_index,
    confidence_band,
    argmax_class,
)
from tablewright.operators.evaluation import fraction_where
from tablewright.operators.joins import lookup_join
from tablewright.operators.reshaping import fill_grid
from tablewright.runtime.workspace import settle

FAR_MISS_DISTANCE = 5


def _is_correct() -> Column:
    return col("bin_distance") == 0


def invalid_score_reason(bins: Sequence[str]) -> Column:
    """Return the reason a row of `actual_bin, probabilities` fails validation, or null if it is valid."""
    in_range = forall("probabilities", lambda probability: probability.between(0, 1))
    return (
        when(~coalesce(col("actual_bin").isin(*bins), lit(False)), "unknown_label")
        .when(~size("probabilities").eqNullSafe(len(bins)), "wrong_length")
        .when(~coalesce(in_range, lit(False)), "not_a_probability")
    )


def with_prediction_outcomes(scores: DataFrame, bins: Sequence[str]) -> DataFrame:
    """Add the prediction outcome columns to rows of `actual_bin, probabilities`."""
    top_class = {
        "predicted_bin": argmax_class("probabilities", bins),
        "max_probability": array_max("probabilities"),
    }
    distance = F.abs(
        class_index("predicted_bin", bins) - class_index("actual_bin", bins)
    )
    return scores.withColumns(top_class).withColumns(
        {"band": confidence_band("max_probability"), "bin_distance": distance}
    )


def get_valid_outcomes(scores: DataFrame, bins: Sequence[str]) -> DataFrame:
    """Return deduplicated outcomes for the valid scores. The probability arrays are dropped before the shuffle."""
    return (
        with_prediction_outcomes(
            scores.filter(invalid_score_reason(bins).isNull()), bins
        )
        .drop("probabilities")
        .distinct()
    )


def count_by_band(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count all (`n`) and correct (`n_right`) predictions per group and observed confidence band. Supports streaming."""
    return outcomes.groupBy(*group_cols, "band").agg(
        count("*").alias("n"), count_if(_is_correct()).alias("n_right")
    )


def accuracy_percent() -> Column:
    """Return the accuracy of a `count_by_band` row as a percentage, or null for an empty band."""
    return try_divide(col("n_right") * 100, "n")


def build_band_report(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Report the share of scores and the accuracy for all ten confidence bands of each group."""
    grid = {"band": sequence(lit(0), lit(N_CONFIDENCE_BANDS - 1))}
    return fill_grid(
        count_by_band(outcomes, group_cols), group_cols, grid, ["n", "n_right"]
    ).select(
        *group_cols,
        "band",
        "n_right",
        (col("n") - col("n_right")).alias("n_wrong"),
        "n",
        (col("n") * 100 / F.sum("n").over(Window.partitionBy(*group_cols))).alias(
            "percent_of_scores"
        ),
        accuracy_percent().alias("accuracy"),
    )


def with_band_accuracy(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `band_accuracy`, the percentage of correct predictions in the row's group and band."""
    join_key = struct(*group_cols, "band").alias("_band")
    accuracy_df = settle(
        count_by_band(outcomes, group_cols).select(
            join_key, accuracy_percent().alias("band_accuracy")
        )
    )
    return lookup_join(outcomes.select("*", join_key), accuracy_df, "_band").drop(
        "_band"
    )


def compute_accuracy_by_cutoff(
    outcomes: DataFrame, group_cols: Sequence[str], cutoffs: Sequence[int]
) -> DataFrame:
    """Compute counts and accuracy per group and `cutoff`, over the bands whose accuracy exceeds that percentage."""
    is_above_cutoff = col("n_right") * 100 > col("n") * col("cutoff")
    n, n_correct = (
        F.sum(when(is_above_cutoff, col(name)).otherwise(0))
        for name in ("n", "n_right")
    )
    return (
        count_by_band(outcomes, group_cols)
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .groupBy(*group_cols, "cutoff")
        .agg(
            count_if(is_above_cutoff).cast("int").alias("n_bands"),
            n.alias("n"),
            try_divide(n_correct, n).alias("accuracy"),
        )
    )


def compute_abstention_curve(
    outcomes: DataFrame, group_cols: Sequence[str], threshold_percents: Sequence[int]
) -> DataFrame:
    """Compute coverage and accuracy per group and threshold, abstaining unless confidence exceeds the threshold."""
    thresholds = lit(sorted(threshold_percents))
    n_exceeded = size(
        F.filter(thresholds, lambda percent: col("max_probability") > percent / 100)
    )
    is_answered = col("place") < col("n_cleared")
    n_answered, n_correct = (
        F.sum(when(is_answered, col(name)).otherwise(0)) for name in ("n", "n_right")
    )
    # Pre-aggregate by the number of thresholds exceeded, so that only the counts are exploded per threshold.
    return (
        outcomes.groupBy(*group_cols, n_exceeded.alias("n_cleared"))
        .agg(count("*").alias("n"), count_if(_is_correct()).alias("n_right"))
        .select("*", posexplode(thresholds).alias("place", "threshold_percent"))
        .groupBy(*group_cols, "threshold_percent")
        .agg(
            n_answered.alias("n_answered"),
            F.sum("n").alias("n_total"),
            (n_answered * 100 / F.sum("n")).alias("percent_answered"),
            try_divide(n_correct, n_answered).alias("accuracy"),
        )
    )


def build_distance_report(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Report each group's mean prediction error in bins, and its shares of exact matches, small and large errors."""
    distance = col("bin_distance")
    return outcomes.groupBy(*group_cols).agg(
        count("*").alias("n"),
        avg(distance).alias("mean_distance"),
        fraction_where(distance == 0).alias("share_exact"),
        fraction_where(distance <= 1).alias("share_within_1"),
        fraction_where(distance <= 2).alias("share_within_2"),
        fraction_where(distance >= FAR_MISS_DISTANCE).alias(
            f"share_{FAR_MISS_DISTANCE}_or_more"
        ),
    )
