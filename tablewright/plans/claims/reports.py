"""Evaluation reports for claim scores from the amount-bin and binary classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tablewright.functions.classes import N_CONFIDENCE_BANDS
from tablewright.functions.columns import finite_or_null, is_finite
from tablewright.operators.audit import audit_scores, count_score_versions
from tablewright.operators.cohorts import (
    compare_level_rates,
    compare_term_rates,
    compute_length_distribution,
    assign_prediction_cohorts,
)
from tablewright.operators.confidence import (
    compute_abstention_curve,
    build_band_report,
    build_distance_report,
    invalid_score_reason,
    compute_accuracy_by_cutoff,
    get_valid_outcomes,
    with_band_accuracy,
)
from tablewright.operators.evaluation import (
    compute_binary_metrics,
    compute_class_metrics,
    compute_confusion_matrix,
    with_class_averages,
)
from tablewright.operators.joins import lookup_join, merge_predictions
from tablewright.operators.splitting import SPLIT
from tablewright.plans.claims.tables import (
    AMOUNT_COL,
    COUNT_COLS,
    DECILE_LABELS,
    DESCRIPTION_COL,
    FLAG_CATEGORICAL_COLS,
    FLAG_TARGET_COLS,
    KEY_COL,
    MONTH_COL,
    SEQUENCE_LENGTH,
    read_claims,
    with_description_words,
)
from tablewright.runtime.workspace import resolve_output_dir, settle
from tablewright.sources.delimited import export_csv
from tablewright.sources.store import read_table, save_report, save_table

ABSTENTION_PERCENTS = [2, 4, 6, 8, 10, 15, 20, 25, 30, 40, 50, 60, 70, 80, 90, 100]


def _read_bin_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_outcomes(read_table(spark, data_dir, "bin_scores"), DECILE_LABELS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F-scores for the predicted amount bins, per bin and averaged."""
    class_metrics = compute_class_metrics(
        _read_bin_predictions(spark, data_dir),
        "actual_bin",
        "predicted_bin",
        DECILE_LABELS,
        [SPLIT],
    )
    return with_class_averages(class_metrics, [SPLIT])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted amount bins, including zero-count cells."""
    return compute_confusion_matrix(
        _read_bin_predictions(spark, data_dir),
        "actual_bin",
        "predicted_bin",
        DECILE_LABELS,
        [SPLIT],
    )


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prediction count and accuracy for each of ten equal-width confidence bands."""
    return build_band_report(_read_bin_predictions(spark, data_dir), [SPLIT])


def accuracy_above_band_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy over only the bands whose measured accuracy exceeds each cutoff (10%, 20%, ... 90%)."""
    return compute_accuracy_by_cutoff(
        _read_bin_predictions(spark, data_dir), [SPLIT], range(10, 100, 10)
    )


def abstention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage versus accuracy when the model abstains below a confidence threshold."""
    return compute_abstention_curve(
        _read_bin_predictions(spark, data_dir), [SPLIT], ABSTENTION_PERCENTS
    )


def bin_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distance between predicted and actual amount bins."""
    return build_distance_report(_read_bin_predictions(spark, data_dir), [SPLIT])


def claim_confidence_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each scored claim with its predicted bin and the measured accuracy of its confidence band.

    Writes `report` as CSV with all claim columns, and invalid scores with their rejection reason to `quarantine`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "claim_confidence_report")
    scores = read_table(spark, data_dir, "bin_scores")
    save_table(
        scores.withColumn("reason", invalid_score_reason(DECILE_LABELS)).dropna(
            subset="reason"
        ),
        f"{output_dir}/quarantine",
    )
    predictions = with_band_accuracy(
        settle(get_valid_outcomes(scores, DECILE_LABELS)), [SPLIT]
    )
    report = read_claims(spark, data_dir).join(predictions, KEY_COL)
    band_bounds = {
        "band_lower": col("band") / N_CONFIDENCE_BANDS,
        "band_upper": (col("band") + 1) / N_CONFIDENCE_BANDS,
    }
    export_csv(report.withColumns(band_bounds), f"{output_dir}/report")
    prediction_cols = [
        "actual_bin",
        "predicted_bin",
        "max_probability",
        "band",
        "band_accuracy",
        "bin_distance",
    ]
    return report.select(
        KEY_COL, SPLIT, "state_code", "division_name", AMOUNT_COL, *prediction_cols
    )


def cohort_level_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category level rates for high versus low confidence, and near-correct versus confidently wrong."""
    cohort_claims = assign_prediction_cohorts(
        _read_bin_predictions(spark, data_dir)
    ).join(read_claims(spark, data_dir), KEY_COL)
    return compare_level_rates(
        cohort_claims, [*FLAG_CATEGORICAL_COLS, "policy_holder_type"]
    )


def _load_cohorts_with_words(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = _read_bin_predictions(spark, data_dir).select(
        KEY_COL, "max_probability", "bin_distance"
    )
    scored_descriptions = (
        read_claims(spark, data_dir)
        .select(KEY_COL, DESCRIPTION_COL)
        .join(predictions, KEY_COL)
    )
    return assign_prediction_cohorts(
        with_description_words(scored_descriptions, data_dir)
    )


def cohort_term_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the description terms most characteristic of each prediction cohort."""
    return compare_term_rates(_load_cohorts_with_words(spark, data_dir))


def cohort_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of description lengths for each prediction cohort."""
    return compute_length_distribution(
        _load_cohorts_with_words(spark, data_dir), SEQUENCE_LENGTH
    ).withColumnRenamed("n", "n_claims")


def flag_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and the accuracy of each binary classifier."""
    scores = read_table(spark, data_dir, "flag_scores").filter(
        col("actual").isin(0, 1) & is_finite("probability")
    )
    return compute_binary_metrics(
        scores.distinct(), "actual", "probability", ["target_name"]
    )


def claim_outputs_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the binary classifier scores for duplicates, conflicts and rows that a merge would drop."""
    expected_labels = {
        "estimate_nonzero": (finite_or_null(AMOUNT_COL) > 0).cast("int"),
        "started_flag": col("started_flag"),
    }
    audit = audit_scores(
        read_table(spark, data_dir, "flag_scores"),
        read_claims(spark, data_dir),
        KEY_COL,
        expected_labels,
    )
    return audit.withColumnRenamed("n_keys", "n_claims")


def claim_outputs_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge both binary classifiers' outputs into one row per claim, for claims that both scored without conflicts.

    Writes `merged` as CSV, conflicting scores to `quarantine`, and the input and output counts to `row_counts`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "claim_outputs_merge")
    claims = read_claims(spark, data_dir)
    scores = read_table(spark, data_dir, "flag_scores").filter(
        col("target_name").isin(FLAG_TARGET_COLS)
    )
    score_versions = settle(count_score_versions(scores, KEY_COL))

    score_key = struct(KEY_COL, "target_name").alias("score_key")
    conflicting_keys = score_versions.filter(col("n_versions") > 1).select(score_key)
    conflicting_scores = lookup_join(
        scores.select("*", score_key), conflicting_keys, "score_key", "left_semi"
    ).drop("score_key")
    save_table(conflicting_scores, f"{output_dir}/quarantine")

    consistent_scores = score_versions.filter(col("n_versions") == 1).withColumn(
        "probability", finite_or_null("probability")
    )
    detail_cols = ["zip", "display_name", "comm_or_res", *COUNT_COLS]
    valid_claims = claims.filter(finite_or_null(AMOUNT_COL) >= 0).select(
        KEY_COL,
        MONTH_COL,
        "city",
        "state_code",
        "division_name",
        AMOUNT_COL,
        *detail_cols,
    )
    scores_by_target = {
        target: consistent_scores.filter(col("target_name") == target)
        for target in FLAG_TARGET_COLS
    }
    merged_df = settle(merge_predictions(valid_claims, scores_by_target, KEY_COL))
    export_csv(merged_df, f"{output_dir}/merged")
    row_counts = {
        "claims": claims.count(),
        "scores": scores.count(),
        "merged": merged_df.count(),
    }
    save_report(spark, f"{output_dir}/row_counts", row_counts)
    return merged_df.drop(*detail_cols)
