"""Model-agnostic evaluation metrics for DataFrames of predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tablewright.functions.classes import apply_threshold
from tablewright.functions.columns import ColumnOrName, column
from tablewright.operators.ranking import with_running_total
from tablewright.operators.reshaping import fill_grid, with_global_aggregates
from tablewright.operators.splitting import SPLIT, TRAIN

F_SCORES = {"f1": 1.0, "f_half": 0.5}


def mse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Aggregate function: return the mean squared error over rows where both values are non-null."""
    return avg((column(actual).cast("double") - column(predicted)) ** 2)


def rmse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Aggregate function: return the root mean squared error."""
    return sqrt(mse(actual, predicted))


def percent_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Aggregate function: return `rmse` as a percentage of the mean label, or null if the mean is 0."""
    return try_divide(rmse(actual, predicted) * 100, avg(column(actual)))


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows where `condition` is true, ignoring nulls."""
    return avg(condition.cast("int"))


def accuracy(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Aggregate function: return the fraction of correct predictions.

    For single-label classification, this equals the micro-averaged F-score for any beta.
    """
    return fraction_where(column(actual) == column(predicted))


def compute_metrics_by_split(
    df: DataFrame, **metrics: Column
) -> dict[str, dict[str, float]]:
    """Collect the row count `n` and the given aggregates per split. Assumes a small, job-defined set of splits."""
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    rows = df.groupBy(SPLIT).agg(struct(count("*").alias("n"), *agg_exprs)).collect()
    return {split: split_metrics.asDict() for split, split_metrics in sorted(rows)}


def summarize_errors(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str]
) -> DataFrame:
    """Compute `n_rows, mean_label, rmse, percent_error` over the labeled rows of each group."""
    return (
        df.filter(column(actual).isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            avg(column(actual)).alias("mean_label"),
            rmse(actual, predicted).alias("rmse"),
            percent_error(actual, predicted).alias("percent_error"),
        )
    )


def compute_regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Compute regression metrics per split, plus `baseline_mse`, the MSE of always predicting the training mean."""
    label = column(actual).cast("double")
    error = label - column(predicted)
    variance = when(F.min(label) < F.max(label), var_pop(label))
    split_metrics = df.groupBy(SPLIT).agg(
        count("*").alias("n"),
        avg(F.abs(error)).alias("mae"),
        mse(actual, predicted).alias("mse"),
        rmse(actual, predicted).alias("rmse"),
        percent_error(actual, predicted).alias("percent_error"),
        (1 - try_divide(mse(actual, predicted), variance)).alias("r_squared"),
        (1 - try_divide(var_pop(error), variance)).alias("explained_variance"),
        avg(label).alias("_mean"),
        var_pop(label).alias("_variance"),
    )
    return (
        with_global_aggregates(
            split_metrics, _train_mean=F.max(when(col(SPLIT) == TRAIN, col("_mean")))
        )
        .withColumn(
            "baseline_mse", col("_variance") + (col("_mean") - col("_train_mean")) ** 2
        )
        .drop("_mean", "_variance", "_train_mean")
    )


def compute_confusion_matrix(
    df: DataFrame, actual: str, predicted: str, classes: Sequence, by: Sequence[str]
) -> DataFrame:
    """Compute a confusion matrix per group, with `n, row_total, row_percent` for every (actual, predicted) pair."""
    counts = df.groupBy(*by, actual, predicted).agg(count("*").alias("n"))
    grid = dict.fromkeys([actual, predicted], lit(list(classes)))
    return (
        fill_grid(counts, by, grid, ["n"])
        .withColumn("row_total", F.sum("n").over(Window.partitionBy(*by, actual)))
        .withColumn("row_percent", try_divide(col("n") * 100, "row_total"))
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def compute_class_metrics(
    df: DataFrame,
    actual: str,
    predicted: str,
    classes: Sequence,
    by: Sequence[str],
    f_scores: Mapping[str, float] = F_SCORES,
) -> DataFrame:
    """Compute `support, precision, recall` and each F-beta score per group and `class_name`.

    Undefined metrics are reported as 0.
    """
    n, is_actual, is_predicted = col("count"), *(
        column(name) == col("class_name") for name in (actual, predicted)
    )
    n_correct, support, n_predicted = (
        F.sum(when(condition, n).otherwise(0))
        for condition in (is_actual & is_predicted, is_actual, is_predicted)
    )
    scores = [
        _safe_divide(
            n_correct * (1 + beta**2), support * beta**2 + n_predicted
        ).alias(name)
        for name, beta in f_scores.items()
    ]
    return (
        df.groupBy(*by, actual, predicted)
        .count()
        .withColumn("class_name", explode(lit(list(classes))))
        .groupBy(*by, "class_name")
        .agg(
            support.alias("support"),
            _safe_divide(n_correct, n_predicted).alias("precision"),
            _safe_divide(n_correct, support).alias("recall"),
            *scores,
        )
    )


def with_class_averages(class_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Append `macro`, `weighted` and `micro` average rows to the output of `compute_class_metrics`."""
    metrics = [
        name
        for name in class_metrics.columns
        if name not in (*by, "class_name", "support")
    ]

    def weighted_avg(name: str) -> Column:
        return _safe_divide(F.sum(col(name) * col("support")), F.sum("support"))

    def build_row(name: Column, support: Column, metric_fn) -> Column:
        return struct(
            name.alias("class_name"),
            support.alias("support"),
            *(metric_fn(m).alias(m) for m in metrics),
        )

    avg_fns = {
        "macro": avg,
        "weighted": weighted_avg,
        "micro": lambda _: weighted_avg("recall"),
    }
    avg_rows = array(
        *(
            build_row(lit(name), F.sum("support"), avg_fn)
            for name, avg_fn in avg_fns.items()
        )
    )
    class_rows = collect_list(
        build_row(col("class_name").cast("string"), col("support"), col)
    )
    return (
        class_metrics.groupBy(*by)
        .agg(concat(class_rows, avg_rows).alias("rows"))
        .select(*by, inline("rows"))
    )


def compute_binary_metrics(
    df: DataFrame,
    actual: str,
    probability: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute `n_positive, n_negative`, the exact ROC `auc` and the accuracy at a 0.5 threshold per group.

    Tied scores count as half in the AUC. `accuracy_inclusive` predicts 1 for probabilities >= 0.5 and
    `accuracy_strict` for probabilities > 0.5. `weight` names an optional sample weight column.
    """
    positives = col("positives")
    negatives = col("negatives")
    score = col("score")
    counts = [
        F.sum(when(column(actual) == label, column(weight or lit(1))).otherwise(0))
        for label in (1, 0)
    ]
    counts_by_score = (
        df.groupBy(*by, column(probability))
        .agg(*counts)
        .toDF(*by, "score", "positives", "negatives")
    )

    def threshold_accuracy(inclusive: bool) -> Column:
        n_correct = when(
            apply_threshold(score, inclusive=inclusive) == 1, positives
        ).otherwise(negatives)
        return try_divide(F.sum(n_correct), F.sum(positives + negatives))

    concordant_pairs = F.sum(positives * (col("before") + negatives / 2))
    return (
        with_running_total(counts_by_score, [score], "negatives", by)
        .groupBy(*by)
        .agg(
            F.sum(positives).alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
            try_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
            threshold_accuracy(inclusive=True).alias("accuracy_inclusive"),
            threshold_accuracy(inclusive=False).alias("accuracy_strict"),
        )
    )
