"""Training, validation and comparison of house price and zoning models."""

from __future__ import annotations

import itertools
import statistics
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.classes import class_index
from tablewright.functions.columns import finite_or_null
from tablewright.functions.randomness import DEFAULT_SEED
from tablewright.models.comparison import LEARNERS, LearnerResult, evaluate_learner
from tablewright.models.dense_inputs import NumericInputs, fitting_rows
from tablewright.models.forest_grid import (
    UNLIMITED_DEPTH,
    ForestGridPoint,
    cross_validate_forests,
    score_forest,
)
from tablewright.models.inputs import Features, FeatureSpace
from tablewright.models.layers import NetworkParams
from tablewright.models.trainer import (
    Candidate,
    cross_validate_network,
    network_trainer,
)
from tablewright.models.tuning import MICRO_F_SCORE, Metric, cross_validate
from tablewright.operators.evaluation import rmse
from tablewright.operators.splitting import (
    SPLIT,
    TEST,
    TRAIN,
    VALID,
    in_split,
    random_folds,
    random_subsets,
    with_stratified_folds,
)
from tablewright.operators.validation import check_classes
from tablewright.plans.houses.tables import (
    CATEGORICAL_COLS,
    KEY_COL,
    MEASURE_COLS,
    NUMERIC_FEATURES,
    PRICE_COL,
    ZONING_COL,
    read_houses,
    read_split_houses,
)
from tablewright.runtime.reuse import DEFAULT_PARALLEL_JOBS, run_concurrently, together
from tablewright.runtime.sizing import create_local_df, repartition_if_small
from tablewright.runtime.workspace import resolve_output_dir, settle
from tablewright.sources.store import new_version, save_report

PRICE_NETWORK_PARAMS = NetworkParams(
    hidden=[64, 32], dropout=[0.25, 0.25], batch_size=64, patience=10
)
CV_NETWORK_PARAMS = NetworkParams(
    hidden=[32], dropout=[0.0], epochs_per_sync=5, patience=5
)
FOREST_GRID = [
    ForestGridPoint(*params)
    for params in itertools.product(
        [10, 20, 30], [3, 4, 5, 14], [5, 6, 7, UNLIMITED_DEPTH]
    )
]
BASELINE_FOREST_PARAMS = ForestGridPoint(
    n_trees=10, max_features=3, max_depth=UNLIMITED_DEPTH
)

HISTORY_SCHEMA = (
    "epoch int, train_loss double, valid_loss double, best_epoch int, restored boolean"
)
CV_RESULTS_SCHEMA = (
    "fold int, n_total long, n_held_out long, n_right long, accuracy double, mean_accuracy double, "
    "stddev_accuracy double"
)
RIDGE_CV_SCHEMA = (
    "penalty double, mean_rmse double, stddev_rmse double, is_best boolean"
)
GRID_SEARCH_SCHEMA = (
    "n_trees int, max_features int, max_depth int, cv_score double, is_best boolean, test_score double, "
    "untuned_test_score double"
)
MODEL_COMPARISON_SCHEMA = (
    "learner string, percent int, n_train long, n_test long, train_accuracy double, test_accuracy double, "
    "test_f_half double"
)


def network_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: NetworkParams = PRICE_NETWORK_PARAMS,
) -> DataFrame:
    """Train a price network and return its per-epoch losses. Saves `model` with the `restored` epoch's weights."""
    output_dir = resolve_output_dir(spark, output_dir, "network_early_stopping")
    houses = settle(
        read_split_houses(spark, data_dir, TRAIN, VALID).dropna(subset=PRICE_COL)
    )
    feature_space = FeatureSpace.fit(
        houses.filter(in_split(TRAIN)), Features(NUMERIC_FEATURES, CATEGORICAL_COLS)
    )
    with network_trainer(houses, KEY_COL, PRICE_COL, feature_space) as trainer:
        (fit_result,) = trainer.fit([Candidate(params)])
    with new_version(spark, f"{output_dir}/model") as path:
        fit_result.network.save(spark, path)
    restored_epoch = fit_result.history[-1].best_number
    rows = [
        (
            epoch,
            scores[TRAIN].loss,
            scores[VALID].loss,
            best_epoch,
            epoch == restored_epoch,
        )
        for epoch, scores, best_epoch in fit_result.history
    ]
    return create_local_df(spark, rows, HISTORY_SCHEMA)


def network_cross_validation(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 10,
    params: NetworkParams = CV_NETWORK_PARAMS,
) -> DataFrame:
    """Return a zoning network's accuracy on each stratified fold, with the mean and standard deviation."""
    houses = (
        read_houses(spark, data_dir)
        .select(KEY_COL, ZONING_COL, *MEASURE_COLS)
        .dropna(subset=ZONING_COL)
    )
    folds_df = with_stratified_folds(houses, KEY_COL, ZONING_COL, n_folds, params.seed)
    classes = check_classes(houses, ZONING_COL)
    scores = cross_validate_network(
        folds_df,
        KEY_COL,
        ZONING_COL,
        FeatureSpace(Features(MEASURE_COLS)),
        classes,
        n_folds,
        params,
    )
    accuracies = {
        fold: score.accuracy for fold, score in enumerate(scores) if score.n_rows
    }
    mean = statistics.fmean(accuracies.values())
    stddev = statistics.pstdev(accuracies.values())
    n_total = sum(score.n_rows for score in scores)
    rows = [
        (fold, n_total, score.n_rows, score.n_right, accuracies.get(fold), mean, stddev)
        for fold, score in enumerate(scores)
    ]
    return create_local_df(spark, rows, CV_RESULTS_SCHEMA)


def ridge_cross_validation(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (1.0, 1e4, 1e5),
    n_folds: int = 3,
) -> DataFrame:
    """Return a price model's cross-validated RMSE per ridge `penalty`, fitting imputation and scaling per fold."""
    houses = read_houses(spark, data_dir).dropna(subset=PRICE_COL)
    fold = random_folds(houses, KEY_COL, n_folds).alias("fold")
    feature_cols = [finite_or_null(name).alias(name) for name in MEASURE_COLS]
    examples = settle(
        repartition_if_small(
            houses.select(*feature_cols, col(PRICE_COL).alias("label"), fold)
        )
    )
    ridge = LinearRegression(standardization=False)
    stages = [
        Imputer(inputCols=MEASURE_COLS, outputCols=MEASURE_COLS),
        VectorAssembler(inputCols=MEASURE_COLS, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        ridge,
    ]
    metric = Metric(rmse, larger_is_better=False)
    cv_model = cross_validate(
        examples, Pipeline(stages=stages), metric, n_folds, {ridge.regParam: penalties}
    )
    best_penalty = metric.best(dict(zip(penalties, cv_model.avgMetrics)))
    rows = [
        (penalty, mean, stddev, penalty == best_penalty)
        for penalty, mean, stddev in zip(
            penalties, cv_model.avgMetrics, cv_model.stdMetrics
        )
    ]
    return create_local_df(spark, rows, RIDGE_CV_SCHEMA)


def _load_zoning_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the labelled train and test sets, with measure columns as `inputs` and the zoning class index as `label`."""
    houses = read_split_houses(spark, data_dir, TRAIN, TEST).dropna(subset=ZONING_COL)
    houses = settle(houses.select(KEY_COL, SPLIT, ZONING_COL, *MEASURE_COLS))
    preprocessor = NumericInputs.fit(houses.filter(in_split(TRAIN)), MEASURE_COLS)
    examples = preprocessor.transform(houses).withColumn(
        "label", class_index(ZONING_COL, check_classes(houses, ZONING_COL))
    )
    examples = examples.drop(ZONING_COL, *MEASURE_COLS)
    return examples.filter(in_split(TRAIN)), examples.filter(in_split(TEST))


def forest_grid_search(
    spark: SparkSession,
    data_dir: str,
    param_grid: Sequence[ForestGridPoint] = FOREST_GRID,
    metric: Metric = MICRO_F_SCORE,
    n_folds: int = 3,
) -> DataFrame:
    """Cross-validate a grid of zoning random forests by `metric`, and test the best against an untuned baseline."""
    train_df, test_df = _load_zoning_train_test(spark, data_dir)
    folds_df = with_stratified_folds(train_df, KEY_COL, "label", n_folds)
    with fitting_rows(
        folds_df, KEY_COL, "label", "fold", n_fits=DEFAULT_PARALLEL_JOBS
    ) as fit_df:
        cv_scores, baseline_score = together(
            spark,
            lambda: cross_validate_forests(fit_df, n_folds, param_grid, metric),
            lambda: score_forest(fit_df, test_df, BASELINE_FOREST_PARAMS, metric),
        )
        best_params = metric.best(cv_scores)
        tuned_score = score_forest(fit_df, test_df, best_params, metric)
    results = [
        (
            *params,
            score,
            params == best_params,
            tuned_score if params == best_params else None,
            baseline_score,
        )
        for params, score in cv_scores.items()
    ]
    return create_local_df(spark, results, GRID_SEARCH_SCHEMA)


def learner_size_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percents: Sequence[int] = (1, 10, 100),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare three zoning classifiers on nested samples of the training set. Writes their timings to `seconds`."""
    output_dir = resolve_output_dir(spark, output_dir, "learner_size_comparison")
    train_df, test_df = _load_zoning_train_test(spark, data_dir)
    sample_filters = random_subsets(
        train_df,
        KEY_COL,
        lambda n: [max(1, n * percent // 100) for percent in percents],
        seed,
        "sample",
    )
    filter_by_percent = dict(zip(percents, sample_filters))
    trials = list(itertools.product(LEARNERS, percents))
    with fitting_rows(
        train_df, KEY_COL, KEY_COL, "label", n_fits=len(trials)
    ) as fit_df:

        def run_trial(trial: tuple[str, int]) -> LearnerResult:
            learner, percent = trial
            return evaluate_learner(
                LEARNERS[learner](), fit_df.filter(filter_by_percent[percent]), test_df
            )

        results = dict(
            zip(trials, run_concurrently(spark, run_trial, trials, len(trials)))
        )
    timings = [
        {
            "learner": learner,
            "percent": percent,
            "fit": result.fit_seconds,
            "predict": result.predict_seconds,
        }
        for (learner, percent), result in results.items()
    ]
    save_report(spark, f"{output_dir}/seconds", timings)
    return create_local_df(
        spark,
        [(*trial, *result.quality) for trial, result in results.items()],
        MODEL_COMPARISON_SCHEMA,
    )
