"""Model selection for a zoning pipeline that combines preprocessing with a neural network."""

from __future__ import annotations

import statistics
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.functions.randomness import DEFAULT_SEED
from tablewright.models.chain import build_network_pipeline
from tablewright.models.tuning import Metric, select_model
from tablewright.operators.evaluation import accuracy
from tablewright.operators.splitting import with_stratified_folds
from tablewright.plans.houses.tables import (
    CATEGORICAL_COLS,
    KEY_COL,
    NUMERIC_FEATURES,
    ZONING_COL,
    read_houses,
)
from tablewright.runtime.sizing import repartition_if_small
from tablewright.runtime.workspace import resolve_output_dir, settle
from tablewright.sources.store import new_version, save_report


def house_network_chain_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pipeline: Pipeline | None = None,
    hidden_layer_grid: Sequence[Sequence[int]] = ((60,), (30,), (60, 30)),
    n_folds: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate a `pipeline` ending in a network over `hidden_layer_grid`, and save the best fitted pipeline.

    Returns each house's out-of-fold prediction per candidate and its prediction from the saved `model`, which can be
    read with `PipelineModel.load`. Writes each candidate's mean and standard deviation across folds to `accuracies`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "house_network_chain_selection")
    houses = read_houses(spark, data_dir)
    pipeline = pipeline or build_network_pipeline(
        KEY_COL,
        ZONING_COL,
        NUMERIC_FEATURES,
        [name for name in CATEGORICAL_COLS if name != ZONING_COL],
    )
    param_maps = [
        {pipeline.getStages()[-1].hidden: list(hidden_sizes)}
        for hidden_sizes in hidden_layer_grid
    ]
    folds_df = settle(
        with_stratified_folds(
            houses.dropna(subset=ZONING_COL), KEY_COL, ZONING_COL, n_folds, seed
        )
    )
    selection = select_model(
        folds_df, KEY_COL, ZONING_COL, pipeline, param_maps, Metric(accuracy), n_folds
    )
    report = [
        {
            "layers": hidden_sizes,
            "mean": statistics.fmean(scores),
            "deviation": statistics.pstdev(scores),
        }
        for hidden_sizes, scores in zip(hidden_layer_grid, selection.fold_scores)
    ]
    save_report(spark, f"{output_dir}/accuracies", report)
    with new_version(spark, f"{output_dir}/model") as path:
        selection.model.save(path)
    predictions = (
        PipelineModel.load(path)
        .transform(repartition_if_small(houses))
        .select(KEY_COL, ZONING_COL, "prediction")
    )
    return predictions.join(selection.predictions, KEY_COL, "left").select(
        KEY_COL,
        ZONING_COL,
        "fold",
        col("held_out").alias("held_out_predictions"),
        lit([candidate["mean"] for candidate in report]).alias("mean_accuracies"),
        lit(list(hidden_layer_grid[selection.best])).alias("best_layers"),
        col("prediction").alias(f"{ZONING_COL}_predictions"),
    )
