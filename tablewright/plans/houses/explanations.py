"""Local explanations for individual house predictions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.explain.ablation import ablate_feature_groups
from tablewright.explain.neighbours import (
    bin_statistics,
    draw_neighbourhood,
    quantile_cuts,
)
from tablewright.explain.rows import explain_rows
from tablewright.functions.randomness import DEFAULT_SEED
from tablewright.models import OUTPUTS_COLUMN
from tablewright.models.custom import FunctionModel, FunctionTransformer
from tablewright.models.inputs import Features, FeatureSpace
from tablewright.models.layers import NetworkParams
from tablewright.models.network import Network
from tablewright.models.trainer import Candidate, network_trainer
from tablewright.operators.splitting import SPLIT, TRAIN, VALID, in_split
from tablewright.operators.validation import check_classes
from tablewright.plans.houses.tables import (
    KEY_COL,
    MEASURE_COLS,
    PRICE_COL,
    ZONING_COL,
    read_houses,
    read_split_houses,
)
from tablewright.runtime.reuse import together
from tablewright.runtime.sizing import repartition_if_small
from tablewright.runtime.workspace import resolve_output_dir, settle
from tablewright.sources.store import save_table

EXPLAINED_NETWORK_PARAMS = NetworkParams(
    hidden=[64], dropout=[0.1], epochs_per_sync=5, patience=10
)
ABLATION_FEATURES = ["gr_liv_area", "overall_qual", "garage_cars"]


def explainer_bin_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training set's quartile bin statistics, which the explainer uses to sample neighbours."""
    train_df = settle(read_split_houses(spark, data_dir, TRAIN).select(*MEASURE_COLS))
    return bin_statistics(train_df, quantile_cuts(train_df, MEASURE_COLS, 4)).drop(
        "min_value", "max_value"
    )


def _explain_validation_houses(
    spark: SparkSession, data_dir: str, label_col: str, seed: int
) -> tuple[DataFrame, Network]:
    """Fit a network for `label_col` on the training set's measure columns and explain each validation prediction."""
    houses = settle(
        read_split_houses(spark, data_dir, TRAIN, VALID).select(
            KEY_COL, SPLIT, label_col, *MEASURE_COLS
        )
    )
    train_df = houses.where(in_split(TRAIN))

    def fit_network() -> Network:
        classes = (
            check_classes(train_df, label_col) if label_col == ZONING_COL else None
        )
        with network_trainer(
            houses, KEY_COL, label_col, FeatureSpace(Features(MEASURE_COLS)), classes
        ) as trainer:
            return trainer.fit(
                [Candidate(replace(EXPLAINED_NETWORK_PARAMS, seed=seed))]
            )[0].network

    network, neighbourhood = together(
        spark,
        fit_network,
        lambda: draw_neighbourhood(train_df, MEASURE_COLS, seed=seed),
    )
    return (
        explain_rows(houses.where(in_split(VALID)), [KEY_COL], network, neighbourhood),
        network,
    )


def house_price_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute feature attributions for each validation house's predicted price and write them to `weights`."""
    output_dir = resolve_output_dir(spark, output_dir, "house_price_explanations")
    weights, _ = _explain_validation_houses(spark, data_dir, PRICE_COL, seed)
    return save_table(weights.drop("output"), f"{output_dir}/weights")


def house_class_explanations(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute feature attributions for each validation house's zoning class probabilities."""
    weights, network = _explain_validation_houses(spark, data_dir, ZONING_COL, seed)
    class_name = lit(network.classes)[col("output")].alias("class_name")
    return weights.select(
        KEY_COL,
        class_name,
        "feature",
        col("model_prediction").alias("probability"),
        "weight",
    )


def gaps_as_zero(houses: DataFrame) -> DataFrame:
    """Fill missing ablation features with zero. An example of a custom preprocessing step."""
    return houses.fillna(0, ABLATION_FEATURES)


def appeal_probability(houses: pd.DataFrame) -> pd.Series:
    """Compute a heuristic logistic score from living area, quality and garage size. An example of a custom model."""
    area, quality, cars = (
        houses[name].astype(np.float64) for name in ABLATION_FEATURES
    )
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-(area * quality / 5000 + cars / 2 - 3)))


def custom_model_ablation(
    spark: SparkSession,
    data_dir: str,
    preprocess_fn: Callable[[DataFrame], DataFrame] = gaps_as_zero,
    predict_fn: Callable[[pd.DataFrame], Sequence[float]] = appeal_probability,
    feature_cols: Sequence[str] = ABLATION_FEATURES,
) -> DataFrame:
    """Measure the change in a black-box model's probability per house when one feature, or `all`, is set to zero."""
    houses = FunctionTransformer(preprocess_fn).transform(read_houses(spark, data_dir))
    feature_groups = {name: [name] for name in feature_cols} | {"all": feature_cols}
    ablated_df = ablate_feature_groups(
        repartition_if_small(houses.select(KEY_COL, *feature_cols)),
        KEY_COL,
        FunctionModel(predict_fn, feature_cols, is_binary=True),
        feature_groups,
    )
    return ablated_df.select(
        KEY_COL,
        "zeroed",
        col(OUTPUTS_COLUMN).alias("probabilities"),
        col("ablated_outputs")[1].alias("ablated_probability"),
        (col("ablated_outputs")[1] - col(OUTPUTS_COLUMN)[1]).alias("difference"),
    )
