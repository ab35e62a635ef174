"""Reports on the predictions and feature attributions of an external price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tablewright.explain.importance import (
    build_candidate_subsets,
    build_importance_histogram,
    submodular_pick,
    rank_features,
    select_by_score,
    aggregate_importance,
    explode_attributions,
)
from tablewright.functions.columns import finite_or_null, is_finite
from tablewright.operators.encoding import source_column
from tablewright.operators.evaluation import compute_regression_metrics
from tablewright.operators.splitting import SPLIT
from tablewright.plans.houses.tables import (
    KEY_COL,
    PRICE_COL,
    read_attributions,
    read_houses,
)
from tablewright.sources.store import read_table


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per split, alongside a baseline that always predicts the training mean."""
    scores = read_table(spark, data_dir, "house_scores").filter(
        is_finite("predicted_price")
    )
    prices = read_houses(spark, data_dir).select(KEY_COL, PRICE_COL).dropna()
    scored = (
        scores.select(KEY_COL, SPLIT, "predicted_price")
        .distinct()
        .join(prices, KEY_COL)
    )
    return compute_regression_metrics(scored, PRICE_COL, "predicted_price")


def global_feature_importance(
    spark: SparkSession, data_dir: str, min_score: float = 5
) -> DataFrame:
    """Rank features by total absolute weight, with a 0-100 score, selection flag and source column for each."""
    return select_by_score(
        rank_features(read_attributions(spark, data_dir)), min_score
    ).withColumns(
        {
            "position": col("position").cast("int"),
            "source_column": source_column(
                "feature", read_houses(spark, data_dir).columns
            ),
        }
    )


def trusted_feature_importance(
    spark: SparkSession, data_dir: str, max_percent_off: float = 10
) -> DataFrame:
    """Rank features using only accurate predictions, since attributions of inaccurate ones are uninformative."""
    price = col(PRICE_COL).cast("double")
    is_close = (price != 0) & (
        F.abs(finite_or_null("predicted_price") - price) * (100 / max_percent_off)
        <= F.abs(price)
    )
    prices = read_houses(spark, data_dir).select(KEY_COL, PRICE_COL)
    flagged = (
        read_table(spark, data_dir, "house_scores")
        .join(prices, KEY_COL, "left")
        .withColumn("is_close", is_close)
    )
    attributions = explode_attributions(flagged, KEY_COL, ["is_close"]).withColumn(
        "weight", when(col("is_close"), col("weight"))
    )
    return rank_features(attributions).withColumn(
        "position", col("position").cast("int")
    )


def representative_explanations(
    spark: SparkSession, data_dir: str, n_picks: int = 5
) -> DataFrame:
    """Use submodular pick to select houses whose explanations best cover the model's behaviour."""
    return submodular_pick(read_attributions(spark, data_dir), KEY_COL, n_picks)


def importance_candidate_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candidate feature subsets for retraining from the importance ranking."""
    return build_candidate_subsets(rank_features(read_attributions(spark, data_dir)))


def importance_area_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold that cuts off the lowest 1% of the area under the feature importance histogram."""
    return build_importance_histogram(
        aggregate_importance(read_attributions(spark, data_dir))
    )
