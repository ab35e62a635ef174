"""Regression models for order value and freight cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tablewright.functions.columns import finite_or_null, is_finite
from tablewright.functions.dates import days_between
from tablewright.functions.randomness import DEFAULT_SEED
from tablewright.models import OUTPUTS_COLUMN
from tablewright.models.inputs import Features, FeatureSpace
from tablewright.models.linear import LinearModel
from tablewright.models.network import Network
from tablewright.models.search import tune_network
from tablewright.models.trainer import network_trainer
from tablewright.operators.distributions import nullify_outliers
from tablewright.operators.evaluation import (
    summarize_errors,
    compute_metrics_by_split,
    percent_error,
    rmse,
)
from tablewright.operators.splitting import (
    SPLIT,
    TEST,
    TRAIN,
    VALID,
    approximate_split,
    holdout_split,
    in_split,
)
from tablewright.plans.orders.features import (
    FREIGHT_CATEGORICAL_COLS,
    FREIGHT_NUMERIC_COLS,
    KEY_COL,
    freight_facts,
    orders_with_customers,
)
from tablewright.runtime.reuse import together
from tablewright.runtime.workspace import resolve_output_dir, settle
from tablewright.sources.store import read_table, save_report


def order_value_model(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Regress order value on size, shipping time, priority and nation, and return error metrics per split."""
    order_totals = (
        read_table(spark, data_dir, "lineitem")
        .groupBy(col("l_orderkey").alias("o_orderkey"))
        .agg(
            count("*").alias("n_lines"),
            F.sum(finite_or_null("l_quantity")).alias("quantity"),
            F.max("l_shipdate").alias("last_shipped"),
            F.sum(finite_or_null("l_extendedprice")).alias("value"),
        )
        .filter(is_finite("value"))
    )
    numeric_cols = ["n_lines", "quantity", "shipping_days"]
    categorical_cols = ["o_orderpriority", "n_name"]
    orders = settle(
        orders_with_customers(spark, data_dir)
        .join(order_totals, "o_orderkey")
        .withColumn("shipping_days", days_between("o_orderdate", "last_shipped"))
        .withColumn(
            SPLIT, approximate_split("o_orderkey", {TRAIN: 3, VALID: 1, TEST: 1}, seed)
        )
        .select(SPLIT, "value", *numeric_cols, *categorical_cols)
    )
    model = LinearModel.fit_regressor(
        orders.filter(in_split(TRAIN)), "value", numeric_cols, categorical_cols
    )
    return summarize_errors(
        model.transform(orders).withColumn("predicted", col(OUTPUTS_COLUMN)[0]),
        "value",
        "predicted",
        [SPLIT],
    )


def freight_cost_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trials: int = 2,
    outlier_reach: float | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict freight per order with a tuned network and a linear baseline, and write their metrics to `errors`.

    If `outlier_reach` is set, it is the IQR multiplier beyond which numeric feature values are replaced with null.
    """
    output_dir = resolve_output_dir(spark, output_dir, "freight_cost_model")
    orders = settle(freight_facts(spark, data_dir).filter(is_finite("freight")))
    orders = orders.withColumn(SPLIT, holdout_split(orders, KEY_COL, seed))
    if outlier_reach is not None:
        orders = nullify_outliers(
            orders, orders.filter(in_split(TRAIN)), FREIGHT_NUMERIC_COLS, outlier_reach
        )
    train_df = orders.filter(in_split(TRAIN))

    def fit_network() -> Network:
        feature_space = FeatureSpace.fit(
            train_df, Features(FREIGHT_NUMERIC_COLS, FREIGHT_CATEGORICAL_COLS)
        )
        with network_trainer(orders, KEY_COL, "freight", feature_space) as trainer:
            return tune_network(trainer, n_trials, seed=seed).network

    network, baseline = together(
        spark,
        fit_network,
        lambda: LinearModel.fit_regressor(
            train_df, "freight", FREIGHT_NUMERIC_COLS, FREIGHT_CATEGORICAL_COLS
        ),
    )
    prediction_cols = {"network": "freight_predictions", "linear": "linear_predictions"}
    scored = network.transform(baseline.transform(orders, "linear"), "network")
    scored = settle(
        scored.select(
            KEY_COL,
            SPLIT,
            "freight",
            *(col(model)[0].alias(name) for model, name in prediction_cols.items()),
        )
    )
    metrics = {
        f"{model}_{metric.__name__}": metric("freight", name)
        for model, name in prediction_cols.items()
        for metric in (rmse, percent_error)
    }
    save_report(
        spark, f"{output_dir}/errors", compute_metrics_by_split(scored, **metrics)
    )
    return scored
