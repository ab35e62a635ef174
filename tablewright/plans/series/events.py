"""Lookback samples, a classifier and explanations for predicting whether a user's next event value will rise."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    element_at,
    split,
    struct,
    when,
)

from tablewright.errors import InputError
from tablewright.explain.neighbours import draw_neighbourhood
from tablewright.explain.rows import explain_rows
from tablewright.functions.columns import is_finite
from tablewright.functions.randomness import DEFAULT_SEED
from tablewright.models import OUTPUTS_COLUMN
from tablewright.models.inputs import Features, FeatureSpace
from tablewright.models.layers import NetworkParams
from tablewright.models.network import Network
from tablewright.models.trainer import Candidate, network_trainer
from tablewright.operators.evaluation import compute_class_metrics
from tablewright.operators.ranking import top_k, with_position, with_running_total
from tablewright.operators.series import build_lookback_samples
from tablewright.operators.splitting import SPLIT, TEST, TRAIN, in_split
from tablewright.runtime.reuse import together
from tablewright.runtime.workspace import resolve_output_dir, settle
from tablewright.sources.store import read_table, save_table

LOOKBACK_STEPS = 12
SAMPLE_KEY_COLS = ["user_id", "sample_no"]
ORDER_COLS = ["ts", "event_id", "value"]
TREND_NETWORK_PARAMS = NetworkParams(
    hidden=[32], dropout=[0.2], epochs_per_sync=2, patience=4
)


def _read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "events").select("user_id", *ORDER_COLS)
    return events.filter(
        col("user_id").isNotNull() & col("ts").isNotNull() & is_finite("value")
    )


def with_detrended(events: DataFrame) -> DataFrame:
    """Add `detrended`: the value minus the user's running mean, including the current row."""
    numbered = with_position(events, ORDER_COLS, ["user_id"])
    running_totals = with_running_total(numbered, ["position"], "value", ["user_id"])
    running_mean = (col("before") + col("value")) / col("position")
    return running_totals.select(
        *numbered.columns, (col("value") - running_mean).alias("detrended")
    )


def _samples(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str],
    n_steps: int = LOOKBACK_STEPS,
) -> DataFrame:
    """Build labelled samples whose `lookback` array holds the value and any other measures at each lag."""
    events = _read_valid_events(spark, data_dir)
    order_cols = ORDER_COLS
    if "detrended" in measures:
        events = with_detrended(events)
        order_cols = ["position"]
    samples = build_lookback_samples(
        events,
        "user_id",
        order_cols,
        struct(*dict.fromkeys(["value", *measures])),
        n_steps,
    )
    return samples.withColumn(
        "rising", col("value") > element_at("lookback", -1)["value"]
    )


def event_lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows of twelve values per user, each labelled by the next event."""
    return _samples(spark, data_dir, ["value"]).select(
        *SAMPLE_KEY_COLS,
        col("lookback.value").alias("lookback"),
        col("event_id").alias("target_event_id"),
        col("value").alias("target_value"),
        "rising",
    )


def _get_lag_column_names(
    measures: Sequence[str], n_steps: int = LOOKBACK_STEPS
) -> list[str]:
    """Return feature column names as `<measure> <lag>`, oldest first within each measure."""
    return [f"{measure} {lag}" for measure in measures for lag in range(n_steps, 0, -1)]


def _build_scaled_samples(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str],
    n_steps: int = LOOKBACK_STEPS,
) -> DataFrame:
    """Build samples scaled to [-1, 1] by each measure's training range. The last 10% of each series is the test set."""
    is_test = (col("n_samples") - col("sample_no") + 1) * 10 <= col("n_samples")
    samples = _samples(spark, data_dir, measures, n_steps)
    samples = settle(
        samples.select(*SAMPLE_KEY_COLS, is_test.alias("is_test"), "rising", "lookback")
    )
    samples = samples.withColumn(SPLIT, when(col("is_test"), TEST).otherwise(TRAIN))
    series = [col("lookback")[measure] for measure in measures]
    min_max_exprs = [
        array(F.min(array_min(values)), F.max(array_max(values))) for values in series
    ]
    scaled_cols = []
    for values, (low, high) in zip(
        series, samples.filter(in_split(TRAIN)).agg(*min_max_exprs).first()
    ):
        if low is None:
            raise InputError(f"no series has more than {n_steps + 1} events")
        scaled_cols += [
            (values[index] - low) / ((high - low) / 2 or 1.0) - 1
            for index in range(n_steps)
        ]
    return samples.withColumns(
        dict(zip(_get_lag_column_names(measures, n_steps), scaled_cols))
    )


def _fit_trend_classifier(
    samples: DataFrame, feature_cols: Sequence[str], seed: int
) -> Network:
    feature_space = FeatureSpace(Features(feature_cols))
    with network_trainer(
        samples,
        struct(*SAMPLE_KEY_COLS),
        "rising",
        feature_space,
        classes=[False, True],
    ) as trainer:
        (fitted,) = trainer.fit([Candidate(replace(TREND_NETWORK_PARAMS, seed=seed))])
    return fitted.network


def _predictions(samples: DataFrame, network: Network) -> DataFrame:
    scored = network.transform(samples).withColumn(
        "probability", col(OUTPUTS_COLUMN)[1]
    )
    return scored.withColumn("predicted_rising", col("probability") > 0.5)


def _rank_top_features(
    samples: DataFrame, feature_cols: Sequence[str], k: int, seed: int
) -> tuple[DataFrame, Network]:
    """Fit the classifier and rank each test sample's top `k` features by absolute weight for the rising class."""
    network, neighbourhood = together(
        samples.sparkSession,
        lambda: _fit_trend_classifier(samples, feature_cols, seed),
        lambda: draw_neighbourhood(
            samples.filter(in_split(TRAIN)), feature_cols, n_bins=10, seed=seed
        ),
    )
    weights = explain_rows(
        samples.filter("is_test"), SAMPLE_KEY_COLS, network, neighbourhood
    ).filter(col("output") == 1)
    name_parts = split("feature", " ")
    weights = weights.select(
        *SAMPLE_KEY_COLS,
        name_parts[0].alias("measure"),
        name_parts[1].cast("int").alias("steps_back"),
        "weight",
    )
    return (
        top_k(
            weights,
            [F.abs("weight").desc(), "steps_back", "measure"],
            k,
            SAMPLE_KEY_COLS,
        ),
        network,
    )


def lookback_trend_classifier(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train one network across all users and predict each sample's probability that the next value rises."""
    samples = _build_scaled_samples(spark, data_dir, ["value"])
    scored = _predictions(
        samples, _fit_trend_classifier(samples, _get_lag_column_names(["value"]), seed)
    )
    return scored.select(
        *SAMPLE_KEY_COLS, "is_test", "rising", "probability", "predicted_rising"
    )


def lookback_explanations(
    spark: SparkSession,
    data_dir: str,
    n_steps_shown: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the lags that most influence each test sample's predicted probability of a rise."""
    samples = _build_scaled_samples(spark, data_dir, ["value"])
    top_features, _ = _rank_top_features(
        samples, _get_lag_column_names(["value"]), n_steps_shown, seed
    )
    return top_features.select(*SAMPLE_KEY_COLS, "position", "steps_back", "weight")


def lookback_multi_measure_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measures: Sequence[str] = ("value", "detrended"),
    n_steps: int = LOOKBACK_STEPS,
    n_inputs_shown: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each test sample's most influential (measure, lag) pairs, and write class metrics to `test_classes`."""
    output_dir = resolve_output_dir(
        spark, output_dir, "lookback_multi_measure_explanations"
    )
    samples = _build_scaled_samples(spark, data_dir, measures, n_steps)
    top_features, network = _rank_top_features(
        samples, _get_lag_column_names(measures, n_steps), n_inputs_shown, seed
    )
    scored = _predictions(samples.filter("is_test"), network)
    test_df = settle(
        scored.select(
            *SAMPLE_KEY_COLS, "lookback", "rising", "probability", "predicted_rising"
        )
    )
    save_table(
        compute_class_metrics(test_df, "rising", "predicted_rising", [False, True], []),
        f"{output_dir}/test_classes",
    )
    step = element_at("lookback", -col("steps_back"))
    value = coalesce(
        *(when(col("measure") == name, step[name]) for name in measures)
    ).alias("measure_value")
    output_cols = [
        "position",
        "measure",
        "steps_back",
        value,
        "weight",
        "rising",
        "probability",
    ]
    return top_features.join(test_df, SAMPLE_KEY_COLS).select(
        *SAMPLE_KEY_COLS, *output_cols
    )
