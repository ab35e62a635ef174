"""Test the Spark ML pipeline that combines preprocessing and a neural network."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, expr

from tablewright.models.chain import build_network_pipeline
from tablewright.models.tuning import MICRO_F_SCORE, cross_validate, select_model
from tablewright.plans.houses.chains import house_network_chain_selection
from tablewright.plans.houses.tables import read_houses
from tablewright.sources.store import get_current_version, load_report
from tests.support.frames import read_pandas_table
from tests.support.planted import CLASS_LABELS, NUMERIC_COLS
from tests.support.tables import assert_same_rows


def test_select_model_scores_match_spark_cross_validator(planted):
    df = planted.withColumns(
        {"label": col("kind"), "fold": expr("int(id % 2)"), "gap": expr("double(null)")}
    )
    pipeline = build_network_pipeline(
        "id",
        "label",
        [*NUMERIC_COLS, "gap"],
        ["zone"],
        epochs=30,
        settings={"batch_size": 16},
    )
    hidden = pipeline.getStages()[-1].hidden
    cv_model = cross_validate(df, pipeline, MICRO_F_SCORE, 2, {hidden: [[1], [16, 8]]})
    selection = select_model(
        df,
        "id",
        "label",
        pipeline,
        [{hidden: [1]}, {hidden: [16, 8]}],
        MICRO_F_SCORE,
        2,
    )
    assert np.mean(selection.fold_scores, axis=1) == pytest.approx(
        cv_model.avgMetrics, abs=1e-3
    )
    assert (
        cv_model.avgMetrics[1] > max(0.84, cv_model.avgMetrics[0])
        and selection.best == 1
    )
    imputer, *_, network_model = cv_model.bestModel.stages
    assert (
        network_model.network.classes == CLASS_LABELS
        and network_model.network.params.hidden == [16, 8]
    )
    assert imputer.getOrDefault("means")[-2:] == [1.0, 0.0]


def test_best_pipeline_scores_raw_houses_in_new_session(spark, rough_data, out):
    scored_df = house_network_chain_selection(spark, rough_data, out)
    result = scored_df.toPandas()
    houses = read_pandas_table(rough_data, "houses")
    assert len(result) == len(houses) and result.ms_zoning_predictions.notna().all()
    assert (
        list(result.fold.isna())
        == list(result.held_out_predictions.isna())
        == list(result.ms_zoning.isna())
    )
    labelled = result.dropna(subset="fold")
    counts = labelled.groupby(["ms_zoning", "fold"]).size().unstack(fill_value=0)
    assert (
        counts.shape[1] == 10
        and np.ptp(counts.sum()) <= 1
        and np.ptp(counts.to_numpy(), axis=1).max() <= 1
    )

    accuracies = [
        (labelled.held_out_predictions.str[candidate_index] == labelled.ms_zoning)
        .groupby(labelled.fold)
        .mean()
        for candidate_index in range(3)
    ]
    means = [scores.mean() for scores in accuracies]
    report = load_report(spark, f"{out}/accuracies")
    assert list(result.mean_accuracies[0]) == pytest.approx(means)
    assert [candidate["deviation"] for candidate in report] == pytest.approx(
        [scores.std(ddof=0) for scores in accuracies]
    )
    assert list(result.best_layers[0]) == report[np.argmax(means)]["layers"]
    assert max(means) > labelled.ms_zoning.value_counts(normalize=True).max() + 0.02

    raw_df = read_houses(spark.newSession(), rough_data).drop("ms_zoning", "sale_price")
    rescored_df = (
        PipelineModel.load(get_current_version(spark, f"{out}/model"))
        .transform(raw_df)
        .select("house_id", "prediction")
    )
    assert_same_rows(
        rescored_df, list(zip(result.house_id, result.ms_zoning_predictions))
    )
