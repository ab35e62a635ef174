"""Tests for the order and time series models, including on dirty data."""

from __future__ import annotations

import math

import pytest

from tablewright.plans.orders.models import freight_cost_model, order_value_model
from tablewright.plans.series.events import (
    lookback_explanations,
    lookback_multi_measure_explanations,
    lookback_trend_classifier,
)
from tablewright.sources.store import load_report, load_table
from tests.support.frames import read_pandas_table, rmse


def test_order_value(spark, tiny_data):
    errors = order_value_model(spark, tiny_data).toPandas()
    order_totals = (
        read_pandas_table(tiny_data, "lineitem")
        .groupby("l_orderkey")
        .l_extendedprice.sum()
    )
    assert (
        errors.n_rows.sum() == len(order_totals)
        and errors.rmse.max() < 0.7 * order_totals.std()
    )


# In the dirty data, one order has a third of all line items but typical freight; a linear fit needs outlier trimming.
@pytest.mark.parametrize(
    "data, outlier_reach", [("small_data", None), ("rough_data", 50)]
)
def test_freight_cost(spark, request, data, outlier_reach, out):
    data_dir = request.getfixturevalue(data)
    result = freight_cost_model(
        spark, data_dir, out, outlier_reach=outlier_reach
    ).toPandas()
    orders = read_pandas_table(data_dir, "freight_orders").dropna(subset="freight")
    assert set(result.order_id) == set(orders.order_id) & set(
        read_pandas_table(data_dir, "freight_lines").order_id
    )
    train, test = (result[result.split_name == name] for name in ("train", "test"))
    assert len(test) == math.ceil(len(result) / 5) and result.notna().all(axis=None)
    test_metrics = load_report(spark, f"{out}/errors")["test"]
    for model, predicted in {
        "network": test.freight_predictions,
        "linear": test.linear_predictions,
    }.items():
        assert test_metrics[f"{model}_rmse"] == pytest.approx(
            rmse(test.freight, predicted)
        )
        assert rmse(test.freight, predicted) < 0.85 * rmse(
            test.freight, train.freight.mean()
        )


def test_trend_classifier(spark, small_data):
    result = lookback_trend_classifier(spark, small_data).toPandas()
    n_samples = result.groupby("user_id").sample_no.transform("max")
    assert list(result.is_test) == list(result.sample_no > n_samples - n_samples // 10)
    assert (result.rising == result.predicted_rising)[result.is_test].mean() > 0.6


def test_trend_explanations(spark, small_data):
    result = lookback_explanations(spark, small_data).toPandas().sort_values("position")
    samples = result.weight.abs().groupby([result.user_id, result.sample_no])
    assert set(samples.size()) == {10} and samples.is_monotonic_decreasing.all()
    assert (
        len(samples)
        == (
            (read_pandas_table(small_data, "events").user_id.value_counts() - 13) // 10
        ).sum()
    )
    assert result.weight.abs().groupby(result.steps_back).sum().idxmax() == 1


def test_multi_measure_explanations(spark, small_data, out):
    result = lookback_multi_measure_explanations(spark, small_data, out).toPandas()
    events = read_pandas_table(small_data, "events").sort_values(["ts", "event_id"])
    events["step"] = events.groupby("user_id").cumcount() + 1
    events["detrended"] = (
        events.value - events.groupby("user_id").value.cumsum() / events.step
    )
    result["step"] = result.sample_no + 12 - result.steps_back
    joined = result.merge(events, on=["user_id", "step"])
    expected = joined.value.where(joined.measure == "value", joined.detrended)
    assert (
        len(joined) == 10 * ((events.user_id.value_counts() - 13) // 10).sum()
        and joined.measure.nunique() == 2
    )
    assert list(joined.measure_value) == pytest.approx(list(expected))
    assert result.weight.abs().groupby(result.steps_back).sum().idxmax() == 1
    assert ((result.probability > 0.5) == result.rising).mean() > 0.6
    assert (
        load_table(spark, f"{out}/test_classes").toPandas().support.sum()
        == len(result) / 10
    )
