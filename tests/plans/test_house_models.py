"""Tests for house model training, explanation and selection, including on dirty data."""

from __future__ import annotations

import pandas as pd
import pytest

from tablewright.plans.houses import explanations, models
from tablewright.plans.houses.tables import MEASURE_COLS
from tablewright.sources.delimited import read_csv
from tablewright.sources.store import load_report
from tests.support.frames import read_houses_by_split, read_pandas_table


@pytest.fixture(scope="module")
def houses(rough_data):
    return read_pandas_table(rough_data, "houses")


@pytest.fixture(scope="module")
def splits(rough_data):
    return read_houses_by_split(rough_data)


def strongest(weights: pd.DataFrame, n: int) -> list[str]:
    return list(weights.weight.abs().groupby(weights.feature).sum().nlargest(n).index)


def majority_class_fraction(labels: pd.Series) -> float:
    return labels.value_counts(normalize=True).max()


def test_early_stopping_history(spark, rough_data, splits, out):
    history = (
        models.network_early_stopping(spark, rough_data, out)
        .toPandas()
        .set_index("epoch")
    )
    assert list(history.index) == list(range(1, len(history) + 1))
    assert list(history.best_epoch) == [
        history.valid_loss.loc[:epoch].idxmin() for epoch in history.index
    ]
    assert (
        list(history.index[history.restored])
        == [history.valid_loss.idxmin()]
        == [len(history) - 10]
    )
    assert history.valid_loss.min() < splits["valid"].sale_price.var() / 2


def test_network_cross_validation(spark, small_data):
    folds = models.network_cross_validation(spark, small_data).toPandas()
    labels = read_pandas_table(small_data, "houses").ms_zoning
    assert set(folds.n_total) == {folds.n_held_out.sum()} == {labels.count()}
    assert folds.n_held_out.max() - folds.n_held_out.min() <= 1
    assert folds.stddev_accuracy[0] == pytest.approx(
        (folds.n_right / folds.n_held_out).std(ddof=0)
    )
    assert folds.mean_accuracy[0] > majority_class_fraction(labels)


def test_ridge_cross_validation(spark, rough_data, houses):
    low_penalty, high_penalty = models.ridge_cross_validation(
        spark, rough_data, penalties=[1.0, 1e9]
    ).collect()
    assert (
        low_penalty.is_best
        and low_penalty.mean_rmse
        < houses.sale_price.std() / 1.5
        < high_penalty.mean_rmse
    )


def test_forest_grid_search(spark, small_data):
    result = models.forest_grid_search(spark, small_data).toPandas()
    assert (
        len(result)
        == len(result.groupby(["n_trees", "max_features", "max_depth"]))
        == 48
    )
    assert (
        result.cv_score.between(0, 1).all() and result.untuned_test_score.nunique() == 1
    )
    assert (
        list(result.index[result.is_best])
        == [result.cv_score.idxmax()]
        == list(result.test_score.dropna().index)
    )
    assert result.cv_score.max() > majority_class_fraction(
        read_houses_by_split(small_data)["train"].ms_zoning
    )


def test_learner_size_comparison(spark, small_data, out):
    result = models.learner_size_comparison(spark, small_data, out).toPandas()
    train, test = (
        read_houses_by_split(small_data)[name].ms_zoning for name in ("train", "test")
    )
    assert list(result.n_train) == list(result.percent * train.count() // 100) and set(
        result.n_test
    ) == {test.count()}
    assert result.set_index(["learner", "percent"]).test_accuracy[
        "random_forest", 100
    ] > majority_class_fraction(test)
    assert len(load_report(spark, f"{out}/seconds")) == len(result) == 9


def test_price_explanations(spark, rough_data, splits, out):
    weights = explanations.house_price_explanations(spark, rough_data, out).toPandas()
    assert len(weights) == len(splits["valid"]) * len(
        MEASURE_COLS
    ) and "gr_liv_area" in strongest(weights, 3)
    area = weights[weights.feature == "gr_liv_area"]
    assert set(area.upper_edge.dropna()) == set(
        splits["train"].gr_liv_area.quantile([0.25, 0.5, 0.75])
    )
    assert (
        area.weight[area.lower_edge.isna()].mean()
        < 0
        < area.weight[area.upper_edge.isna()].mean()
    )
    assert (weights.weight[weights.feature == "kitchen_abv_gr"] == 0).all()


def test_class_explanations(spark, small_data):
    weights = explanations.house_class_explanations(spark, small_data).toPandas()
    sums_over_classes = weights.groupby(["house_id", "feature"])[
        ["probability", "weight"]
    ].sum()
    assert (sums_over_classes - [1, 0]).abs().max(axis=None) < 1e-6
    assert "lot_area" in strongest(weights[weights.class_name == "low_density"], 2)
