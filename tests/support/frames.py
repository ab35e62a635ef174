"""Small pandas helpers for checking a job's result by brute force."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into pandas, replacing infinite values with NaN."""
    df = pd.read_parquet(f"{data_dir}/{name}.parquet")
    float_df = df.select_dtypes("float")
    return df.assign(**float_df.where(np.isfinite(float_df)))


def read_houses_by_split(data_dir: str) -> dict[str, pd.DataFrame]:
    """Return the houses in each predefined split, keyed by split name."""
    splits = read_pandas_table(data_dir, "house_scores")[
        ["house_id", "split_name"]
    ].drop_duplicates()
    return dict(
        list(read_pandas_table(data_dir, "houses").merge(splits).groupby("split_name"))
    )


def extract_content_words(data_dir: str, descriptions: pd.Series) -> pd.Series:
    """Tokenize each description into lowercase words and remove stop words."""
    stop_words = set(read_pandas_table(data_dir, "lexicon").query("is_stop").term)
    tokenized = descriptions.fillna("").map(re.compile("[A-Za-z]+").findall)
    return tokenized.map(
        lambda words: [word.lower() for word in words if word.lower() not in stop_words]
    )


def rmse(actual: pd.Series, predicted: pd.Series | float) -> float:
    """Compute the root mean squared error."""
    return float(np.sqrt(((actual - predicted) ** 2).mean()))


def auc(actual: pd.Series, probability: pd.Series) -> float:
    """Compute the area under the ROC curve from the rank sum of the positives."""
    n_positive = (actual == 1).sum()
    n_negative = (actual == 0).sum()
    return (
        (probability.rank()[actual == 1].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / n_negative
    )


def assert_prediction_is_argmax(
    probabilities: pd.Series, predicted: pd.Series, classes
) -> None:
    """Assert that each probability vector is a distribution over `classes` and the prediction is its argmax."""
    matrix = np.stack(probabilities)
    assert matrix.shape[1] == len(classes) and matrix.min() >= 0
    assert matrix.sum(axis=1) == pytest.approx(1)
    assert list(predicted) == [classes[index] for index in matrix.argmax(axis=1)]
