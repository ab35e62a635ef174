"""Distributed model training and tuning: trees on sparse features, data-parallel neural networks and MLlib estimators."""

from typing import Protocol

from pyspark.sql import DataFrame

OUTPUTS_COLUMN = "outputs"


class Model(Protocol):
    """Interface that a fitted model must implement to support explanations and ablation."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `outputs` array column: a single value for regression, or one probability per class."""
