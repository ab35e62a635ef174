"""Wrappers that turn user-defined functions into preprocessing stages or models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from tablewright.functions.columns import column
from tablewright.models import OUTPUTS_COLUMN
from tablewright.runtime.arrays import matrix_to_list_array


class FunctionTransformer(Transformer):
    """Wraps a stateless DataFrame-to-DataFrame function as an MLlib pipeline stage."""

    def __init__(self, function: Callable[[DataFrame], DataFrame]):
        super().__init__()
        self.function = function

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.transform(self.function)


class FunctionModel(Transformer):
    """Wraps a batch prediction function as a model that adds the `outputs` column.

    The function receives a pandas DataFrame of the feature columns and returns one value or one list of values per row.
    With `is_binary`, the single value p is treated as a probability and expanded to [1 - p, p].
    """

    def __init__(
        self,
        predict: Callable[[pd.DataFrame], Sequence],
        features: Sequence[str],
        is_binary: bool = False,
    ):
        super().__init__()
        self.predict = predict
        self.features = list(features)
        self.is_binary = is_binary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predict, is_binary = self.predict, self.is_binary

        @arrow_udf("array<double>")
        def predict_udf(batch: pa.Array) -> pa.Array:
            values = np.asarray(
                predict(pa.Table.from_struct_array(batch).to_pandas()), dtype=np.float64
            )
            values = values[:, None] if values.ndim == 1 else values
            return matrix_to_list_array(
                np.hstack([1 - values, values]) if is_binary else values
            )

        return dataset.withColumn(
            OUTPUTS_COLUMN, predict_udf(struct(*map(column, self.features)))
        )
