"""Working on Arrow batches and NumPy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def map_arrow_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """`mapInArrow` for a user's own columns, whose names may hold the points and backticks that it refuses."""
    names = df.columns
    plain = df.toDF(*(f"column_{index}" for index in range(len(names))))
    return plain.mapInArrow(
        lambda batches: function(batch.rename_columns(names) for batch in batches),
        schema,
    )


def list_array_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """A column of equally long number lists as a matrix of doubles, with NaN for null entries."""
    return (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(lists), width)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """A matrix as a column with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
