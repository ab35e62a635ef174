"""Principal component analysis (PCA) of a vector column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, exists, forall

from tablewright.functions.columns import column, is_finite
from tablewright.runtime.arrays import (
    matrix_to_list_array,
    list_array_to_matrix,
    map_arrow_batches,
)
from tablewright.runtime.sizing import check_dense_width


def _normalize_rows(vectors: pa.Array, size: int) -> np.ndarray:
    matrix = list_array_to_matrix(vectors, size)
    # Scale by the largest absolute value first so that the squares do not overflow.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _mean_and_covariance(
    vectors: DataFrame, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance of the L2-normalized vectors from the Gram matrix of `[1, vector]`."""

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((size + 1, size + 1))
        for batch in batches:
            augmented = np.insert(
                _normalize_rows(batch.column(0), size), 0, 1.0, axis=1
            )
            partial_gram += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "product": partial_gram.ravel()}
        )

    gram_df = (
        map_arrow_batches(vectors, compute_partition_gram, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    gram = np.zeros((size + 1, size + 1))
    for flat_index, total in gram_df.collect():
        gram.flat[flat_index] = total
    moments = gram / max(gram[0, 0], 1)
    mean = moments[0, 1:]
    return mean, moments[1:, 1:] - np.outer(mean, mean)


def compute_principal_components(
    df: DataFrame, key: str, vector_col: str, size: int, n_components: int
) -> DataFrame:
    """L2-normalize and center the vectors, and return their `projection` onto the top principal components.

    Vectors with the wrong size, a null or non-finite entry, or zero norm are dropped. For deterministic results, each
    component's sign is chosen so that its largest-magnitude entry is positive.
    """
    check_dense_width(size, "SparseComponents")
    values = column(vector_col)
    valid_df = df.filter(
        (F.size(values) == size)
        & forall(values, is_finite)
        & exists(values, lambda x: x != 0)
    )
    mean, covariance = _mean_and_covariance(valid_df.select(values), size)
    top_eigenvectors = np.linalg.eigh(covariance).eigenvectors.T[::-1][:n_components]
    components = np.column_stack(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in top_eigenvectors]
    )

    @arrow_udf("array<double>")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            (_normalize_rows(vectors, size) - mean) @ components
        )

    return valid_df.select(column(key), project_vectors(values).alias("projection"))
