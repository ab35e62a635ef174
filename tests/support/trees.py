"""Sparse test DataFrames and a brute-force reference implementation for tree models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.encoding import sparse_vector


def make_sparse_df(
    spark: SparkSession, matrix: np.ndarray, **columns: np.ndarray
) -> DataFrame:
    """Build a DataFrame with `id`, the given columns and the matrix rows as sparse `features` vectors."""
    entries = {
        "at": [np.flatnonzero(row) for row in matrix],
        "held": [row[row != 0].astype(float) for row in matrix],
    }
    df = spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), **columns, **entries})
    )
    return df.withColumn("features", sparse_vector(matrix.shape[1], "at", "held")).drop(
        *entries
    )


def brute_force_tree(
    matrix: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    l2: int,
    min_gain: int,
    min_rows: int,
) -> tuple[np.ndarray, list[tuple[int, float]]]:
    """Fit a tree by exhaustive search and return each row's leaf value and each split's feature index and gain."""

    def score_node(mask: np.ndarray) -> float:
        return (
            gradients[mask].sum(axis=0) ** 2 / (hessians[mask].sum(axis=0) + l2)
        ).sum() / 2

    def grow_subtree(mask: np.ndarray, remaining_depth: int) -> None:
        candidates = [
            (i, mask & (col <= threshold))
            for i, col in enumerate(matrix.T)
            for threshold in set(col[mask])
        ]
        valid = [
            (i, left)
            for i, left in candidates
            if min_rows <= left.sum() <= mask.sum() - min_rows
        ]
        gains = (
            [
                score_node(left) + score_node(mask & ~left) - score_node(mask)
                for _, left in valid
            ]
            if remaining_depth
            else []
        )
        leaf_values[mask] = -gradients[mask].sum(axis=0) / (
            hessians[mask].sum(axis=0) + l2
        )
        if max(gains, default=0) >= max(min_gain, 1e-9):
            feature_index, left = valid[np.argmax(gains)]
            splits.append((feature_index, max(gains)))
            grow_subtree(left, remaining_depth - 1)
            grow_subtree(mask & ~left, remaining_depth - 1)

    leaf_values = np.zeros(gradients.shape)
    splits = []
    grow_subtree(hessians.any(axis=1), depth)
    return leaf_values, splits
