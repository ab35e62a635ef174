"""Dimensionality reduction for feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.components import compute_principal_components
from tablewright.sources.store import read_table


def embedding_principal_components(
    spark: SparkSession, data_dir: str, size: int = 64, n_components: int = 25
) -> DataFrame:
    """L2-normalize each valid embedding and project it onto the leading principal components."""
    return compute_principal_components(
        read_table(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        size,
        n_components,
    )
