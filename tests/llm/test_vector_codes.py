"""Test product quantisation with norm-of-sum bounds against a naive k-means reference using Python integers."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablewright.errors import InputError
from tablewright.llm import vector_codes
from tablewright.llm.queries import embedding_codes
from tablewright.llm.vector_codes import (
    BOUNDS_DTYPE,
    ProductQuantizer,
    compress_vectors,
)
from tests.support.tables import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_product_quantization(
    vectors: list[list[float]],
    n_subspaces: int,
    n_centroids: int,
    n_iterations: int,
    scale: int = 4096,
):
    """Return the reference codes, squared errors and codebooks. `vectors` must be sorted by id."""
    subvectors = np.array(
        [[math.floor(x * scale) for x in vector] for vector in vectors], object
    )
    subvectors = subvectors.reshape(len(vectors), n_subspaces, -1)
    codebooks = subvectors[:n_centroids].swapaxes(0, 1).copy()
    for iteration in range(n_iterations + 1):
        distances = ((subvectors[:, :, None] - codebooks) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for subspace, centroid in (
            np.ndindex(codebooks.shape[:2]) if iteration < n_iterations else ()
        ):
            if len(members := subvectors[codes[:, subspace] == centroid, subspace]):
                codebooks[subspace, centroid] = members.sum(axis=0) // len(members)
    return (
        [bytes(row) for row in codes.tolist()],
        distances.min(axis=2).sum(axis=1).tolist(),
        codebooks,
    )


def test_embedding_codes_matches_reference_kmeans(spark, small_data, tmp_path):
    rows = sorted(
        pq.read_table(f"{small_data}/embeddings.parquet").to_pylist(),
        key=lambda row: row["vec_id"],
    )
    rows = [(row["vec_id"], row["embedding"], row["label"] or None) for row in rows]
    input_df = spark.createDataFrame(
        [(-1, None, None), *rows], "vec_id long, embedding array<float>, label int"
    )
    input_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    ids, vectors, labels = zip(*rows)
    codes, errors, codebooks = brute_force_product_quantization(vectors, 8, 16, 6)
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    expected = [
        (*row, error_by_label[label], digest)
        for *row, label in zip(ids, map(bytes.hex, codes), errors, labels)
    ]
    assert_same_rows(embedding_codes(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("kind", ["ties", "huge", "few"])
def test_handles_ties_duplicates_large_values_and_few_rows(table, as_if_large, kind):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-2, 3, (3 if kind == "few" else 300, 4)) / 4096
    vectors[::3] = vectors[0]
    vectors += (kind == "huge") * rng.choice([-1e5, 1e5], vectors.shape)
    codes, errors, codebooks = brute_force_product_quantization(
        vectors.tolist(), 2, 5, 3
    )
    result = compress_vectors(
        table(SCHEMA, enumerate(vectors.tolist())), n_parts=2, n_entries=5, n_rounds=3
    )
    assert_same_rows(result.codes, list(zip(range(len(vectors)), codes, errors)))
    assert result.quantizer.codebooks.tolist() == codebooks.tolist()


def test_oscillating_centroids_do_not_trigger_rescans():
    points = np.array([[0], [1], [9], [10]])
    bounds = np.zeros(4, BOUNDS_DTYPE)
    history = np.array([[[0], [10]], [[3], [7]]] * 4)
    iteration_stats = [
        vector_codes._assign_subspace(points, bounds, history[: i + 1])
        for i in range(len(history))
    ]
    # Each centroid moves a total distance of 21, but stays within 3 of its position when the bounds were computed.
    assert [stats.n_tightened for stats in iteration_stats] == [4, 0, 0, 0, 0, 0, 0, 0]
    assert bounds["code"].tolist() == [0, 0, 1, 1] and not bounds["lower_round"].any()


def test_bounds_prune_most_rescans_and_reloaded_quantizer_gives_same_codes(
    spark, table, out
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(8, 6))[np.arange(800) % 8] + 0.05 * rng.normal(
        size=(800, 6)
    )
    df = table(SCHEMA, enumerate(vectors.tolist()))
    codes, quantizer, stats = compress_vectors(df, n_parts=2, n_entries=8, n_rounds=3)
    assert (
        stats[0].n_rescanned == stats[0].n_parts == 1_600
        and stats[-1].n_rescanned < 160
    )
    quantizer.save(spark, out)
    assert_same_rows(ProductQuantizer.load(spark, out).encode(df), codes)
    decoded = [
        row[0] for row in codes.orderBy("vec_id").select(quantizer.decode()).collect()
    ]
    assert np.abs(decoded - vectors).max() < 0.3


def test_refine_matches_uninterrupted_fit_and_stops_on_convergence(table):
    vectors = np.random.default_rng(2).normal(size=(40, 4)).tolist()
    df, (codes, errors, codebooks) = table(
        SCHEMA, enumerate(vectors)
    ), brute_force_product_quantization(vectors, 2, 3, 31)
    initial = compress_vectors(df, n_parts=2, n_entries=3, n_rounds=1).quantizer
    refined = initial.refine(df, n_rounds=30)
    assert (
        refined.quantizer.codebooks.tolist()
        == codebooks.tolist()
        != initial.codebooks.tolist()
    )
    assert_same_rows(refined.codes, list(zip(range(len(vectors)), codes, errors)))
    assert len(refined.effort) < 15
    unchanged = initial.refine(table(SCHEMA, [(0, [1.0, 2.0])]), n_rounds=3)
    assert (
        unchanged.codes.isEmpty()
        and unchanged.quantizer.codebooks.tolist() == initial.codebooks.tolist()
    )


def test_handles_invalid_vectors_and_conflicting_columns(table):
    invalid = [
        None,
        [],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1e30, 0.0],
        [1.0],
        [1.0] * 4,
    ]
    rows = [
        (None, [5.0, 5.0]),
        (7, [2.0, 2.0]),
        (7, [0.0, 0.0]),
        (7, [0.0, 0.0]),
        *((1, vector) for vector in invalid),
    ]
    df = table(SCHEMA, rows).selectExpr(
        "*", "'x' as code", "'y' as row", "'z' as vector", "1 as `a.b`"
    )
    codes, quantizer, _ = compress_vectors(
        df, n_parts=2, n_entries=3, n_rounds=0, scale=1
    )
    assert quantizer.codebooks.tolist() == [[[0], [0], [2]]] * 2
    expected = [(None, b"\2\2", 18), (7, b"\2\2", 0), (7, b"\0\0", 0), (7, b"\0\0", 0)]
    assert_same_rows(
        codes, [(key, "y", "z", 1, code, error) for key, code, error in expected]
    )


def test_handles_empty_input_and_rejects_invalid_params(table):
    codes, quantizer, stats = compress_vectors(table(SCHEMA, []))
    assert codes.isEmpty() and quantizer.codebooks.size == 0 and stats == []
    assert quantizer.encode(table(SCHEMA, [(0, [1.0] * 8)])).isEmpty()
    with pytest.raises(InputError):
        compress_vectors(table(SCHEMA, []), n_entries=257)
