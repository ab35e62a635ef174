"""Tests for approximate nearest-neighbour search, validated against brute-force search."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from tablewright.llm.neighbours import VectorIndex
from tablewright.llm.queries import embedding_neighbours
from tablewright.llm.stable_hashing import HashFamily
from tests.llm.texts import with_conflicting_columns
from tests.support.frames import read_pandas_table
from tests.support.tables import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    result, vectors: np.ndarray, query_ids, k: int = 20
) -> float:
    """Assert that each query has k ranked neighbours with exact scores, then return recall@k."""
    neighbours_by_query = dict(
        list(result.toPandas().sort_values("rank").groupby("query_id"))
    )
    hits = 0
    assert sorted(neighbours_by_query) == list(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert (
            neighbours["rank"].tolist() == list(range(1, k + 1))
            and neighbours.score.is_monotonic_decreasing
        )
        assert neighbours.score.to_numpy() == pytest.approx(
            scores[neighbours.vec_id], rel=1e-12
        )
        hits += len(
            set(neighbours.vec_id) & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / k / len(neighbours_by_query)


def test_neighbours_job_meets_recall_target(spark, small_data):
    vectors = np.stack(
        read_pandas_table(small_data, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    assert (
        validate_and_compute_recall(
            embedding_neighbours(spark, small_data), vectors, range(0, len(vectors), 20)
        )
        >= 0.9
    )


def test_sharded_search_finds_clusters_with_varying_norms_using_few_candidates(table):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((60, 24))
    vectors = np.repeat(
        centroids / np.linalg.norm(centroids, axis=1, keepdims=True), 50, axis=0
    )
    vectors = (vectors + 0.03 * rng.standard_normal(vectors.shape)) * rng.uniform(
        4, 5, (len(vectors), 1)
    )
    vectors_df = table(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex.build(vectors_df, shard_values=3000)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    recall = validate_and_compute_recall(
        index.search(queries_df), vectors, range(0, len(vectors), 20)
    )
    assert recall >= 0.9 and index.recall(queries_df) == pytest.approx(recall)
    stored_buckets = np.array([row.buckets for row in sorted(index.rows.collect())])
    assert (stored_buckets == index.family.buckets(vectors)).all()
    assert np.mean(
        [
            len(candidates)
            for candidates in index.family.candidates(stored_buckets, vectors[::20])
        ]
    ) < 0.2 * len(vectors)


@pytest.mark.parametrize("large", [False, True])
def test_search_by_bucket_matches_search_by_shard_on_skewed_data(table, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((900, 12))
    vectors[::3] = vectors[0] + 1e-6 * rng.standard_normal((300, 12))
    vectors_df = table(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex.build(vectors_df, n_tables=8, max_probes=16, shard_values=2400)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    bucket_result = index.search(queries_df, by_bucket=True)
    assert sorted(bucket_result.collect()) == sorted(
        index.search(queries_df, by_bucket=False).collect()
    )
    assert (
        validate_and_compute_recall(bucket_result, vectors, range(0, len(vectors), 20))
        >= 0.9
    )


def test_prefers_search_by_bucket_for_many_queries_on_large_index():
    family = HashFamily(64, 1.0, n_tables=24, n_probes=128, seed=0)
    small_index = VectorIndex(None, 50_000, family, "vec_id", "embedding", 20, 1 << 19)
    large_index = replace(small_index, n_rows=10**9)
    assert large_index.moves_less_by_bucket(large_index.n_rows // 20)
    assert not large_index.moves_less_by_bucket(
        1000
    ) and not small_index.moves_less_by_bucket(small_index.n_rows // 20)


@pytest.mark.parametrize("by_bucket", [False, True])
def test_handles_edge_case_rows(table, by_bucket):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(
            VECTORS_SCHEMA,
            [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 20)],
        )
    )
    result = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id % 20 = 0"), by_bucket
    )
    assert_same_rows(
        result, [(0, 1, 2, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 4, -1.0)]
    )


def test_breaks_ties_by_id(table):
    vectors_df = table(
        VECTORS_SCHEMA, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)]
    )
    result = VectorIndex.build(vectors_df, k=5, shard_values=200).search(
        vectors_df.where("vec_id = 2")
    )
    assert [row.vec_id for row in result.orderBy("rank").collect()] == [0, 1, 3, 4, 5]


def test_duplicate_vectors_avoid_all_pairs_comparison(table):
    ids = [0] * 50 + list(range(1, 400))
    vectors_df = table(VECTORS_SCHEMA, [(vec_id, [0.5, 0.25]) for vec_id in ids])
    index = VectorIndex.build(vectors_df, k=3)
    assert sorted(row.id for row in index.rows.collect()) == [0, 0, 0, 1, 2, 3]
    neighbours_by_query = {
        query_id: [vec_id for vec_id in ids if vec_id != query_id][:3]
        for query_id in ids
    }
    expected = [
        (query_id, rank, vec_id, 0.3125)
        for query_id in ids
        for rank, vec_id in enumerate(neighbours_by_query[query_id], 1)
    ]
    assert_same_rows(index.search(vectors_df), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(table, rows):
    index = VectorIndex.build(table(VECTORS_SCHEMA, rows))
    assert (
        index.search(table(VECTORS_SCHEMA, rows)).count()
        == index.search(table(VECTORS_SCHEMA, rows), by_bucket=True).count()
        == 0
    )


def test_probes_are_distinct_and_ordered_by_hit_rate():
    rng = np.random.default_rng(2)
    queries = rng.standard_normal((2000, 16))
    neighbours = queries + 0.3 * rng.standard_normal(queries.shape)
    family = HashFamily(
        16, 1.0, n_tables=4, n_probes=60, seed=3, n_projections=6, width=1.0
    )
    probes = family.probes(queries)
    assert len(set(probes[0].ravel())) == 4 * 60
    hit_rates = (
        probes
        == family.buckets(
            neighbours / np.linalg.norm(neighbours, axis=1, keepdims=True)
        )[:, :, None]
    ).mean(axis=(0, 1))
    assert (
        hit_rates[0]
        > hit_rates[1:5].mean()
        > hit_rates[5:20].mean()
        > hit_rates[20:].mean()
        > 0
    )
