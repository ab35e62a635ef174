"""Tests for near-duplicate clustering, validated against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tablewright.llm import near_dedup
from tablewright.llm.groups import connected_components
from tablewright.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tablewright.llm.queries import document_near_copies
from tablewright.llm.weighted_minhash import WeightedMinHashSampler
from tablewright.runtime.ragged import splitmix64
from tests.llm.texts import (
    DOCS_SCHEMA,
    replace_random_words,
    generate_random_text,
    with_conflicting_columns,
    words,
)
from tests.support.frames import read_pandas_table
from tests.support.tables import assert_same_rows


def brute_force_near_duplicates(
    texts: dict[int, str], idf_power: float = 0.5
) -> list[tuple]:
    tokens_by_doc = {
        doc_id: re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        for doc_id, text in texts.items()
    }
    shingles_by_doc = {
        doc_id: [tuple(tokens[n : n + 5]) for n in range(max(1, len(tokens) - 4))]
        for doc_id, tokens in tokens_by_doc.items()
    }
    inverted_index = defaultdict(list)
    shingle_weights = Counter()
    total_weights = Counter()
    overlaps = Counter()
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in set(shingles):
            inverted_index[shingle].append(doc_id)
    for doc_id, shingles in shingles_by_doc.items():
        doc_freqs = [len(inverted_index[shingle]) for shingle in shingles]
        passage_freqs = [
            max(doc_freqs[n : n + 16]) for n in range(max(1, len(shingles) - 15))
        ]
        for n, shingle in enumerate(shingles):
            shingle_weights[doc_id, shingle] += (
                1 + math.log(len(texts) / min(passage_freqs[max(0, n - 15) : n + 1]))
            ) ** idf_power
    for shingle, doc_ids in inverted_index.items():
        weights = {doc_id: shingle_weights[doc_id, shingle] for doc_id in doc_ids}
        total_weights.update(weights)
        overlaps.update(
            {(a, b): min(weights[a], weights[b]) for a, b in combinations(doc_ids, 2)}
        )
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for (a, b), overlap in overlaps.items():
        if (
            overlap >= 0.8 * (total_weights[a] + total_weights[b] - overlap)
            and clusters[a] is not clusters[b]
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


def test_near_dedup_job_matches_brute_force(spark, small_data):
    docs = read_pandas_table(small_data, "documents")
    assert_same_rows(
        document_near_copies(spark, small_data),
        brute_force_near_duplicates(dict(zip(docs.doc_id, docs.text))),
    )


@pytest.mark.parametrize("idf_power", [0.5, 1.0])
def test_handles_hot_buckets_transitive_chains_and_non_leader_matches(
    table, as_if_large, idf_power
):
    similar_texts = [
        replace_random_words(generate_random_text(1, 200), n, n % 7) for n in range(90)
    ]
    chain = [
        " ".join(words(2, 900)[start : start + 200]) for start in range(0, 700, 14)
    ]
    pairs = [
        replace_random_words(
            f"{generate_random_text(3, 160)} {generate_random_text(100 + n // 2, 40)}",
            n,
            1,
        )
        for n in range(60)
    ]
    texts = dict(
        enumerate(
            [
                *similar_texts,
                *chain,
                *pairs,
                *(generate_random_text(200 + n, 60) for n in range(50)),
            ]
        )
    )
    config = SimilarityConfig(
        idf_power=idf_power,
        bundle_bytes=10_000,
        tile_shingles=2500,
        crowd=int(6 * idf_power),
    )
    result = near_duplicates(table(DOCS_SCHEMA, texts.items()), config).drop(
        "text_hash"
    )
    assert_same_rows(result, brute_force_near_duplicates(texts, idf_power))


@pytest.mark.parametrize("n_copies", [3, 600])
def test_near_duplicates_cluster_with_original_at_any_cluster_size(table, n_copies):
    """Four edits keep Jaccard similarity to the original at 0.81 or higher; twelve reduce it well below that."""
    original = generate_random_text(1, 200)
    similar_texts = [
        original,
        *(replace_random_words(original, n, 4) for n in range(n_copies)),
    ]
    texts = [
        *similar_texts,
        *(replace_random_words(original, 1_000 + n, 12) for n in range(20)),
    ]
    result = near_duplicates(table(DOCS_SCHEMA, enumerate(texts))).select(
        "doc_id", "class_id"
    )
    assert_same_rows(
        result, [(n, 0 if n < len(similar_texts) else n) for n in range(len(texts))]
    )


def test_templated_pages_avoid_all_pairs_verification(table, monkeypatch):
    """Each page shares a phrase with one other, which is not enough to match. Every 50th also has a true near-duplicate."""
    pair_counts = []
    original_verify = near_dedup._links_between_classes

    def verify_spy(candidates_df, *args):
        pair_counts.append(
            candidates_df.groupBy("bucket")
            .agg(expr("count_if(stray) * count(*) as n"))
            .toPandas()
            .n.sum()
        )
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_links_between_classes", verify_spy)
    for n_pages in (200, 800):
        pages = {
            n: f"{generate_random_text(0, 300)} {generate_random_text(1 + n // 2, 10)} {generate_random_text(9_000 + n, 19)}"
            for n in range(n_pages)
        }
        duplicates = {n_pages + n: f"{pages[n]} more" for n in range(0, n_pages, 50)}
        result = near_duplicates(
            table(DOCS_SCHEMA, (pages | duplicates).items())
        ).select("doc_id", "class_id")
        assert_same_rows(result, [(n, n % n_pages) for n in pages | duplicates])
    assert 0 < pair_counts[1] <= min(5 * pair_counts[0], 20 * 800)


def test_handles_edge_case_rows(table):
    long_text = generate_random_text(1, 200_000)
    different_suffix_text = (
        generate_random_text(1, 100_000) + " " + generate_random_text(2, 100_000)
    )
    expected_rows = [
        (0, None),
        (3, "Two words"),
        (5, "two"),
        (6, long_text),
        (8, different_suffix_text),
        (9, generate_random_text(3, 50)),
        (9, generate_random_text(4, 50)),
    ]
    duplicate_rows = [
        (1, ""),
        (2, " \n"),
        (4, "two\tWORDS"),
        (7, replace_random_words(long_text, 1, 20)),
        expected_rows[5],
        (None, generate_random_text(4, 50)),
    ]
    docs = with_conflicting_columns(table(DOCS_SCHEMA, expected_rows + duplicate_rows))
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(result.select("doc_id", "text"), expected_rows)


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_input_without_duplicates_is_unchanged(table, rows):
    assert_same_rows(drop_near_duplicates(table(DOCS_SCHEMA, rows)), rows)


@pytest.mark.parametrize("size", [3, 40, 1000])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(size):
    weights_a, weights_b = (
        np.random.default_rng(size).uniform(0.2, 6, (2, size)).astype(np.float32)
    )
    elements = splitmix64(np.arange(1, size + 1, dtype=np.uint64))
    sampler = WeightedMinHashSampler(8000, seed=1)
    collisions = sampler.sample(elements, weights_a) == sampler.sample(
        elements[1:], weights_b[1:]
    )
    similarity = np.minimum(weights_a, weights_b)[1:].sum() / (
        np.maximum(weights_a, weights_b)[1:].sum() + weights_a[0]
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.02)
    assert collisions.reshape(-1, 2).all(axis=1).mean() == pytest.approx(
        similarity**2, abs=0.03
    )


def test_connected_components_of_shuffled_chain_and_star_centred_on_max_id(table):
    chain = np.random.default_rng(0).permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in range(1001, 2001)),
    ]
    assert_same_rows(connected_components(table("a long, b long", edges)), expected)
