"""Near-duplicate detection: weighted MinHash LSH over TF-IDF shingles, verified by weighted Jaccard similarity.

Buckets are never expanded into all candidate pairs. Members are first verified against a single leader, which resolves
a large group of near-duplicates in linear time. Members left outside the leader's cluster are then verified against the
rest of the bucket, in tiles of bounded size. Any two similar documents that share a bucket thus end up in one cluster.

Pages built from the same template can skew a bucket without being near-duplicates. Such buckets are first pruned by an
exact prefix filter on each member's rarest shingles, which keeps only the members that could still have a match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tablewright.functions.randomness import DEFAULT_SEED
from tablewright.llm.documents import (
    select_id_and_text,
    filter_by_decisions,
    dedup_sort_key,
)
from tablewright.llm.groups import (
    connected_components,
    checkpoint_with_cleanup,
    with_group_aggregates,
)
from tablewright.llm.ragged import row_sums
from tablewright.llm.shingles import (
    Shingles,
    bundles_with_frequencies,
    smooth_frequencies,
    read_frequencies,
)
from tablewright.llm.weighted_minhash import (
    WeightedMinHashSampler,
    compute_band_keys,
    select_rarest_prefix,
    weighted_jaccard,
)
from tablewright.operators.joins import join_skewed, lookup_join
from tablewright.operators.reshaping import union_by_name
from tablewright.runtime.arrays import Batches
from tablewright.runtime.ragged import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
)

# `hashes` and `weights` hold only shingles that also occur in another document; `shared` is their portion of `total`.
PROFILE_SCHEMA = (
    "row long, id long, text string, total double, shared double, hashes binary, weights binary, "
    "content binary, bands array<long>, prefix struct<shingles: array<long>, n_leading: int>"
)
PREFIX_TYPE = pa.struct({"shingles": pa.list_(pa.int64()), "n_leading": pa.int32()})
VECTOR_COLUMNS = ["total", "shared", "hashes", "weights"]
# Keeps rounding errors from rejecting a similarity that is exactly at the threshold.
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and search settings for near-duplicate detection.

    Each shingle occurrence has weight `(1 + ln(document count / document frequency)) ** idf_power`. On its own, this
    downweights the shared text of a large near-duplicate group so much that a few edits would keep its members apart.
    Shingles therefore only count as rare in runs of at least `passage_shingles`. A shorter run is treated as an edit
    and weighted like the surrounding text regardless of group size, while a unique passage still distinguishes a page
    from its template. With the default bands, the probability that a pair shares no bucket is 0.00005 at the threshold
    and 0.0000004 at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    n_bands: int = 25
    band_samples: int = 5
    seed: int = DEFAULT_SEED
    bundle_bytes: int = 4 << 20
    tile_shingles: int = 500_000
    crowd: int = 32
    passage_shingles: int = 16


def near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return `(key, class_id, class_size, kept, text_hash)` for every row.

    A cluster is a connected component of verified matches. Its `class_id` is its smallest id, and that row is kept.
    Texts are lowercased and split on ASCII whitespace, without truncation. A text shorter than a shingle becomes a
    single shingle, so it only matches the same words; null and empty texts form one cluster. Null ids sort last.
    Duplicate rows are all counted, and one row per cluster is kept. Empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    profiles = _build_profiles(select_id_and_text(docs, key, text), likeness)
    rows = profiles.select("row", "id", "text_hash", "content")
    # Collapse documents with identical shingles into one node, so exact duplicates never skew a bucket.
    with_size = profiles.withColumn("size", length("hashes") / 8).drop(
        "hashes", "weights", "prefix"
    )
    candidates = with_size.filter("content is not null")
    nodes = checkpoint_with_cleanup(
        with_group_aggregates(candidates, "content", {"node": F.min("row")}, "row")
    )
    vectors = profiles.filter("content is not null").select(
        col("row").alias("node"), *VECTOR_COLUMNS
    )

    members = _get_bucket_members(nodes.filter("row = node"))
    leader_components = connected_components(
        _link_to_leaders(members, vectors, likeness)
    )
    prefixes = profiles.filter("content is not null").select(
        col("row").alias("node"), "prefix.*"
    )
    unresolved = _split_skewed_buckets(
        _flag_unmatched_members(
            _relabel_by_component(members, leader_components, "node")
        ),
        prefixes,
        likeness.crowd,
    )
    merged_components = connected_components(
        _links_between_classes(unresolved, vectors, likeness)
    )
    labelled = _relabel_by_component(
        _relabel_by_component(
            nodes.select("row", "id", "text_hash", "node"), leader_components, "node"
        ),
        merged_components,
        "label",
    )

    aggregates = {"first": F.min(dedup_sort_key("id", "row")), "class_size": count("*")}
    clustered = with_group_aggregates(
        checkpoint_with_cleanup(labelled), "label", aggregates, "row"
    ).select(
        "id",
        col("first.id").alias("class_id"),
        "class_size",
        expr("row = first.row").alias("kept"),
        "text_hash",
    )
    singletons = rows.filter("content is null").select(
        "id", "id", lit(1), lit(True), "text_hash"
    )
    return clustered.union(singletons).withColumnRenamed("id", key)


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per cluster found by `near_duplicates`, preserving all columns."""
    return filter_by_decisions(
        docs, near_duplicates(docs, likeness, key, text), key, text
    )


def _compute_shingle_weights(
    shingles: Shingles, frequencies: np.ndarray, n_docs: int, likeness: SimilarityConfig
) -> np.ndarray:
    smoothed = smooth_frequencies(
        frequencies[shingles.places], shingles.place_bounds, likeness.passage_shingles
    )
    occurrence_weights = (
        1 + np.log(n_docs / smoothed.astype(float))
    ) ** likeness.idf_power
    return np.bincount(shingles.places, occurrence_weights).astype(np.float32)


def _build_profiles(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle weights and LSH band keys.

    The fraction of a document's weight that is shared with other documents is an upper bound on its similarity. If that
    fraction is below the threshold, the document cannot have a match, so its `content` and `bands` are null.
    """
    bundles, n_docs = bundles_with_frequencies(
        docs, likeness.shingle_words, likeness.bundle_bytes
    )

    def profile_batches(batches: Batches) -> Batches:
        sampler = WeightedMinHashSampler(
            likeness.n_bands * likeness.band_samples, likeness.seed
        )
        for bundle, texts, shingles, frequencies in read_frequencies(
            batches, likeness.shingle_words
        ):
            hashes, offsets = shingles.hashes, shingles.bounds
            weights = _compute_shingle_weights(shingles, frequencies, n_docs, likeness)
            total_weight = row_sums(weights, offsets)
            shared_weight = row_sums(weights * (frequencies > 1), offsets)
            is_candidate = (
                shared_weight >= (likeness.threshold - FLOAT_TOLERANCE) * total_weight
            )
            digests, bands, prefixes = [None] * len(texts), {None: None}, {None: None}
            for doc in np.flatnonzero(is_candidate):
                doc_slice = slice(offsets[doc], offsets[doc + 1])
                digests[doc] = xxhash.xxh3_128_digest(
                    hashes[doc_slice].tobytes() + weights[doc_slice].tobytes()
                )
                if digests[doc] not in bands:
                    bands[digests[doc]] = compute_band_keys(
                        sampler.sample(hashes[doc_slice], weights[doc_slice]),
                        likeness.n_bands,
                    )
                    weighted_shingles = (
                        hashes[doc_slice].view(np.int64),
                        weights[doc_slice],
                        frequencies[doc_slice],
                    )
                    prefixes[digests[doc]] = select_rarest_prefix(
                        *weighted_shingles, likeness.threshold - 2 * FLOAT_TOLERANCE
                    )
            keep_mask = (frequencies > 1) & np.repeat(is_candidate, np.diff(offsets))
            filtered_offsets = lengths_to_offsets(row_sums(keep_mask, offsets))
            yield pa.record_batch(
                {
                    "row": bundle["bundle"].as_py() + np.arange(len(texts)),
                    "id": bundle["ids"].values,
                    "text": texts,
                    "total": total_weight,
                    "shared": shared_weight,
                    "hashes": to_binary_array(hashes[keep_mask], filtered_offsets),
                    "weights": to_binary_array(weights[keep_mask], filtered_offsets),
                    "content": pa.array(digests, pa.binary()),
                    "bands": pa.array(
                        [bands[digest] for digest in digests], pa.list_(pa.int64())
                    ),
                    "prefix": pa.array(
                        [prefixes[digest] for digest in digests], PREFIX_TYPE
                    ),
                }
            )

    return checkpoint_with_cleanup(
        bundles.mapInArrow(profile_batches, PROFILE_SCHEMA)
        .withColumn("text_hash", xxhash64("text"))
        .drop("text")
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets. The leader has the least unique text, so it is the likeliest original."""
    unique_fraction = (1 - col("shared") / col("total")).cast("float").alias("own_part")
    entries = nodes.select(
        explode("bands").alias("bucket"), "node", "size", unique_fraction
    )
    aggregates = {
        "leader": F.min(struct("own_part", "node"))["node"],
        "n_nodes": count("*"),
    }
    return checkpoint_with_cleanup(
        with_group_aggregates(
            entries, "bucket", aggregates, "node", col("n_nodes") > 1
        ).drop("own_part")
    )


def _relabel_by_component(rows: DataFrame, components: DataFrame, by: str) -> DataFrame:
    """Set `label` to the component root of column `by`, falling back to the column's own value."""
    joined = join_skewed(rows, components.toDF(by, "root"), by, "left")
    return joined.withColumn("label", coalesce("root", by)).drop("root")


def _decode_vectors(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, offsets = get_bytes_and_offsets(rows["hashes"])
    return (
        hashes.view(np.uint64),
        get_bytes_and_offsets(rows["weights"])[0].view(np.float32),
        offsets // 8,
    )


def _link_to_leaders(
    members: DataFrame, vectors: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the matching `(node, leader)` pairs. Each pair is verified once, even if it shares several buckets."""

    def verify_pairs(batches: Batches) -> Batches:
        for batch in batches:
            leaders = pa.RecordBatch.from_struct_array(batch["leading"])
            (hashes, weights, offsets), (
                leader_hashes,
                leader_weights,
                leader_offsets,
            ) = _decode_vectors(batch), _decode_vectors(leaders)
            overlap = np.zeros(len(batch))
            for pair in range(len(batch)):
                node_slice = slice(*offsets[pair : pair + 2])
                leader_slice = slice(*leader_offsets[pair : pair + 2])
                indices = leader_slice.start + np.searchsorted(
                    leader_hashes[leader_slice][:-1], hashes[node_slice]
                )
                min_weights = np.minimum(weights[node_slice], leader_weights[indices])
                overlap[pair] = min_weights[
                    leader_hashes[indices] == hashes[node_slice]
                ].sum(dtype=float)
            similarity = weighted_jaccard(
                overlap, batch["total"].to_numpy(), leaders["total"].to_numpy()
            )
            yield batch.select(["node", "leader"]).filter(
                similarity >= likeness.threshold - FLOAT_TOLERANCE
            )

    pairs = checkpoint_with_cleanup(
        members.filter("node != leader").select("node", "leader").distinct()
    )
    leaders = vectors.select(
        col("node").alias("leader"), struct(*VECTOR_COLUMNS).alias("leading")
    )
    pair_vectors = join_skewed(
        pairs.join(vectors, "node"), leaders, "leader", keys_from=pairs
    )
    return pair_vectors.mapInArrow(verify_pairs, "node long, leader long")


def _flag_unmatched_members(members: DataFrame) -> DataFrame:
    """Return the non-leader members of unresolved buckets. `stray` flags those outside the leader's cluster."""
    eligible_members = checkpoint_with_cleanup(members.filter("n_nodes > 2"))
    leader_label = F.max(when(col("node") == col("leader"), col("label")))
    aggregates = {"leading": leader_label, "is_mixed": F.min("label") < F.max("label")}
    non_leaders = with_group_aggregates(
        eligible_members, "bucket", aggregates, "node", col("is_mixed")
    ).filter("node != leader")
    return checkpoint_with_cleanup(
        non_leaders.select(
            "bucket", "node", "label", "size", expr("label != leading").alias("stray")
        )
    )


def _split_skewed_buckets(
    marked: DataFrame, prefixes: DataFrame, crowd: int
) -> DataFrame:
    """Split buckets with more than `crowd` unmatched (`stray`) members into buckets that are cheaper to verify.

    Every similar pair still has a member flagged `stray`: the pair shares a shingle from `select_rarest_prefix` that is
    among the first `n_leading` for at least one of the two. Members sharing a rare shingle get their own small bucket.
    Only members with a common shingle stay in the original bucket. There, those with it among their first `n_leading`
    are flagged instead if that reduces the number of flagged members.
    """
    skewed_buckets = checkpoint_with_cleanup(
        marked.groupBy("bucket")
        .agg(count_if("stray").alias("n"))
        .filter(col("n") > crowd)
        .drop("n")
    )
    if skewed_buckets.isEmpty():
        return marked
    skewed, non_skewed = (
        lookup_join(marked, skewed_buckets, "bucket", how)
        for how in ("left_semi", "left_anti")
    )
    entries = skewed.select("node", "label", "size").distinct().join(prefixes, "node")
    entries = entries.select("*", posexplode("shingles").alias("place", "bucket"))
    entries = checkpoint_with_cleanup(
        entries.withColumn("stray", expr("place < n_leading")).select(marked.columns)
    )
    aggregates = {
        "is_common": count("*") > crowd,
        "may_link": bool_or("stray") & (F.min("label") < F.max("label")),
        "membership": bit_xor(xxhash64("node", "stray")),
    }
    candidates = checkpoint_with_cleanup(
        with_group_aggregates(entries, "bucket", aggregates, "node", col("may_link"))
    )
    # Shingles from the same passage have identical members, so deduplicate them into one bucket.
    small_buckets = (
        candidates.filter("not is_common")
        .withColumn("bucket", col("membership"))
        .select(marked.columns)
        .distinct()
    )

    leading_flags = (
        candidates.filter("is_common")
        .groupBy("node")
        .agg(bool_or("stray").alias("leads"))
    )
    flag_aggregates = {"fewer_lead": count_if("leads") < count_if("stray")}
    remaining = with_group_aggregates(
        checkpoint_with_cleanup(skewed.join(leading_flags, "node")),
        "bucket",
        flag_aggregates,
        "node",
    )
    remaining = remaining.withColumn(
        "stray", expr("if(fewer_lead, leads, stray)")
    ).select(marked.columns)
    return checkpoint_with_cleanup(
        union_by_name([non_skewed, small_buckets, remaining])
    )


def _links_between_classes(
    marked: DataFrame, vectors: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges between cluster labels, found by verifying each bucket's `stray` members against all its members."""

    def count_blocks(condition: Column) -> Column:
        size = F.sum(when(condition, col("size")).otherwise(0))
        return least(ceil(size / likeness.tile_shingles), count_if(condition))

    # Blocks of `stray` members are numbered first. Each forms one tile with itself and one with every later block.
    is_unmatched = col("stray")
    block = col("block")
    block_counts = {
        "n_stray": count_blocks(is_unmatched),
        "n_led": count_blocks(~is_unmatched),
    }
    with_blocks = with_group_aggregates(
        marked, "bucket", block_counts, "node", col("n_stray") > 0
    ).withColumn(
        "block",
        expr(
            "if(stray, pmod(xxhash64(node), n_stray), n_stray + pmod(xxhash64(node), n_led))"
        ),
    )
    partner_blocks = explode(
        sequence(
            lit(0), col("n_stray") + when(is_unmatched, col("n_led")).otherwise(0) - 1
        )
    )
    replicated = with_blocks.join(vectors, "node").withColumn("partner", partner_blocks)
    side_flags = {"asks": block <= col("partner"), "answers": block >= col("partner")}
    tile_keys = {"low": least(block, "partner"), "high": greatest(block, "partner")}
    tiles = (
        replicated.withColumns(side_flags | tile_keys)
        .select("bucket", "label", *side_flags, *tile_keys, *VECTOR_COLUMNS)
        .groupBy("bucket", *tile_keys)
    )
    return tiles.applyInArrow(
        lambda rows: _verify_tile(rows, likeness.threshold - FLOAT_TOLERANCE),
        "one long, other long",
    )


def _verify_tile(table: pa.Table, threshold: float) -> pa.Table:
    """Return edges connecting all clusters in a tile that have similar members. There are fewer edges than rows."""
    rows = table.combine_chunks().to_batches()[0]
    labels, total_weight, shared_weight = (
        np.array(rows[name]) for name in ("label", "total", "shared")
    )
    is_query = np.array(rows["asks"])
    is_target = np.array(rows["answers"])
    hashes, weights, offsets = _decode_vectors(rows)
    shingle_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    query_weights = np.zeros(len(shingle_ids), np.float32)
    edges = []
    for row in np.flatnonzero(is_query):
        upper_bound = weighted_jaccard(
            np.minimum(shared_weight, shared_weight[row]),
            total_weight,
            total_weight[row],
        )
        candidates = np.flatnonzero(
            is_target & (labels != labels[row]) & (upper_bound >= threshold)
        )
        if len(candidates) == 0:
            continue
        query_slice = slice(offsets[row], offsets[row + 1])
        candidate_indices = concat_ranges(offsets[candidates], sizes[candidates])
        query_weights[shingle_ids[query_slice]] = weights[query_slice]
        overlap = row_sums(
            np.minimum(
                query_weights[shingle_ids[candidate_indices]],
                weights[candidate_indices],
            ),
            lengths_to_offsets(sizes[candidates]),
        )
        query_weights[shingle_ids[query_slice]] = 0
        matched_labels = np.unique(
            labels[
                candidates[
                    weighted_jaccard(
                        overlap, total_weight[candidates], total_weight[row]
                    )
                    >= threshold
                ]
            ]
        )
        edges += [(labels[row], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])
