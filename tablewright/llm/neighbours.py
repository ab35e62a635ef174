"""Approximate nearest neighbour search by inner product: multiprobe LSH, then exact reranking of the candidates.

Each vector is hashed once, when the index is built. Vectors and queries are compared in tiles of bounded size, and only
each tile's top matches are shuffled downstream. Two tiling strategies give the same results:

- By shard. Vectors are partitioned into shards, each with its own hash tables, and every query block is compared with
  every shard. This shuffles the least data for small query sets, but scales with queries times vectors.
- By bucket. Each vector is sent to its bucket in every table, and each query to the buckets it probes. This scales with
  queries plus vectors. Skewed buckets are further split into shards and blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    hypot,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tablewright.functions.columns import column, is_finite, integer_divide
from tablewright.functions.randomness import DEFAULT_SEED, draw
from tablewright.llm.groups import checkpoint_with_cleanup
from tablewright.llm.stable_hashing import HashFamily
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import top_k
from tablewright.runtime.arrays import matrix_to_list_array

MATCH_SCHEMA = "query_row long, query_id long, row long, vec_id long, score double"
HASH_BATCH_SIZE = 256


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index holding a table's valid vectors, their bucket keys and the tuned hash functions.

    Rows are excluded if their id is null, or their vector is null, zero, or contains a null or non-finite component.
    Shorter vectors are zero-padded. Duplicate rows are treated as separate queries and separate candidates, but a query
    never matches a row with its own id. A search returns no rows if there are no valid rows or queries.
    Other columns are ignored, regardless of their names.
    """

    rows: DataFrame
    n_rows: int
    family: HashFamily
    key: str
    vector: str
    k: int
    shard_values: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        k: int = 20,
        target_recall: float = 0.96,
        n_tables: int = 24,
        max_probes: int = 128,
        tuning_queries: int = 128,
        shard_values: int = 1 << 19,
        seed: int = DEFAULT_SEED,
    ) -> VectorIndex:
        """Build an index over all rows for `k`-nearest-neighbour search.

        Bucket width, projections and probes are tuned to reach `target_recall` on a sample of at most
        `tuning_queries` rows, whose ground truth is computed against all rows. Each shard and each query block holds
        about `shard_values` vector components. Identical vectors tie for every query, so keeping only their `k + 1`
        smallest ids does not change the results; the extra id allows for excluding the query's own.
        """
        rows = checkpoint_with_cleanup(
            _limit_duplicate_vectors(_filter_valid_vectors(vectors, key, vector), k)
        )
        norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
        n_rows, dimensions, max_norm = rows.agg(
            count("*"), F.max(size("vector")), F.max(norm)
        ).first()
        family = HashFamily(
            dimensions or 1, max_norm or 1.0, n_tables, max_probes, seed
        )
        index = cls(rows, n_rows, family, key, vector, k, shard_values)

        sampled_rows = rows.orderBy(draw("id", seed, "tuning"), "vector").limit(
            tuning_queries
        )
        sample = checkpoint_with_cleanup(
            _filter_valid_vectors(sampled_rows, "id", "vector")
        )
        ground_truth = index._nearest(sample, None).join(
            sample.selectExpr("row as query_row", "vector as query"), "query_row"
        )
        true_pairs = (
            rows.join(broadcast(ground_truth), "row")
            .select("query_row", "query", "vector")
            .toArrow()
        )
        if len(true_pairs):
            _, first_indices, query_indices = np.unique(
                true_pairs["query_row"].to_numpy(),
                return_index=True,
                return_inverse=True,
            )
            queries = _to_matrix(true_pairs["query"], dimensions)[first_indices]
            neighbours = _to_matrix(true_pairs["vector"], dimensions)
            family = family.tuned(queries, query_indices, neighbours, target_recall)
        return index.hashed_by(family)

    def hashed_by(self, family: HashFamily) -> VectorIndex:
        """Return a copy of the index with its vectors rehashed using `family`."""
        rows = self.rows.withColumn(
            "buckets", _compute_bucket_keys(family.buckets, family.dimensions)
        )
        return replace(self, rows=checkpoint_with_cleanup(rows), family=family)

    def search(self, queries: DataFrame, by_bucket: bool | None = None) -> DataFrame:
        """Return `(query_id, rank, vec_id, score)` for each query's top `k` matches, breaking ties by smaller id.

        The score is the inner product of the original vectors in double precision. A query whose buckets hold fewer
        than `k` rows falls back to brute-force search. Unless `by_bucket` is set, the tiling strategy that shuffles
        fewer vectors is used.
        """
        valid_queries = checkpoint_with_cleanup(
            _filter_valid_vectors(queries, self.key, self.vector)
        )
        matches = checkpoint_with_cleanup(
            self._nearest(valid_queries, self.family, by_bucket)
        )
        complete_queries = matches.filter(col("rank") == self.k).select("query_row")
        incomplete_queries = checkpoint_with_cleanup(
            valid_queries.join(complete_queries.toDF("row"), "row", "left_anti")
        )
        if not incomplete_queries.isEmpty():
            matches = matches.join(
                complete_queries, "query_row", "left_semi"
            ).unionByName(self._nearest(incomplete_queries, None))
        return matches.select("query_id", "rank", "vec_id", "score")

    def moves_less_by_bucket(self, n_queries: int) -> bool:
        """Return whether tiling by bucket shuffles fewer vectors than tiling by shard for `n_queries` queries."""
        shard_cost = self.n_rows * self._parts(n_queries) + n_queries * self._parts(
            self.n_rows
        )
        return self._bucket_entries(n_queries) < shard_cost

    def recall(self, queries: DataFrame) -> float:
        """Return the recall@k of `search`, measured against brute-force ground truth."""
        ground_truth = self._nearest(
            checkpoint_with_cleanup(
                _filter_valid_vectors(queries, self.key, self.vector)
            ),
            None,
        )
        retrieved = (
            self.search(queries)
            .select("query_id", "vec_id", lit(1).alias("hit"))
            .distinct()
        )
        hits, total = (
            ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
            .agg(count("hit"), count("*"))
            .first()
        )
        return hits / total if total else 1.0

    @property
    def _shard_rows(self) -> int:
        return max(1, self.shard_values // self.family.dimensions)

    def _parts(self, n_vectors: int) -> int:
        return 1 + n_vectors // self._shard_rows

    def _bucket_entries(self, n_queries: int) -> int:
        return self.family.n_tables * (self.n_rows + n_queries * self.family.n_probes)

    def _nearest(
        self,
        queries: DataFrame,
        family: HashFamily | None,
        by_bucket: bool | None = False,
    ) -> DataFrame:
        """Return the ranked top `k` matches among the candidates from `family`, or among all rows if it is None."""
        n_queries = queries.count()
        if self.moves_less_by_bucket(n_queries) if by_bucket is None else by_bucket:
            matches = self._matches_by_bucket(queries, n_queries)
        else:
            tiling_cols = {"cell": lit(0), "n_shards": lit(self._parts(self.n_rows))}
            tiling_cols["n_blocks"] = lit(self._parts(n_queries))
            matches = self._matches_in_tiles(
                self.rows.withColumns(tiling_cols),
                queries.withColumns(tiling_cols),
                family,
            )
        top_matches = top_k(
            matches, [desc("score"), "vec_id", "row"], self.k, ["query_row"]
        )
        return top_matches.withColumnRenamed("position", "rank")

    def _matches_by_bucket(self, queries: DataFrame, n_queries: int) -> DataFrame:
        """Find matches by bucket. Most buckets are tiny, so they are hashed into cells averaging half a tile."""
        cell = pmod(
            xxhash64("bucket"), lit(2 * self._parts(self._bucket_entries(n_queries)))
        )
        entries, probes = (
            df.withColumn("bucket", explode(keys))
            .drop("buckets")
            .withColumn("cell", cell)
            for df, keys in (
                (self.rows, "buckets"),
                (
                    queries,
                    _compute_bucket_keys(self.family.probes, self.family.dimensions),
                ),
            )
        )
        combined = entries.select("cell", lit(False).alias("asks")).union(
            probes.select("cell", lit(True))
        )
        split_counts = combined.groupBy("cell").agg(
            (1 + integer_divide(count_if(~col("asks")), self._shard_rows)).alias(
                "n_shards"
            ),
            (1 + integer_divide(count_if("asks"), self._shard_rows)).alias("n_blocks"),
        )
        skewed_cells = checkpoint_with_cleanup(
            split_counts.filter("n_shards > 1 or n_blocks > 1")
        )
        entries, probes = (
            lookup_join(df, skewed_cells, "cell").fillna(1, split_counts.columns[1:])
            for df in (entries, probes)
        )
        # Deduplicate rows matched in several hash tables. The subsequent ranking reuses this shuffle.
        matches = self._matches_in_tiles(entries, probes, self.family).repartition(
            "query_row"
        )
        return matches.dropDuplicates(["query_row", "row"])

    def _matches_in_tiles(
        self, rows: DataFrame, queries: DataFrame, family: HashFamily | None
    ) -> DataFrame:
        """Within each `cell`, search each of the `n_shards` vector shards with each of the `n_blocks` query blocks."""
        k = self.k
        dimensions = self.family.dimensions
        tile_keys = ["cell", "shard", "block"]
        shards = rows.withColumn("shard", _assign_salt("n_shards")).withColumn(
            "block", _explode_salts("n_blocks")
        )
        blocks = queries.withColumn("shard", _explode_salts("n_shards")).withColumn(
            "block", _assign_salt("n_blocks")
        )
        blocks = blocks.withColumnsRenamed(
            {"row": "query_row", "id": "query_id", "vector": "query"}
        )
        shards, blocks = (
            side.drop("n_shards", "n_blocks").groupBy(*tile_keys)
            for side in (shards, blocks)
        )
        tiles = shards.cogroup(blocks)
        return tiles.applyInArrow(
            lambda shard, block: _search_shard(shard, block, family, dimensions, k),
            MATCH_SCHEMA,
        )


def _assign_salt(n_salts_col: str) -> Column:
    return pmod(F.hash("row"), col(n_salts_col))


def _explode_salts(n_salts_col: str) -> Column:
    return explode(sequence(lit(0), col(n_salts_col) - 1))


def _compute_bucket_keys(
    hash_fn: Callable[[np.ndarray], np.ndarray], dimensions: int
) -> Column:
    """Apply `hash_fn` to the `vector` column and return an array of bucket keys per row."""

    @arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), HASH_BATCH_SIZE)
        key_batches = [
            hash_fn(_to_matrix(vectors.slice(start, HASH_BATCH_SIZE), dimensions))
            for start in starts
        ]
        return matrix_to_list_array(
            np.concatenate(key_batches).reshape(len(vectors), -1)
        )

    return hash_vectors("vector")


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    rows = vectors.select(
        column(key).cast("long").alias("id"),
        column(vector).cast("array<double>").alias("vector"),
    )
    is_valid = forall("vector", is_finite) & exists("vector", lambda value: value != 0)
    return rows.filter(col("id").isNotNull() & is_valid).withColumn(
        "row", monotonically_increasing_id()
    )


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Drop rows outranked by `k` identical vectors for every query. Both steps reduce the data before the shuffle."""
    distinct = rows.groupBy("id", "vector").agg(
        least(count("*"), lit(k)).cast("int").alias("repeats")
    )
    ranked = distinct.withColumn(
        "place", row_number().over(Window.partitionBy("vector").orderBy("id"))
    )
    top_ranked = ranked.filter(col("place") <= k + 1)
    repeated = top_ranked.select(
        explode(array_repeat("id", "repeats")).alias("id"), "vector"
    )
    return repeated.withColumn("row", monotonically_increasing_id())


def _to_matrix(lists: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(lists), dimensions))
    matrix[np.arange(dimensions) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix


def _iter_bucket_candidates(shard: pa.Table, block: pa.Table) -> Iterable[np.ndarray]:
    """For each query in the block, yield the indices of the shard rows in the bucket it probes."""
    buckets = shard["bucket"].to_numpy()
    probed_buckets = block["bucket"].to_numpy()
    order = np.argsort(buckets)
    starts, ends = (
        np.searchsorted(buckets, probed_buckets, side, order)
        for side in ("left", "right")
    )
    return (order[start:end] for start, end in zip(starts, ends))


def _search_shard(
    shard: pa.Table, block: pa.Table, family: HashFamily | None, dimensions: int, k: int
) -> pa.Table:
    vectors = _to_matrix(shard["vector"], dimensions)
    queries = _to_matrix(block["query"], dimensions)
    ids = shard["id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    match_indices = np.full((len(queries), k), -1)
    scores = np.zeros((len(queries), k))
    if family is None:
        candidates = repeat(np.arange(len(vectors)), len(queries))
    elif "bucket" in shard.column_names:
        candidates = _iter_bucket_candidates(shard, block)
    else:
        candidates = family.candidates(
            pc.list_flatten(shard["buckets"]).to_numpy(), queries
        )
    for query_index, rows in enumerate(candidates):
        if len(rows) == 0:
            continue
        rows = rows[ids[rows] != query_ids[query_index]]
        # Unlike matmul, einsum sums every row in the same order, so identical vectors get exactly equal scores.
        products = np.einsum(
            "ij,j->i", vectors.take(rows, axis=0), queries[query_index]
        )
        best = np.flatnonzero(
            products >= (np.partition(products, -k)[-k] if len(rows) > k else -np.inf)
        )
        best = best[np.lexsort((ids[rows[best]], -products[best]))[:k]]
        match_indices[query_index, : len(best)], scores[query_index, : len(best)] = (
            rows[best],
            products[best],
        )
    has_match = match_indices >= 0
    query_rows = block.select(["query_row", "query_id"]).take(has_match.nonzero()[0])
    matched_rows = shard.select(["row", "id"]).take(match_indices[has_match])
    return pa.table(
        [*query_rows.columns, *matched_rows.columns, scores[has_match]],
        [*query_rows.column_names, "row", "vec_id", "score"],
    )
