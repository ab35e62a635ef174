"""A word co-occurrence model fitted by alternating least squares (Hastie et al., 2015).

A pair's score estimates its lift (observed over expected frequency) minus 1. The loss is the squared error over all
word pairs, observed or not, weighted by the product of the word frequencies. With these weights, each ALS half-step
is one sparse matrix product and one small linear solve. Embeddings stay in DataFrames, so any vocabulary size works.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from tablewright.functions.randomness import DEFAULT_SEED, choice
from tablewright.operators.evaluation import compute_binary_metrics
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import with_running_total
from tablewright.operators.tokens import WORDS
from tablewright.runtime.arrays import matrix_to_list_array, list_array_to_matrix
from tablewright.runtime.blocks import BLOCK_COL, apply_to_blocks, assign_blocks
from tablewright.runtime.ragged import unpack_rows
from tablewright.runtime.sparse_matrix import (
    SparseMatrix,
    Tile,
    gram_matrix,
    random_vectors,
)
from tablewright.runtime.workspace import settle

# Each word's contexts are hash-partitioned across tiles, with roughly this many per tile.
CONTEXTS_PER_TILE = 20_000
# Pairs in a block share one copy of the embeddings they need, and are scored in batches of `PAIRS_AT_ONCE`.
PAIRS_PER_BLOCK, PAIRS_AT_ONCE = 250_000, 10_000


def count_word_pairs(documents_df: DataFrame, window: int = 5) -> DataFrame:
    """Count co-occurrences in `words` within `window` positions on either side, returning `term, context, n`."""
    exploded_df = documents_df.select(WORDS, posexplode(WORDS).alias("place", "left"))
    forward_pairs_df = exploded_df.select(
        "left", explode(F.slice(WORDS, col("place") + 2, window)).alias("right")
    )
    counts_df = forward_pairs_df.groupBy(
        least("left", "right").alias("a"), greatest("left", "right").alias("b")
    ).count()
    symmetric_pairs_expr = "stack(2, a, b, b, nullif(a, b)) as (term, context)"
    return counts_df.selectExpr(
        symmetric_pairs_expr, "count * if(a = b, 2, 1) as n"
    ).dropna()


def filter_pairs_by_terms(pairs_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Keep the pairs whose term and context both appear in the `term` column of `terms_df`."""
    for join_key in ("term", "context"):
        pairs_df = lookup_join(
            pairs_df,
            terms_df.select(col("term").alias(join_key)),
            join_key,
            "left_semi",
        )
    return pairs_df


@dataclass(frozen=True)
class _Factor:
    """One ALS factor, which maps per-word sums (pair count, then summed context vectors) to embeddings."""

    solution: np.ndarray
    smoothing: float

    def shrink(self, sums: np.ndarray) -> np.ndarray:
        return 1 / (sums[:, :1] + self.smoothing)

    def vectors(self, sums: np.ndarray) -> np.ndarray:
        return sums @ self.solution * self.shrink(sums)

    def other_sums(self, tile: Tile, sums: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        return tile.row_ids, tile.times(np.insert(self.vectors(sums), 0, 1, axis=1))

    def other_side(self, sums: DataFrame, n_pairs: int, ridge: float) -> _Factor:
        gram = gram_matrix(sums, len(self.solution), self.shrink) / n_pairs
        identity = np.eye(len(self.solution) - 1)
        centering = np.vstack([-gram[0] @ self.solution, identity])
        hessian = self.solution.T @ gram @ self.solution + ridge * identity
        return _Factor(np.linalg.solve(hessian, centering.T).T, self.smoothing)

    def column(self) -> Column:
        @arrow_udf("array<float>")
        def word_vector(sums: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                self.vectors(unpack_rows(sums, np.float64, len(self.solution))).astype(
                    np.float32
                )
            )

        return word_vector("vector")


def fit_context_vectors(
    pairs_df: DataFrame,
    terms_df: DataFrame,
    size: int = 100,
    n_sweeps: int = 4,
    ridge: float = 0.002,
    smoothing: float = 2_000.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit `term, embedding, context_embedding` for every term from the materialized output of `count_word_pairs`.

    Terms with no pairs get zero vectors. `smoothing` is a pseudocount added to each word's pair count, which keeps rare
    words from overfitting to each other. The `ridge` penalty suppresses components weaker than its value.
    """
    term_stats_df = settle(
        pairs_df.groupBy("term").agg(
            F.sum("n").alias("first"), count("*").alias("n_contexts")
        )
    )
    n_pairs, n_entries = (
        total or 1
        for total in term_stats_df.agg(F.sum("first"), F.sum("n_contexts")).first()
    )
    skewed_terms_df = term_stats_df.selectExpr(
        "term", f"ceil(n_contexts / {CONTEXTS_PER_TILE}) as n_parts"
    ).filter("n_parts > 1")
    entries_df = lookup_join(pairs_df, skewed_terms_df, "term").selectExpr(
        "term as row", "context as id", "double(n) as value", "n_parts"
    )
    partition_key = struct("row", pmod(xxhash64("id"), "n_parts"))

    sums = random_vectors(
        term_stats_df.selectExpr("term as id", "double(first) as first"), size + 1, seed
    )
    factor_states = [(sums, _Factor(np.eye(size + 1)[:, 1:] * smoothing, smoothing))]
    with SparseMatrix.of(entries_df, n_entries, partition_key).resident() as matrix:
        for _ in range(2 * n_sweeps):
            sums, factor = factor_states[-1]
            next_state = matrix.sum_products(
                sums, size + 1, factor.other_sums
            ), factor.other_side(sums, n_pairs, ridge)
            factor_states = [factor_states[-1], next_state]
    for name, (sums, factor) in zip(
        ("embedding", "context_embedding"), reversed(factor_states)
    ):
        embeddings_df = sums.select(
            col("id").alias("term"), factor.column().alias(name)
        )
        terms_df = terms_df.join(embeddings_df, "term", "left").withColumn(
            name, expr(f"nvl({name}, array_repeat(0f, {size}))")
        )
    return terms_df


def score_pairs(pairs_df: DataFrame, embeddings_df: DataFrame) -> DataFrame:
    """Replace `term` and `context` with `score`, the dot product of their embeddings. Both must be in `embeddings_df`."""
    passthrough_schema = pairs_df.drop("term", "context").schema

    def score_block(block: pa.Table, embeddings: pa.Table) -> pa.Table:
        lookups, size = [], len(embeddings["vector"][0])
        for side, name in enumerate(("term", "context")):
            side_embeddings = embeddings.filter(pc.field("side") == side)
            lookups.append(
                (
                    side_embeddings["vector"].combine_chunks(),
                    pc.index_in(block[name], side_embeddings["term"]).to_numpy(),
                )
            )
        scores = np.empty(len(block))
        for start in range(0, len(block), PAIRS_AT_ONCE):
            batch = slice(start, start + PAIRS_AT_ONCE)
            scores[batch] = np.einsum(
                "ij,ij->i",
                *(
                    list_array_to_matrix(vectors.take(indices[batch]), size)
                    for vectors, indices in lookups
                ),
            )
        return block.select(passthrough_schema.names).append_column(
            "score", pa.array(scores)
        )

    blocks = assign_blocks(pairs_df, PAIRS_PER_BLOCK)
    lookup_keys_df = blocks.select(
        BLOCK_COL, posexplode(array("term", "context")).alias("side", "term")
    ).distinct()
    lookup_df = embeddings_df.select(
        "term",
        posexplode(array("embedding", "context_embedding")).alias("side", "vector"),
    )
    return apply_to_blocks(
        blocks,
        lookup_keys_df,
        lookup_df,
        score_block,
        f"{passthrough_schema.toNullable().toDDL()}, score double",
    )


def compute_ranking_auc(
    pairs_df: DataFrame,
    embeddings_df: DataFrame,
    n_negatives: int = 250_000,
    seed: int = DEFAULT_SEED,
) -> float | None:
    """Estimate the AUC: the probability that an observed pair scores higher than a random negative pair.

    Every pair in the materialized `pairs_df` is a positive. A negative combines words from two observed pairs. There
    are too many to enumerate, so `n_negatives` are sampled, giving a standard error of at most
    0.5 / sqrt(`n_negatives`). Returns None if there are no pairs.
    """
    cumulative_df = with_running_total(
        pairs_df.groupBy("term").agg(F.sum("n").alias("n")),
        [xxhash64("term"), "term"],
        "n",
    )
    start, end = (
        floor(expr(bound) / col("total") * n_negatives)
        for bound in ("before", "before + n")
    )
    sampling_df = settle(
        cumulative_df.filter(start < end).select(
            "term", explode(sequence(start, end - 1)).alias("lot")
        )
    )
    negatives_df = sampling_df.withColumn(
        "lot", choice("lot", n_negatives, seed, "contexts")
    ).join(sampling_df.toDF("context", "lot"), "lot")
    labeled_df = pairs_df.selectExpr("term", "context", "n", "1 as is_true").union(
        negatives_df.selectExpr("term", "context", "1", "0")
    )
    return (
        compute_binary_metrics(
            settle(score_pairs(labeled_df, embeddings_df)),
            "is_true",
            "score",
            weight="n",
        )
        .first()
        .auc
    )
