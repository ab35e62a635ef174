"""Word embeddings built from word-context co-occurrence counts.

Skip-gram training implicitly factorises the word-context pointwise mutual information (PMI) matrix (Levy and Goldberg,
2014). This module computes the positive PMI matrix directly and reduces its dimensionality with a random projection.
This needs only joins and aggregations, so no single process has to hold the vocabulary in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    sqrt,
    struct,
)

from tablewright.functions.randomness import DEFAULT_SEED, draw
from tablewright.operators.joins import lookup_join
from tablewright.operators.reshaping import with_global_aggregates
from tablewright.operators.tokens import WORDS, count_words
from tablewright.runtime.arrays import matrix_to_list_array, list_array_to_matrix
from tablewright.runtime.reuse import together
from tablewright.runtime.workspace import settle

# Terms with more contexts than this are salted and aggregated in several parts to limit skew.
CONTEXTS_PER_PART = 100_000
# Each word is added as its own low-weight context, so words with no co-occurrences still get an embedding.
OWN_CONTEXT_WEIGHT = 1e-3


def count_contexts(documents: DataFrame, window_size: int) -> DataFrame:
    """Return co-occurrence counts within `window_size` tokens as `term, context, n`.

    A context is `<word` if it precedes the term and `>word` if it follows. An occurrence at distance d counts as 1 / d.
    """
    next_words = F.slice(WORDS, col("place") + 2, window_size)
    pair_counts = (
        documents.select(WORDS, posexplode(WORDS).alias("place", "left"))
        .select("left", posexplode(next_words).alias("gap", "right"))
        .groupBy("left", "right")
        .agg(F.sum(1 / (col("gap") + 1)).alias("n"))
    )
    directed_pairs = [
        struct(
            col(term_col).alias("term"),
            concat(lit(prefix), context_col).alias("context"),
        )
        for term_col, prefix, context_col in (
            ("left", ">", "right"),
            ("right", "<", "left"),
        )
    ]
    return pair_counts.select(inline(array(*directed_pairs)), "n")


def _compute_context_weights(pair_counts: DataFrame) -> DataFrame:
    """Return `term, context, weight, n_parts`, where `weight` is positive PMI scaled to favour frequent pairs."""
    term_counts = pair_counts.groupBy("term").agg(
        F.sum("n").alias("n_term"),
        ceil(count("*") / CONTEXTS_PER_PART).alias("n_parts"),
    )
    term_totals, context_totals = together(
        pair_counts.sparkSession,
        lambda: with_global_aggregates(term_counts, n_pairs=F.sum("n_term")),
        lambda: settle(
            pair_counts.groupBy("context").agg(F.sum("n").alias("n_context"))
        ),
    )
    joined_df = lookup_join(
        lookup_join(pair_counts, term_totals, "term", "inner"),
        context_totals,
        "context",
        "inner",
        keys_from=pair_counts,
    )
    pmi = log(col("n") / col("n_term") * col("n_pairs") / col("n_context"))
    weight = (pmi * sqrt("n")).alias("weight")
    return joined_df.filter(pmi > 0).select("term", "context", weight, "n_parts")


def _random_projection(weights: DataFrame, vector_size: int, seed: int) -> DataFrame:
    """Compute each term's `embedding` as the L2-normalised weighted sum of its contexts' random sign vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            random_bytes = (
                batch["bits"]
                .flatten()
                .to_numpy()
                .view(np.uint8)
                .reshape(len(batch), -1)
            )
            signs = (
                np.unpackbits(random_bytes.T, axis=0, count=vector_size).astype(
                    np.float32, order="C"
                )
                - 0.5
            )
            term_runs = pc.run_end_encode(batch["term"])
            run_starts = np.append(0, term_runs.run_ends[:-1]).astype(int)
            sums = np.add.reduceat(
                signs * batch["weight"].to_numpy(), run_starts, axis=1
            )
            yield pa.record_batch(
                {"term": term_runs.values, "sums": matrix_to_list_array(sums.T)}
            )

    @arrow_udf("array<float>")
    def sum_and_normalise(partial_sums: pa.Array) -> pa.Array:
        totals = np.zeros((len(partial_sums), vector_size))
        np.add.at(
            totals,
            pc.list_parent_indices(partial_sums).to_numpy(),
            list_array_to_matrix(partial_sums.flatten(), vector_size),
        )
        return matrix_to_list_array(
            (totals / np.linalg.norm(totals, axis=1, keepdims=True)).astype(np.float32)
        )

    bits = array(
        *(
            draw("context", seed, f"signs {index}")
            for index in range(math.ceil(vector_size / 64))
        )
    )
    return (
        weights.withColumns({"bits": bits, "part": pmod(bits[0], "n_parts")})
        .select("term", "part", "bits", col("weight").cast("float"))
        .repartition("term", "part")
        .sortWithinPartitions("term")
        .mapInArrow(compute_partial_sums, "term string, sums array<float>")
        .groupBy("term")
        .agg(sum_and_normalise(collect_list("sums")).alias("embedding"))
    )


def fit_word_vectors(
    documents: DataFrame,
    vector_size: int = 100,
    window_size: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return `term, n_occurrences, embedding` for every term in `words`, with no minimum frequency.

    Words that occur in similar contexts get similar embeddings.
    """
    documents = settle(documents.select(WORDS))
    word_counts = count_words(documents)
    self_contexts = word_counts.select("term", "term", lit(OWN_CONTEXT_WEIGHT), lit(1))
    weights = _compute_context_weights(
        settle(count_contexts(documents, window_size))
    ).union(self_contexts)
    return word_counts.join(_random_projection(weights, vector_size, seed), "term")
