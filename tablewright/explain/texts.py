"""Word-level explanations of text model predictions using local linear surrogates (LIME; Ribeiro et al., 2016)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablewright.functions.columns import column
from tablewright.functions.randomness import DEFAULT_SEED
from tablewright.operators.tokens import WORDS
from tablewright.runtime.arrays import map_arrow_batches
from tablewright.runtime.sizing import get_num_partitions

N_PERTURBATIONS = 5_000
# Ridge regularisation strength, and the proximity kernel width in cosine distance.
RIDGE_ALPHA = 1.0
KERNEL_WIDTH = 0.25
# The perturbation matrix of a long text is processed in blocks of roughly this many cells.
BLOCK_CELLS = 2_000_000
# Perturbations depend only on the number of distinct words, so they are cached for texts with up to this many.
MAX_CACHED_WORDS = 64

EXPLANATION_FIELDS = "position int, term string, weight double, probability double, probability_without double"

# Any bag-of-words model: takes the values of a text's distinct words and one row of counts per perturbation, and
# returns one probability per row.
Predict = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _blocks(length: int, width: int) -> list[slice]:
    step = max(1, BLOCK_CELLS // width)
    return [slice(start, min(start + step, length)) for start in range(0, length, step)]


def _enumerate_subsets(n_words: int, n_variants: int) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate all word subsets, weighting each by its expected frequency under `_sample_subsets`."""
    masks = (np.arange(2**n_words)[::-1, None] >> np.arange(n_words)) & 1 == 1
    n_combinations = np.array(
        [math.comb(n_words, subset_size) for subset_size in masks.sum(axis=1)]
    )
    return masks, (n_variants - 1) / n_words / n_combinations


def _sample_subsets(
    n_words: int, n_variants: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample word subsets with unit weight, each dropping a uniformly random number of words."""
    rng = np.random.default_rng([seed, n_words])
    masks = np.arange(n_words) < rng.integers(0, n_words, (n_variants, 1))
    return rng.permuted(masks, axis=1, out=masks), np.ones(n_variants)


class TextPerturbations:
    """Perturbations of any text with `n_words` distinct words, and a kernel-weighted ridge regression on their scores.

    `keeps` is a boolean mask of the words retained in each perturbation. Its first row retains every word.
    """

    def __init__(self, n_words: int, n_variants: int, seed: int):
        is_short = n_words <= math.log2(n_variants)
        masks, freqs = (
            _enumerate_subsets(n_words, n_variants)
            if is_short
            else _sample_subsets(n_words, n_variants, seed)
        )
        masks[0] = freqs[0] = 1
        cosine_distance = 1 - np.sqrt(masks.mean(axis=1))
        sample_weights = freqs * np.exp(-((cosine_distance / KERNEL_WIDTH) ** 2) / 2)
        self.keeps = masks
        self.blocks = _blocks(*masks.shape)
        self._root_closeness = np.sqrt(sample_weights)
        self._centre = (
            sum(sample_weights[rows] @ masks[rows] for rows in self.blocks)
            / sample_weights.sum()
        )

        # The primal (per-word) and dual (per-perturbation) systems give the same solution, so solve the smaller one.
        self._is_by_word = n_words <= len(masks)
        if self._is_by_word:
            design_blocks = (self._design(rows, slice(None)) for rows in self.blocks)
        else:
            design_blocks = (
                self._design(slice(None), cols).T
                for cols in _blocks(n_words, len(masks))
            )
        gram_matrix = RIDGE_ALPHA * np.eye(min(masks.shape))
        for block in design_blocks:
            gram_matrix += block.T @ block
        self._inverse = np.linalg.inv(gram_matrix)

    def weights(self, score_deltas: np.ndarray) -> np.ndarray:
        """Return the ridge coefficient of each word, given the score change for each perturbation."""
        weighted = score_deltas * self._root_closeness
        return (
            self._inverse @ self._by_word(weighted)
            if self._is_by_word
            else self._by_word(self._inverse @ weighted)
        )

    def _design(self, rows: slice, cols: slice) -> np.ndarray:
        return (self.keeps[rows, cols] - self._centre[cols]) * self._root_closeness[
            rows, None
        ]

    def _by_word(self, sample_values: np.ndarray) -> np.ndarray:
        weighted = sample_values * self._root_closeness
        return (
            sum(weighted[rows] @ self.keeps[rows] for rows in self.blocks)
            - self._centre * weighted.sum()
        )


def _explain_text(
    terms: np.ndarray,
    values: np.ndarray,
    counts: np.ndarray,
    samples: TextPerturbations,
    predict: Predict,
    n_terms: int,
) -> dict[str, np.ndarray]:
    scores = np.concatenate(
        [predict(values, samples.keeps[rows] * counts) for rows in samples.blocks]
    )
    weights = samples.weights(scores - scores[0])
    top_indices = np.argsort(-np.abs(weights), kind="stable")[:n_terms]
    ablated_counts = counts * (np.arange(len(terms)) != top_indices[:, None])
    return {
        "position": np.arange(1, len(top_indices) + 1, dtype=np.int32),
        "term": terms[top_indices],
        "weight": weights[top_indices],
        "probability": np.full(len(top_indices), scores[0]),
        "probability_without": predict(values, ablated_counts),
    }


def explain_texts(
    documents: DataFrame,
    key: str,
    predict: Predict,
    n_terms: int = 6,
    n_variants: int = N_PERTURBATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the most influential `words` of each document, as the key column plus `EXPLANATION_FIELDS`.

    Each word is a struct of its `term` and the `value` the model needs for it, so tasks don't need the vocabulary.
    `probability_without` is the model's probability with every occurrence of that word removed.
    """

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[int, TextPerturbations] = {}
        for batch in batches:
            all_terms, all_values = (
                array.to_numpy(zero_copy_only=False)
                for array in batch[WORDS].flatten().flatten()
            )
            lengths = batch[WORDS].value_lengths().fill_null(0).to_numpy()
            offsets, row_indices, explanations = np.cumsum(lengths) - lengths, [], []
            for row in np.flatnonzero(lengths):
                doc_slice = slice(offsets[row], offsets[row] + lengths[row])
                terms, first_indices, counts = np.unique(
                    all_terms[doc_slice], return_index=True, return_counts=True
                )
                samples = cache.get(len(terms)) or TextPerturbations(
                    len(terms), n_variants, seed
                )
                if len(terms) <= MAX_CACHED_WORDS:
                    cache[len(terms)] = samples
                row_indices += [row] * min(len(terms), n_terms)
                values = all_values[doc_slice][first_indices]
                explanations.append(
                    _explain_text(
                        terms, values, counts.astype(float), samples, predict, n_terms
                    )
                )
            if explanations:
                fields = {
                    name: np.concatenate([item[name] for item in explanations])
                    for name in explanations[0]
                }
                yield pa.record_batch({key: batch[key].take(row_indices)} | fields)

    partitioned_df = documents.select(column(key), WORDS).repartition(
        get_num_partitions(documents.sparkSession), column(key)
    )
    schema = StructType(
        [documents.schema[key], *StructType.fromDDL(EXPLANATION_FIELDS)]
    )
    return map_arrow_batches(partitioned_df, explain_batches, schema)
