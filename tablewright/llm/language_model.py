"""Naive Bayes model of per-language text likelihoods, using hashed character trigrams of words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, lower, nullif, regexp_extract
from pyspark.sql.types import StructType

from tablewright.functions.columns import column
from tablewright.functions.randomness import DEFAULT_SEED, uniform
from tablewright.llm.documents import sanitize_text
from tablewright.llm.ragged import code_point_rows, dictionary_encode_words, row_sums
from tablewright.runtime.arrays import Batches, matrix_to_list_array
from tablewright.runtime.ragged import splitmix64, split_text_batches
from tablewright.runtime.sizing import (
    collect_bounded,
    create_local_df,
    repartition_if_small,
)

UNDETERMINED = "und"
N_BUCKETS = 1 << 16
MAX_LANGUAGES = 500
# Smoothing weight: the expected fraction of trigrams that are not language-specific (names, quotations and noise).
BACKGROUND_SHARE = 0.02
SLICE_BYTES = 4 << 20


def language_code(tag: Column) -> Column:
    """Extract the lowercase primary subtag from a language tag such as `en-GB`, or null if there is none."""
    return nullif(
        lower(regexp_extract(tag.cast("string"), r"^\s*([A-Za-z]+)", 1)), lit("")
    )


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities by language and trigram. The last language is `UNDETERMINED`, with a uniform distribution."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text: str = "text",
        label: str = "lang",
        rows_per_language: int = 5000,
        seed: int = DEFAULT_SEED,
    ) -> LanguageModel:
        """Fit trigram counts on a hash sample of about `rows_per_language` full texts per label, or all if fewer.

        Unlabelled rows are ignored. If no rows are labelled, the model contains only `UNDETERMINED`.
        """
        train_df = labelled_df.select(
            language_code(column(label)).alias("code"),
            sanitize_text(text).alias("text"),
        )
        train_df = train_df.filter(col("code") != UNDETERMINED)
        label_counts = sorted(
            collect_bounded(
                train_df.groupBy("code").count(), MAX_LANGUAGES, "languages"
            )
        )
        sample_rates = [
            (code, index, rows_per_language / count)
            for index, (code, count) in enumerate(label_counts)
        ]
        rates_df = create_local_df(
            train_df.sparkSession, sample_rates, "code string, label int, rate double"
        )
        joined_df = train_df.join(broadcast(rates_df), "code")
        sample_df = repartition_if_small(
            joined_df.filter(uniform("text", seed, "languages") < col("rate")).select(
                "label", "text"
            )
        )
        partial_counts = sample_df.mapInArrow(
            _count_trigrams, "label long, bucket long, n double"
        )
        totals = (
            partial_counts.groupBy("label", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )

        counts = np.zeros((len(label_counts) + 1, N_BUCKETS), np.float32)
        counts[totals["label"].to_numpy(), totals["bucket"].to_numpy()] = totals[
            "n"
        ].to_numpy()
        counts[-1] = 1
        frequencies = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
        smoothed = (1 - BACKGROUND_SHARE) * frequencies + BACKGROUND_SHARE / N_BUCKETS
        return cls(
            [*(code for code, _ in label_counts), UNDETERMINED], np.log(smoothed)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the `text` column, which must not contain nulls, with `n_letters` and per-language `log_likelihoods`."""
        log_probabilities = self.log_probabilities

        def score_batches(batches: Batches) -> Batches:
            for batch in split_text_batches(batches, SLICE_BYTES):
                words, word_ids, text_offsets = dictionary_encode_words(batch["text"])
                buckets, word_offsets = _hash_trigrams(words)
                scores = [
                    row_sums(
                        row_sums(log_probs[buckets], word_offsets)[word_ids],
                        text_offsets,
                    )
                    for log_probs in log_probabilities
                ]
                n_letters = pa.array(
                    row_sums(np.diff(word_offsets)[word_ids], text_offsets)
                )
                # Each letter appears in three trigrams, so divide by 3 to avoid triple-counting its evidence.
                scored_batch = batch.drop_columns("text").append_column(
                    "n_letters", n_letters
                )
                yield scored_batch.append_column(
                    "log_likelihoods", matrix_to_list_array(np.column_stack(scores) / 3)
                )

        score_fields = StructType.fromDDL(
            "n_letters long, log_likelihoods array<double>"
        )
        return df.mapInArrow(
            score_batches, StructType([*df.drop("text").schema, *score_fields])
        )


def _hash_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets and per-word offsets for the trigrams centred on each letter, with non-letters as blanks."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(words.cast(pa.string())), "", " "
    )
    code_points, offsets = code_point_rows(padded)
    is_letter = np.bincount(code_points) > 0
    is_letter[is_letter] = [chr(code).isalpha() for code in np.flatnonzero(is_letter)]
    letters = (code_points * is_letter[code_points]).astype(np.uint64)
    positions = np.flatnonzero(letters)
    trigrams = (
        letters[positions - 1] << 42 | letters[positions] << 21 | letters[positions + 1]
    )
    return (splitmix64(trigrams) & (N_BUCKETS - 1)).astype(np.int64), np.searchsorted(
        positions, offsets
    )


def _count_trigrams(batches: Batches) -> Batches:
    for batch in split_text_batches(batches, SLICE_BYTES):
        for label in pc.unique(batch["label"]).to_pylist():
            words, word_ids, _ = dictionary_encode_words(
                batch["text"].filter(pc.equal(batch["label"], label))
            )
            buckets, offsets = _hash_trigrams(words)
            counts = np.bincount(
                buckets, np.repeat(np.bincount(word_ids), np.diff(offsets))
            ).astype(float)
            nonzero_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "label": np.full(len(nonzero_buckets), label),
                    "bucket": nonzero_buckets,
                    "n": counts[nonzero_buckets],
                }
            )
