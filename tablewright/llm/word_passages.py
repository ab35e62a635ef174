"""Word-level detection of repeated passages, including those that a byte window misses because the words are short."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, expr, lit

from tablewright.errors import InputError
from tablewright.llm.passage_dedup import remove_repeated_passages
from tablewright.llm.ragged import find_true_runs
from tablewright.runtime.arrays import Batches
from tablewright.runtime.ragged import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    splitmix64,
    split_text_batches,
)

# Number of words per n-gram. Each n-gram is hashed to two ASCII characters.
NGRAM_SIZE = 5
SLICE_BYTES = 4 << 20
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def count_repeated_words(
    docs: DataFrame, min_words: int = 51, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return `(key, n_repeated_words)` per row, counting words in `min_words`-word passages that also occur elsewhere.

    Words are delimited by ASCII whitespace. Each text is rewritten as a sequence of 14-bit n-gram hashes, so that a
    passage becomes a fixed-size window for the suffix arrays. There are no false negatives. A differing word changes
    five hashes, but only one at a passage boundary, so about 1 in 16,000 matches extends one word too far on a side.

    Null texts are treated as empty, texts are not truncated, and ids may be null or duplicated. Empty input returns no
    rows.
    """
    if min_words < 2 * NGRAM_SIZE:
        raise InputError(f"a passage needs at least {2 * NGRAM_SIZE} words")
    window_bytes = 2 * (min_words - NGRAM_SIZE + 1)
    spans_df = remove_repeated_passages(
        docs, window_bytes, key, text, rewrite=_hash_ngrams
    ).withColumnRenamed(key, "id")
    word_spans_sql = f"transform(spans, s -> struct((s.start + 1) div 2 as first, s.end div 2 + {NGRAM_SIZE - 1} as end))"
    non_overlapping_lengths = expr(
        "transform(words, (own, n) -> own.end - greatest(own.first, get(words, n - 1).end))"
    )
    n_words = aggregate(
        non_overlapping_lengths, lit(0).cast("long"), lambda acc, x: acc + x
    )
    return spans_df.withColumn("words", expr(word_spans_sql)).select(
        col("id").alias(key), n_words.alias("n_repeated_words")
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, computed eight bytes at a time, and each text's offsets into the hashes."""
    data, offsets = get_bytes_and_offsets(texts)
    buffer = np.pad(
        np.insert(data, offsets[1:], ord(" ")), (0, 8), constant_values=ord(" ")
    )
    starts, ends = find_true_runs(
        (buffer != ord(" ")) & ((buffer < ord("\t")) | (buffer > ord("\r")))
    )
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    lengths = ends - starts
    hashes = splitmix64(
        uint64_view[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    pending_idx = np.arange(len(starts))
    bytes_hashed = 8
    while len(pending_idx := pending_idx[lengths[pending_idx] > bytes_hashed]):
        next_bytes = uint64_view[
            starts[pending_idx] + bytes_hashed
        ] & LOW_BYTE_MASKS.take(lengths[pending_idx] - bytes_hashed, mode="clip")
        hashes[pending_idx], bytes_hashed = (
            splitmix64(hashes[pending_idx] + next_bytes),
            bytes_hashed + 8,
        )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def _hash_ngrams(batches: Batches) -> Batches:
    for docs in split_text_batches(batches, SLICE_BYTES):
        hashes, offsets = _hash_words(docs["text"])
        ngram_hashes = hashes
        n_ngrams = np.maximum(0, np.diff(offsets) - NGRAM_SIZE + 1)
        for shift in range(1, NGRAM_SIZE):
            ngram_hashes = (
                ngram_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[shift:]
            )
        ascii_pairs = (splitmix64(ngram_hashes) & 0x7F7F).astype(np.uint16)[
            concat_ranges(offsets[:-1], n_ngrams)
        ]
        yield pa.record_batch(
            {
                "id": docs["id"],
                "text": to_binary_array(ascii_pairs, lengths_to_offsets(n_ngrams)).view(
                    pa.utf8()
                ),
            }
        )
