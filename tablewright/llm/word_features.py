"""Feature hashing of word n-grams and skip-grams over full texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablewright.errors import InputError
from tablewright.llm.ragged import dictionary_encode_words, row_sums
from tablewright.runtime.ragged import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)

WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
MAX_BUCKET_BITS = 24
MAX_PATTERNS = 8


@dataclass(frozen=True)
class WordFeatureHasher:
    """Hashes word patterns into binary features. A pattern lists offsets from its first word: (0, 2) skips one word.

    Unigrams get 2 ** `word_bits` dedicated buckets, while the far more numerous multi-word patterns share
    2 ** `pattern_bits`. Without this split, any long text would collide with the bucket of a predictive word.
    """

    patterns: Sequence[Sequence[int]] = ((0,), (0, 1), (0, 2), (0, 3))
    word_bits: int = 22
    pattern_bits: int = 20

    def __post_init__(self) -> None:
        if (
            max(self.word_bits, self.pattern_bits) > MAX_BUCKET_BITS
            or not 0 < len(self.patterns) <= MAX_PATTERNS
        ):
            raise InputError(
                f"features need 1 to {MAX_PATTERNS} patterns and at most {MAX_BUCKET_BITS} bits"
            )

    @property
    def n_buckets(self) -> int:
        """Total number of hash buckets, which is the maximum number of model weights."""
        return (1 << self.word_bits) + (1 << self.pattern_bits)

    def of(
        self, texts: pa.Array, bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct buckets as a ragged array, optionally filtered by `bucket_mask`."""
        pair_arrays = []
        for text_ids, buckets in self._occurrences(texts):
            selected = slice(None) if bucket_mask is None else bucket_mask[buckets]
            pair_arrays.append(text_ids[selected] << 32 | buckets[selected])
        pairs = np.sort(np.concatenate(pair_arrays))
        pairs = pairs[find_run_offsets(pairs)[:-1]]
        return pairs.astype(np.int32), np.searchsorted(
            pairs, np.arange(len(texts) + 1) << 32
        )

    def _occurrences(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes, n_words = _hash_words(texts)
        text_ids = np.repeat(np.arange(len(texts)), n_words)
        for _, *offsets in self.patterns:
            max_offset = max(offsets, default=0)
            n_starts = max(0, len(hashes) - max_offset)
            ngram_hashes = hashes[:n_starts]
            for offset in offsets:
                ngram_hashes = splitmix64(
                    ngram_hashes * np.uint64(2 * offset + 1)
                    + hashes[offset : offset + n_starts]
                )
            bits, first_bucket = (
                (self.pattern_bits, 1 << self.word_bits)
                if offsets
                else (self.word_bits, 0)
            )
            in_same_text = text_ids[:n_starts] == text_ids[max_offset:]
            yield text_ids[:n_starts][in_same_text], (
                ngram_hashes[in_same_text] >> 64 - bits
            ).view(np.int64) + first_bucket


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts into lowercase alphanumeric words, returning all word hashes and the word count per text."""
    chunks, codes, chunk_offsets = dictionary_encode_words(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(chunks), WORD_SEPARATOR_PATTERN, " ")
    )
    words = word_lists.flatten().cast(pa.large_binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            words.filter(is_nonempty).to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )
    word_counts = row_sums(is_nonempty, word_lists.offsets.to_numpy())
    return hashes[
        concat_ranges(lengths_to_offsets(word_counts)[codes], word_counts[codes])
    ], row_sums(word_counts[codes], chunk_offsets)
