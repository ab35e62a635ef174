"""Encode text with a `tokenizers` file into token ids, stored as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablewright.llm.ragged import dictionary_encode_words
from tablewright.runtime.ragged import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_list_array,
)

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 600_000
# A tokenizer call costs about as much as encoding a word, so uncached words are joined into lines of this many.
WORDS_PER_LINE = 128
# Tokenizer output takes many times the memory of the ids alone, so limit the number of words per call.
WORD_BATCH_SIZE = 8_192
# Most words are Latin letters plus an optional punctuation mark. An end-of-word suffix, if used, follows each part.
PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,!?]?$"
# Encoding this text whole and word by word gives different ids if the tokenizer is sensitive to whitespace.
VALIDATION_TEXT = " It's one,  Two\tand\nthree 12 345.\r\n( ) é \N{COMBINING ACUTE ACCENT}x\x0b\x0cend "


class WordTokenCache:
    """Token ids for up to `MAX_CACHED_WORDS` words, held in two Arrow arrays that use far less memory than a dict."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __len__(self) -> int:
        return len(self._words)

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the cached token ids for each word, or null on a cache miss. `words` must be distinct."""
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        return self._ids.take(pa.array(cache_indices, mask=cache_indices < 0))

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache new words until full. Frequent words tend to appear early, so eviction would gain little."""
        if free_slots := MAX_CACHED_WORDS - len(self):
            self._words, self._ids = (
                pa.concat_arrays([self._words, words[:free_slots].cast(pa.string())]),
                pa.concat_arrays([self._ids, ids[:free_slots]]),
            )


class Encoder:
    """A tokenizer without special tokens, truncation or padding, for use within a single task.

    If the tokenizer discards whitespace, each distinct word is encoded once and a text's ids are the concatenation of
    its words' ids. `cache` stores the per-word ids and can be reused across tasks.
    """

    def __init__(self, tokenizer_json: str, cache: WordTokenCache | None = None):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = WordTokenCache() if cache is None else cache
        text_ids, *word_ids = self._encode_texts(
            [VALIDATION_TEXT, *VALIDATION_TEXT.split()]
        ).to_pylist()
        self._drops_spaces = text_ids == b"".join(word_ids)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_part = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_part[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed into one binary value."""
        if not self._drops_spaces:
            return self._encode_texts(texts.to_pylist())
        dictionary, codes, offsets = dictionary_encode_words(texts)
        ids = self._known.ids_of(dictionary)
        uncached = dictionary.filter(ids.is_null())
        # Release the memory Arrow's pool retains after splitting the texts, since the tokenizer cannot reuse it.
        pa.default_memory_pool().release_unused()
        chunks = (
            uncached[start : start + WORD_BATCH_SIZE]
            for start in range(0, len(uncached) or 1, WORD_BATCH_SIZE)
        )
        encoded = pa.concat_arrays(
            [
                self._encode_words(chunk.to_numpy(zero_copy_only=False))
                for chunk in chunks
            ]
        )
        self._known.add(uncached, encoded)
        return pc.binary_join(
            to_list_array(
                pc.replace_with_mask(ids, ids.is_null(), encoded).take(codes), offsets
            ),
            b"",
        )

    def _encode_texts(self, texts: Sequence[str]) -> pa.Array:
        rows = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return to_binary_array(
            np.fromiter(chain.from_iterable(rows), ID_TYPE), lengths_to_offsets(lengths)
        )

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        """Encode words, splitting plain words' ids at end-of-word suffixes when the suffix count is as expected.

        This avoids computing character offsets, which account for a third of the encoding time.
        """
        word_array = pa.array(words, pa.string())
        is_plain = pc.match_substring_regex(word_array, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = words[is_plain]
        n_parts = (
            2 - pc.utf8_is_alpha(word_array).to_numpy(zero_copy_only=False)[is_plain]
        )
        lines = [
            " ".join(plain_words[start : start + WORDS_PER_LINE])
            for start in range(0, len(plain_words), WORDS_PER_LINE)
        ]
        ids = get_bytes_and_offsets(
            self._encode_texts(lines if self._ends_part.any() else [])
        )[0].view(ID_TYPE)
        part_offsets = np.append(0, np.flatnonzero(self._ends_part[ids]) + 1)
        if len(part_offsets) != n_parts.sum() + 1:
            return self._encode_by_offsets(words)
        encoded = [
            to_binary_array(ids, part_offsets[lengths_to_offsets(n_parts)]),
            self._encode_by_offsets(words[~is_plain]),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(~is_plain, kind="stable"), kind="stable")
        )

    def _encode_by_offsets(self, words: Sequence[str]) -> pa.Array:
        """Encode words, assigning each token to the word that contains its start offset."""
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        ids, token_starts = [], []
        for i in range(0, len(words), WORDS_PER_LINE):
            encoding = self._tokenizer.encode(
                " ".join(words[i : i + WORDS_PER_LINE]), add_special_tokens=False
            )
            line_offset = int(word_offsets[i])
            ids += encoding.ids
            token_starts += [line_offset + start for start, _ in encoding.offsets]
        return to_binary_array(
            np.array(ids, ID_TYPE), np.searchsorted(token_starts, word_offsets)
        )
