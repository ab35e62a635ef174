"""Token counting for SentencePiece BPE models, using vectorised merges over ragged arrays.

The distinct pre-tokens of a batch are stored in one flat symbol array. At each step, every pre-token applies its
lowest-rank merge. A pre-token with no merges left leaves the active set, and its remaining symbols give its count.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tablewright.errors import InputError
from tablewright.llm.documents import select_id_and_text
from tablewright.llm.ragged import code_point_rows, row_sums
from tablewright.runtime.arrays import Batches
from tablewright.runtime.ragged import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    split_text_batches,
)

SPACE_MARKER = "▁"
NO_RANK = np.iinfo(np.int32).max
SLICE_BYTES = 2 << 20
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
# Longer pre-tokens that need serial merges are handled separately, as they would stall the whole batch.
LONG_PRETOKEN_THRESHOLD = 64
# A model is accepted only if the vectorised counts match SentencePiece on these texts.
VALIDATION_TEXTS = [
    "Plain words, 1234.",
    "  two  spaces\tand\r\nbreaks ",
    "ﬁne Ǆ ½ é 𝔘 語🙂",
    "<s>unbelievably</s>",
    " " * 40,
]

Merges = Mapping[tuple[int, int], tuple[int, int]]


def count_tokens(
    docs: DataFrame,
    model_path: str,
    limit: int = 4096,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `(key, n_bytes, n_tokens, over_limit)` for every row, excluding BOS and EOS tokens. Does not shuffle.

    The model is loaded on the driver and shipped in the task closure. Null or empty text has zero tokens, long texts
    are not truncated, and strings such as `<s>` are treated as plain text. Rows are independent, so ids may be null or
    duplicated. Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    vocabulary = load_vocabulary(model_path)

    def count_batches(batches: Batches) -> Batches:
        for chunk in split_text_batches(batches, SLICE_BYTES):
            n_bytes = pc.binary_length(chunk["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "n_bytes": n_bytes,
                    "n_tokens": vocabulary.count(chunk["text"]),
                }
            )

    counts = select_id_and_text(docs, key, text).mapInArrow(
        count_batches, "id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit).withColumnRenamed(
        "id", key
    )


@lru_cache(maxsize=4)
def load_vocabulary(model_path: str) -> Vocabulary:
    """Load the vocabulary of a BPE model with byte fallback and no normalisation. Other models raise `InputError`."""
    model = SentencePieceProcessor(model_file=model_path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece
        for piece in range(len(model))
        if not any(check(piece) for check in reserved_checks)
    ]
    scores = {
        model.id_to_piece(piece).replace(SPACE_MARKER, " "): model.get_score(piece)
        for piece in normal_ids
    }
    vocabulary = Vocabulary(scores)
    spans_words = any(" " in piece.lstrip(" ") for piece in scores)
    if spans_words or vocabulary.count(pa.array(VALIDATION_TEXTS)).tolist() != [
        len(model.encode(text)) for text in VALIDATION_TEXTS
    ]:
        raise InputError(
            f"{model_path} is not a word-bounded BPE model with byte fallback and no normalisation"
        )
    return vocabulary


class Vocabulary:
    """Array-backed BPE vocabulary. Adjacent symbols that form a piece are merged, highest score and leftmost first."""

    def __init__(self, scores: Mapping[str, float]):
        alphabet = sorted({character for piece in scores for character in piece})
        symbol_ids = {
            symbol: index
            for index, symbol in enumerate(dict.fromkeys([*alphabet, *scores]))
        }
        rank_by_score = {
            score: index
            for index, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self.merges = {
            (symbol_ids[piece[:split]], symbol_ids[piece[split:]]): (
                rank_by_score[score],
                symbol_ids[piece],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        # Four extra symbols represent unknown characters, which fall back to one token per byte.
        self.tokens_of = np.array(
            [1 if symbol in scores else len(symbol.encode()) for symbol in symbol_ids]
            + [1, 2, 3, 4]
        )
        self.alphabet = pd.Index(
            np.array([ord(character) for character in alphabet], np.uint32)
        )
        self.pairs = self._index(list(self.merges))
        self.neighbours = self._index(
            list(
                {
                    (symbol_ids[a], symbol_ids[b])
                    for piece in scores
                    for a, b in pairwise(piece)
                }
            )
        )
        self.rank_of, self.result_of = np.array(
            [*self.merges.values(), (NO_RANK, 0)], np.int32
        ).T.copy()

        # A rank is serial if one of its merges can enable another that takes priority over its next occurrence.
        self.is_serial = np.zeros(len(rank_by_score), bool)
        for piece, score in scores.items():
            merged, ranks = _merge_serially(
                [symbol_ids[character] for character in piece], self.merges
            )
            if len(merged) == 1 and (
                serial_ranks := [
                    rank for rank in ranks[:-1] if rank >= rank_by_score[score]
                ]
            ):
                self.is_serial[serial_ranks] = True

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " "), " "
        )
        data, text_offsets = get_bytes_and_offsets(prefixed)
        is_space = data == ord(" ")
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        tokens_per_word = self._count_words(words.dictionary)[words.indices.to_numpy()]
        return row_sums(
            tokens_per_word, np.searchsorted(word_offsets, text_offsets)
        ) * (np.diff(text_offsets) > 1)

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self.tokens_of) + right

    def _index(self, pairs: Sequence[tuple[int, int]]) -> pd.Index:
        return pd.Index(self._key(*np.array(pairs, np.int64).reshape(-1, 2).T))

    def _count_words(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word, splitting into pre-tokens between characters that are never adjacent in a piece."""
        code_points, word_offsets = code_point_rows(words)
        symbols = self.alphabet.get_indexer(code_points).astype(np.int32)
        is_unknown = symbols < 0
        symbols[is_unknown] = (
            len(self.tokens_of)
            - 4
            + np.searchsorted(UTF8_LENGTH_BOUNDARIES, code_points[is_unknown], "right")
        )
        is_start = np.ones(len(symbols) + 1, bool)
        is_start[1:-1] = (
            self.neighbours.get_indexer(self._key(symbols[:-1], symbols[1:])) < 0
        )
        is_start[word_offsets] = True
        offsets = np.flatnonzero(is_start)
        return row_sums(
            self._merge_together(symbols, np.diff(offsets)),
            np.searchsorted(offsets, word_offsets),
        )

    def _merge_together(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each pre-token's token count. `merge_ids` holds the merge of each symbol with the next, or -1."""
        counts = row_sums(self.tokens_of[symbols], lengths_to_offsets(lengths))
        active = np.arange(len(lengths))
        merge_ids = self.pairs.get_indexer(self._key(symbols, np.roll(symbols, -1)))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            merge_ids[offsets[1:] - 1] = -1
            ranks = self.rank_of[merge_ids]
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks != NO_RANK
            is_serial = has_merge & self.is_serial.take(min_ranks, mode="clip")
            for row in np.flatnonzero(is_serial & (lengths > LONG_PRETOKEN_THRESHOLD)):
                final_symbols, _ = _merge_serially(
                    symbols[offsets[row] : offsets[row + 1]].tolist(), self.merges
                )
                counts[active[row]], has_merge[row] = (
                    self.tokens_of[final_symbols].sum(),
                    False,
                )

            row_ids = np.repeat(np.arange(len(lengths)), lengths)
            positions = _drop_overlapping_merges(
                np.flatnonzero(ranks == np.where(has_merge, min_ranks, -1)[row_ids])
            )
            positions = positions[
                ~is_serial[row_ids[positions]]
                | (np.diff(row_ids[positions], prepend=-1) > 0)
            ]
            merged = self.result_of[merge_ids[positions]]
            tokens_saved = (
                self.tokens_of[symbols[positions]]
                + self.tokens_of[symbols[positions + 1]]
                - 1
            )
            np.subtract.at(counts, active[row_ids[positions]], tokens_saved)

            keep = has_merge[row_ids]
            symbols[positions], keep[positions + 1], merge_ids[positions] = (
                merged,
                False,
                -2,
            )
            keep = np.flatnonzero(keep)
            symbols = symbols[keep]
            merge_ids = merge_ids[keep]
            lengths = (
                lengths - np.bincount(row_ids[positions], minlength=len(lengths))
            )[has_merge]
            active = active[has_merge]
            stale = (np.flatnonzero(merge_ids == -2)[:, None] + [-1, 0]).ravel()
            merge_ids[stale] = self.pairs.get_indexer(
                self._key(symbols[stale], symbols.take(stale + 1, mode="clip"))
            )
        return counts


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in `aaaa`), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _merge_serially(symbols: list[int], merges: Merges) -> tuple[list[int], list[int]]:
    """Merge a sequence one pair at a time in O(n log n). Return the final symbols and the ranks applied, in order."""
    symbols = [None, *symbols, None]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    heap = sorted(
        (merges[pair][0], pos, pair)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in merges
    )
    applied_ranks = []
    while heap:
        rank, pos, pair = heapq.heappop(heap)
        if (symbols[pos], symbols[next_pos[pos]]) != pair:
            continue
        applied_ranks.append(rank)
        symbols[pos], symbols[next_pos[pos]] = merges[pair][1], None
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos):
            if (pair := (symbols[left], symbols[next_pos[left]])) in merges:
                heapq.heappush(heap, (merges[pair][0], left, pair))
    return [symbol for symbol in symbols if symbol is not None], applied_ranks
