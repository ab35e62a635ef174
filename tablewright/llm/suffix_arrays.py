"""Suffix array and longest common prefix (LCP) construction for a shard of bytes, and suffix merging across shards."""

from __future__ import annotations

import numpy as np

from tablewright.runtime.ragged import find_run_offsets, splitmix64

# Two ranks and a position fit into one 64-bit sort key if a shard has fewer than 2 ** INDEX_BITS bytes.
INDEX_BITS = 21
INDEX_MASK = (1 << INDEX_BITS) - 1
HASH_BASE = 0x9E3779B97F4A7C15


def _words(text: np.ndarray, padding: int) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([text, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(text) + padding, "<u8", padded, strides=(1,)).astype(
        np.uint64
    )


def _initial_sort_keys(text: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each suffix's leading bytes packed into an integer, and the byte count. Smaller alphabets fit more."""
    digits = np.cumsum(np.bincount(text, minlength=256) > 0)
    base = int(digits[-1]) + 1
    n_bytes = max(n for n in range(64) if base**n <= 1 << 63 - INDEX_BITS)
    padded = np.pad(digits.take(text), (0, n_bytes))
    keys = padded[: len(text)].copy()
    for offset in range(1, n_bytes):
        keys *= base
        keys += padded[offset : offset + len(text)]
    return keys, n_bytes


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first `depth` bytes, breaking ties by position.

    Uses prefix doubling (Larsson and Sadakane, 2007), where a suffix's rank is the start index of its group. Each pass
    sorts only the groups that still have ties, using the rank of the following bytes to double the sorted prefix.
    """
    slots = np.arange(len(text), dtype=np.int32)
    keys, prefix_length = _initial_sort_keys(text)
    keys = keys << INDEX_BITS | slots
    suffix_array = np.empty(len(text), np.int32)
    rank = np.zeros(len(text) + 1, np.int32)
    while len(slots):
        keys.sort()
        positions = keys & INDEX_MASK
        suffix_array[slots] = positions
        if prefix_length >= depth:
            break
        keys >>= INDEX_BITS
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        group_ranks = np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        rank[positions] = group_ranks
        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots[unsorted]
        positions = positions[unsorted]
        next_ranks = rank.take(positions + prefix_length, mode="clip")
        keys = (
            group_ranks[unsorted].astype(np.int64) << INDEX_BITS | next_ranks
        ) << INDEX_BITS | positions
        prefix_length *= 2
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each text position, its predecessor in `suffix_array` and their LCP length, capped at `depth`.

    Kasai et al. (2001) scan the text and carry each length, minus one, to the next position. The carried length is
    exact wherever the predecessor also advances by one. Bytes are therefore compared only at the last position of each
    such run, vectorised across runs, and the other lengths are derived from their distance to the end of the run.
    """
    size = len(text)
    prev = np.full(size, size, np.int32)
    prev[suffix_array[1:]] = suffix_array[:-1]
    words = _words(text, depth + 8)
    continues_run = np.zeros(size, bool)
    continues_run[:-1] = (prev[1:] == prev[:-1] + 1) & (
        text[:-1] == text.take(prev[:-1], mode="clip")
    )
    run_ends = np.flatnonzero(~continues_run)

    lcp = np.full(len(run_ends), depth, np.int32)
    active = np.arange(len(run_ends))
    positions = run_ends
    prev_positions = prev[run_ends].astype(np.int64)
    for offset in range(0, depth, 8):
        diff = words[offset:][positions] ^ words[offset:][prev_positions]
        lcp[active] = np.int32(offset) + (np.bitwise_count(~diff & diff - 1) >> 3)
        equal = np.flatnonzero(diff == 0)
        active = active[equal]
        positions = positions[equal]
        prev_positions = prev_positions[equal]
    lcp = np.minimum(lcp, size - np.maximum(run_ends, prev[run_ends]))
    match_ends = np.repeat(run_ends + lcp, np.diff(run_ends, prepend=-1))
    return prev, np.minimum(match_ends - np.arange(size), depth)


class AnchorFinder:
    """Select each window's minimizer (lowest-hash substring) as its anchor, so equal windows get the same anchor."""

    def __init__(self, window: int, anchor_bytes: int, max_text_bytes: int):
        self._window = window
        self._anchor_bytes = anchor_bytes
        self._powers = np.cumprod(np.full(max_text_bytes, HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(max_text_bytes, pow(HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor position of each window and the rolling hash of the substring at each position."""
        prefix_sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(text * self._powers[: len(text)], out=prefix_sums[1:])
        hashes = prefix_sums[self._anchor_bytes :] - prefix_sums[: -self._anchor_bytes]
        hashes = splitmix64(hashes * self._inverses[: len(hashes)]).view(np.int64)
        min_keys = hashes & ~INDEX_MASK | np.arange(len(hashes))
        span = 1
        n_candidates = self._window - self._anchor_bytes + 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        return min_keys & INDEX_MASK, hashes


def merge_runs(suffixes: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
    """Return the indices that sort byte strings given as one sorted run per shard.

    Runs are merged pairwise, using binary search to find each suffix's insertion point in the other run.
    """
    runs = np.split(np.arange(len(suffixes)), find_run_offsets(shard_ids)[1:-1])
    while len(runs) > 1:
        pairs = zip(runs[::2], runs[1::2])
        merged = [
            np.insert(left, np.searchsorted(suffixes[left], suffixes[right]), right)
            for left, right in pairs
        ]
        runs = merged + runs[2 * len(merged) :]
    return runs[0]


def adjacent_lcp_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length between each row of a byte matrix and the previous row, or -1 for the first row."""
    mismatches = np.ones((len(rows) - 1, rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[:, :-1])
    return np.concatenate([[-1], mismatches.argmax(axis=1)])
