"""Word shingles and their exact document frequencies across a corpus.

One row per shingle would be many times larger than the text. Instead, each bundle of documents range-partitions its
sorted, distinct shingle hashes and shuffles them as packed arrays. The frequencies are joined back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, collect_list, lit, size, sort_array, struct

from tablewright.llm.bundles import (
    BUNDLE_SCHEMA,
    slices_with_row_ids,
    pack_bundle,
    unpack_bundle,
)
from tablewright.llm.groups import checkpoint_with_cleanup
from tablewright.llm.ragged import dictionary_encode_words
from tablewright.runtime.arrays import Batches
from tablewright.runtime.ragged import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    iter_rows,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)
from tablewright.runtime.sizing import get_num_partitions

# Target amount of input text per hash range.
RANGE_TEXT_BYTES = 4 << 20
RANGES_PER_TASK = 4


class Shingles(NamedTuple):
    """Ragged arrays of each text's sorted, distinct 64-bit shingle `hashes`, and their indices in text order (`places`)."""

    hashes: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    place_bounds: np.ndarray


def compute_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash every sequence of `width` consecutive lowercased words. A shorter or empty text yields a single shingle."""
    vocabulary, word_ids, word_offsets = dictionary_encode_words(texts)
    lowercased = (
        pc.utf8_lower(vocabulary).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    n_words = np.diff(word_offsets)
    # Pad each text with zeros so that no shingle extends into the next text.
    starts = lengths_to_offsets(n_words + width)
    word_hashes = np.zeros(starts[-1] + width, np.uint64)
    word_hashes[concat_ranges(starts[:-1], n_words)] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercased), np.uint64
    )[word_ids]
    window_hashes = word_hashes[: starts[-1]]
    for shift in range(1, width):
        window_hashes = (
            window_hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[shift : starts[-1] + shift]
        )

    n_shingles = np.maximum(1, n_words - width + 1)
    hashes = splitmix64(window_hashes[concat_ranges(starts[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    order, inverse = np.empty((2, len(hashes)), np.int64)
    for start, end in zip(offsets[:-1], offsets[1:]):
        order[start:end] = start + hashes[start:end].argsort()
    hashes = hashes[order]
    is_first = np.zeros(len(hashes) + 1, bool)
    is_first[find_run_offsets(hashes)] = is_first[offsets] = True
    first_indices = np.flatnonzero(is_first)
    inverse[order] = np.cumsum(is_first[:-1]) - 1
    return Shingles(
        hashes[first_indices[:-1]],
        np.searchsorted(first_indices, offsets),
        inverse,
        offsets,
    )


def smooth_frequencies(
    frequencies: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Smooth frequencies given in text order, filling in dips shorter than `length` (a morphological closing).

    Each window of `length` shingles, or the whole text if it is shorter, takes the maximum frequency of its shingles.
    Each shingle then takes the minimum over the windows that contain it.
    """
    sizes = np.diff(offsets)
    starts = lengths_to_offsets(sizes + length) + length
    padded = np.zeros(starts[-1], np.float32)
    positions = concat_ranges(starts[:-1], sizes)
    padded[positions] = frequencies
    window_starts = concat_ranges(starts[:-1], np.maximum(1, sizes - length + 1))
    window_max = np.full_like(padded, np.inf)
    window_max[window_starts] = reduce(
        np.maximum, sliding_window_view(padded, length).T
    )[window_starts]
    return reduce(np.minimum, sliding_window_view(window_max, length).T)[
        positions - length + 1
    ]


def bundles_with_frequencies(
    docs: DataFrame, width: int, bundle_bytes: int
) -> tuple[DataFrame, int]:
    """Pack `(id, text)` rows into bundles for `read_frequencies`, and return them with the document count."""

    def build_bundles(batches: Batches) -> Batches:
        return (
            pa.record_batch(pack_bundle(*part))
            for part in slices_with_row_ids(batches, bundle_bytes)
        )

    bundles = checkpoint_with_cleanup(docs.mapInArrow(build_bundles, BUNDLE_SCHEMA))
    text_bytes = aggregate(
        "lengths", lit(0).cast("long"), lambda total, length: total + length + 1
    )
    n_docs, n_bytes = (
        total or 0
        for total in bundles.agg(F.sum(size("ids")), F.sum(text_bytes)).first()
    )
    n_ranges = max(
        n_bytes // RANGE_TEXT_BYTES,
        RANGES_PER_TASK * get_num_partitions(docs.sparkSession),
    )

    def emit_partial_counts(batches: Batches) -> Batches:
        for bundle in iter_rows(batches):
            hashes, counts = np.unique(
                compute_shingles(unpack_bundle(bundle), width).hashes,
                return_counts=True,
            )
            range_ids = ((hashes >> 32) * n_ranges >> 32).astype(np.int64)
            offsets = find_run_offsets(range_ids)
            keys = {
                "range": range_ids[offsets[:-1]],
                "bundle": pa.repeat(bundle["bundle"], len(offsets) - 1),
            }
            packed = {
                "hashes": to_binary_array(hashes, offsets),
                "counts": to_binary_array(counts, offsets),
            }
            yield pa.record_batch(keys | packed)

    partial_counts = bundles.mapInArrow(
        emit_partial_counts, "range long, bundle long, hashes binary, counts binary"
    )
    total_counts = partial_counts.groupBy("range").applyInArrow(
        _sum_shingle_counts, "range long, bundle long, counts binary"
    )
    ordered_counts = sort_array(collect_list(struct("range", "counts")))["counts"]
    frequencies = checkpoint_with_cleanup(
        total_counts.groupBy("bundle").agg(ordered_counts.alias("frequencies"))
    )
    return bundles.join(frequencies.hint("merge"), "bundle"), n_docs


def read_frequencies(
    batches: Batches, width: int
) -> Iterator[tuple[pa.StructScalar, pa.Array, Shingles, np.ndarray]]:
    """Yield each bundle with its texts, their shingles, and the document frequency of each shingle."""
    for bundle in iter_rows(batches):
        texts = unpack_bundle(bundle)
        shingles = compute_shingles(texts, width)
        frequencies = get_bytes_and_offsets(bundle["frequencies"].values)[0].view(
            np.int64
        )
        yield bundle, texts, shingles, frequencies[
            np.unique(shingles.hashes, return_inverse=True)[1]
        ]


def _sum_shingle_counts(received: pa.Table) -> pa.Table:
    hashes, offsets = get_bytes_and_offsets(received["hashes"].combine_chunks())
    counts = get_bytes_and_offsets(received["counts"].combine_chunks())[0].view(
        np.int64
    )
    shingle_ids = (
        pa.array(hashes.view(np.uint64)).dictionary_encode().indices.to_numpy()
    )
    totals = np.bincount(shingle_ids, counts).astype(np.int64)[shingle_ids]
    return received.select(["range", "bundle"]).append_column(
        "counts", to_binary_array(totals, offsets // 8)
    )
