"""Exact substring deduplication with suffix arrays: remove every passage repeated in a corpus (Lee et al., 2022).

Each shard's suffix array and longest common prefix (LCP) array identify the windows that repeat within the shard.
Merging full suffix arrays would shuffle every byte hundreds of times, so only a sample that preserves all matches is
merged: each window has a content-defined anchor, and equal windows therefore have equal suffixes at their anchors.
Suffixes whose anchor occurs more than once are partitioned by anchor hash, along with their rank in the shard and the
preceding bytes. Each task merges the sorted runs by binary search and finds equal windows from the LCP lengths in both
directions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
)

from tablewright.errors import InputError
from tablewright.llm import suffix_arrays
from tablewright.llm.bundles import (
    BUNDLE_COLUMNS,
    BUNDLE_SCHEMA,
    slices_with_row_ids,
    pack_bundle,
    unpack_bundle,
)
from tablewright.llm.documents import select_id_and_text
from tablewright.llm.groups import checkpoint_with_cleanup
from tablewright.llm.ragged import row_sums, find_true_runs, align_batches_by_key
from tablewright.operators.joins import join_skewed
from tablewright.runtime.arrays import Batches
from tablewright.runtime.ragged import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    iter_rows,
    to_list_array,
    find_run_offsets,
)

# Positions are byte offsets within a bundle, where each text is followed by a separator. Windows starting in
# [`first`, `end`) are anchored at `at`; `rank` is the anchor's suffix array rank within its `shard` of the bundle.
ANCHOR_FIELDS = "hash long, shard int, rank int, at int, first int, end int"
INDEX_SCHEMA = f"{BUNDLE_SCHEMA}, local array<struct<first int, end int>>, anchors array<struct<{ANCHOR_FIELDS}>>"
EXCERPT_SCHEMA = f"{ANCHOR_FIELDS}, crowded boolean, bundle long, excerpt binary"
RESULT_SCHEMA = (
    "id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)
EXCERPT_BATCH_SIZE = 4096


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 1 << 19,
    crowd: int = 20_000,
    rewrite: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Return `(id_col, n_bytes, spans, kept)` for every row: the removed UTF-8 byte spans and the remaining bytes.

    A byte is removed if it lies in a substring of `window` bytes that also occurs at any other position in the input,
    including overlapping occurrences and those in the same document. All occurrences are removed, and a span boundary
    may split a character. Matches never cross documents.
    An anchor with more than `crowd` occurrences is treated as a skewed key: its windows are counted individually
    instead of being merged in one task.
    `rewrite` optionally transforms batches of `id, text` before indexing, in the same tasks.

    Null text is treated as empty, and a text longer than a shard spans several shards. Rows are identified by position,
    so ids may be null or duplicated, and duplicate rows count as repeats of each other. Empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    if window < 2 or not 0 < shard_bytes < suffix_arrays.INDEX_MASK - 2 * window:
        raise InputError(
            f"the window needs 2 bytes, and a shard with two windows under {suffix_arrays.INDEX_MASK}"
        )
    texts = select_id_and_text(docs, id_col, text_col)
    index = checkpoint_with_cleanup(
        texts.mapInArrow(
            lambda batches: _index_bundles(rewrite(batches), window, shard_bytes),
            INDEX_SCHEMA,
        )
    )

    anchors = index.select("bundle", inline("anchors"))
    counts = anchors.groupBy("hash").count().filter("count > 1")
    duplicate_hashes = checkpoint_with_cleanup(
        counts.select("hash", (col("count") > crowd).alias("crowded"))
    )
    anchor_list = collect_list(struct(*anchors.columns[1:], "crowded")).alias("anchors")
    candidates = checkpoint_with_cleanup(
        join_skewed(anchors, duplicate_hashes, "hash")
        .groupBy("bundle")
        .agg(anchor_list)
    )
    candidate_bundles = index.select(*BUNDLE_COLUMNS).join(
        candidates.hint("merge"), "bundle"
    )
    excerpts = candidate_bundles.mapInArrow(
        lambda batches: _extract_excerpts(batches, window), EXCERPT_SCHEMA
    )

    by_anchor = (
        excerpts.filter("not crowded").repartition("hash").sortWithinPartitions("hash")
    )
    runs = by_anchor.mapInArrow(
        lambda batches: _merge_excerpts(batches, window),
        "bundle long, first int, end int, sign int",
    )
    if not duplicate_hashes.filter("crowded").isEmpty():
        runs = runs.union(_count_skewed_windows(excerpts.filter("crowded"), window))
    remote_runs = checkpoint_with_cleanup(
        runs.groupBy("bundle").agg(
            collect_list(struct("first", "end", "sign")).alias("remote")
        )
    )
    with_runs = index.drop("anchors").join(remote_runs.hint("merge"), "bundle", "left")
    return with_runs.mapInArrow(
        lambda batches: _remove_repeated_spans(batches, window), RESULT_SCHEMA
    ).withColumnRenamed("id", id_col)


def _concat_with_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts with a zero byte after each, and return the buffer and offsets.

    Text bytes are incremented by one to reserve zero. This cannot overflow, as UTF-8 never uses byte 255.
    """
    data, offsets = get_bytes_and_offsets(texts)
    return np.insert(data + 1, offsets[1:], 0), offsets + np.arange(len(offsets))


def _to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    arrays = [
        pa.array(values, pa.int64() if name == "hash" else pa.int32())
        for name, values in fields.items()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


def _index_bundles(batches: Batches, window: int, shard_bytes: int) -> Batches:
    finder = suffix_arrays.AnchorFinder(
        window, max(1, window // 3), shard_bytes + window
    )
    for first_row, docs in slices_with_row_ids(batches, shard_bytes):
        buffer, offsets = _concat_with_separators(docs["text"])
        n_windows = np.maximum(0, np.diff(offsets) - window)
        run_lengths = np.column_stack([n_windows, np.diff(offsets) - n_windows]).ravel()
        is_valid_start = np.repeat(np.tile([True, False], len(docs)), run_lengths)
        shards = [
            _index_shard(
                buffer,
                is_valid_start[start : start + shard_bytes],
                start,
                window,
                finder,
            )
            for start in range(0, len(buffer), shard_bytes)
        ]
        local_runs, anchors = (
            to_list_array(pa.concat_arrays(parts)) for parts in zip(*shards)
        )
        yield pa.record_batch(
            pack_bundle(first_row, docs) | {"local": local_runs, "anchors": anchors}
        )


def _index_shard(
    buffer: np.ndarray,
    is_valid_start: np.ndarray,
    start: int,
    window: int,
    finder: suffix_arrays.AnchorFinder,
) -> tuple[pa.StructArray, pa.StructArray]:
    """Return the runs of repeated windows in the shard at `start`, and its anchors with their suffix array ranks.

    `is_valid_start` flags the shard's positions whose window fits within a single text. Two extra windows are read past
    the end of the shard, so that the suffixes at its last anchors are also sorted to full depth.
    """
    size = len(is_valid_start)
    text = buffer[start : start + size + 2 * window]
    text = np.pad(text, (0, size + 2 * window - len(text)))
    suffix_array = suffix_arrays.build_suffix_array(text, window)
    predecessor, lcp = suffix_arrays.build_lcp_array(text, suffix_array, window)
    duplicate_starts = np.flatnonzero(is_valid_start & (lcp[:size] >= window))
    is_repeated = np.zeros(len(text), bool)
    is_repeated[: len(lcp)] = lcp >= window
    is_repeated[predecessor[is_repeated]] = True
    local_first, local_end = find_true_runs(is_repeated[:size] & is_valid_start)

    # Deduplicate equal windows: only the first in suffix order is compared with other shards.
    is_canonical = is_valid_start.copy()
    is_canonical[duplicate_starts[predecessor[duplicate_starts] < size]] = False
    anchor_by_window, hashes = finder.find(text[: size + window - 1])
    offsets = find_run_offsets(np.where(is_canonical, anchor_by_window, -1))
    first = offsets[:-1][is_canonical[offsets[:-1]]]
    end = offsets[1:][is_canonical[offsets[:-1]]]
    rank = np.empty(len(text), np.int32)
    rank[suffix_array] = np.arange(len(text), dtype=np.int32)
    anchor_pos = anchor_by_window[first]
    positions = {"at": start + anchor_pos, "first": start + first, "end": start + end}
    anchors = _to_struct_array(
        hash=hashes[anchor_pos],
        shard=np.full(len(anchor_pos), start),
        rank=rank[anchor_pos],
        **positions,
    )
    return _to_struct_array(first=start + local_first, end=start + local_end), anchors


def _extract_excerpts(batches: Batches, window: int) -> Batches:
    """Extract each candidate anchor's bytes, from its first window to `window` bytes past the anchor or end of text."""
    for bundle in iter_rows(batches):
        buffer, offsets = _concat_with_separators(unpack_bundle(bundle))
        slices = sliding_window_view(np.pad(buffer, (0, 2 * window)), 2 * window)
        candidates = pa.Table.from_struct_array(bundle["anchors"].values)
        for anchors in candidates.to_batches(EXCERPT_BATCH_SIZE):
            anchor_pos = anchors["at"].to_numpy()
            first = anchors["first"].to_numpy()
            lengths = (
                np.minimum(
                    anchor_pos + window,
                    offsets[np.searchsorted(offsets, anchor_pos, "right")] - 1,
                )
                - first
            )
            excerpts = to_binary_array(
                slices[first][np.arange(2 * window) < lengths[:, None]],
                lengths_to_offsets(lengths),
            )
            with_bundle_id = anchors.append_column(
                "bundle", pa.repeat(bundle["bundle"], len(anchor_pos))
            )
            yield with_bundle_id.append_column("excerpt", excerpts)


def _merge_excerpts(batches: Batches, window: int) -> Batches:
    """Yield the runs of windows shared by two or more excerpts. Identical excerpts are deduplicated before merging."""
    for batch in align_batches_by_key(batches, "hash"):
        rows = batch.sort_by(
            [("bundle", "ascending"), ("shard", "ascending"), ("rank", "ascending")]
        )
        excerpt_ids = (
            rows["excerpt"].dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        dedup_keys = (
            excerpt_ids << 32 | rows["end"].to_numpy() - rows["first"].to_numpy()
        )
        _, first_indices, inverse, counts = np.unique(
            dedup_keys, return_index=True, return_inverse=True, return_counts=True
        )
        duplicates = rows.select(["bundle", "first", "end"]).filter(counts[inverse] > 1)
        yield duplicates.append_column(
            "sign", pa.repeat(pa.scalar(1, pa.int32()), len(duplicates))
        )
        hashes = rows["hash"].to_numpy()[first_indices]
        if len(unresolved := first_indices[np.isin(hashes, hashes[counts == 1])]):
            yield _find_common_windows(rows.take(np.sort(unresolved)), window)


def _find_common_windows(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the runs of windows shared by distinct excerpts. `rows` must be sorted by bundle, shard and rank.

    The windows starting `shift` bytes before two anchors are equal if the anchors' suffixes have an LCP of at least
    `window - shift` and the reversed preceding bytes have an LCP of at least `shift`. Each condition holds for a
    contiguous range of rows in the corresponding sort order.
    """
    bundle, shard, anchor_pos, first, end = (
        rows[name].to_numpy() for name in ("bundle", "shard", "at", "first", "end")
    )
    data, offsets = get_bytes_and_offsets(rows["excerpt"])
    slices = sliding_window_view(np.pad(data, window), window)
    prefix_len = anchor_pos - first
    suffixes = slices[offsets[:-1] + prefix_len + window] * (
        np.arange(window) < (np.diff(offsets) - prefix_len)[:, None]
    )
    prefixes = slices[offsets[:-1] + prefix_len][:, ::-1] * (
        np.arange(window) < prefix_len[:, None]
    )

    shard_ids = np.cumsum(
        (np.diff(bundle, prepend=-1) != 0) | (np.diff(shard, prepend=-1) != 0)
    )
    suffix_order = suffix_arrays.merge_runs(
        suffixes.view(f"S{window}").ravel(), shard_ids
    )
    prefix_order = np.argsort(prefixes.view(f"S{window}").ravel())
    suffix_lcp = suffix_arrays.adjacent_lcp_lengths(suffixes[suffix_order])
    prefix_lcp = suffix_arrays.adjacent_lcp_lengths(prefixes[prefix_order])

    # The extra column is always false, so that runs do not cross rows when the matrix is flattened.
    is_repeated = np.zeros((len(rows), window + 1), bool)
    prefix_group = np.empty(len(rows), np.int64)
    min_shift = (anchor_pos - end + 1)[suffix_order]
    max_shift = prefix_len[suffix_order]
    for shift in range(min_shift.min(), max_shift.max() + 1):
        prefix_group[prefix_order] = np.cumsum(prefix_lcp < shift)
        active = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
        group_keys = (
            np.cumsum(suffix_lcp < window - shift)[active] << 32
            | prefix_group[suffix_order[active]]
        )
        _, inverse, counts = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        is_repeated[suffix_order[active[counts[inverse] > 1]], shift] = True
    (row, low), (_, high) = (
        np.divmod(boundary, window + 1)
        for boundary in find_true_runs(is_repeated.ravel())
    )
    runs = _to_struct_array(
        first=anchor_pos[row] - high + 1,
        end=anchor_pos[row] - low + 1,
        sign=np.ones(len(row), int),
    )
    return pa.RecordBatch.from_struct_array(runs).add_column(
        0, "bundle", rows["bundle"].take(row)
    )


def _count_skewed_windows(excerpts: DataFrame, window: int) -> DataFrame:
    """Return signed runs for skewed anchors: +1 for all their windows, and -1 to cancel those that occur only once.

    Equal excerpts, and then equal windows, are partially aggregated before each shuffle, so no single task receives all
    rows of a hot key.
    """
    run_bytes = substring(
        "excerpt", lit(1), col("end") - col("first") + window - 1
    ).alias("covered")
    runs = checkpoint_with_cleanup(excerpts.select("bundle", "first", "end", run_bytes))
    distinct_runs = runs.groupBy("covered").agg(
        count("*").alias("n"),
        F.min("bundle").alias("bundle"),
        F.min("first").alias("first"),
    )
    windows = distinct_runs.withColumn(
        "skip", explode(sequence(lit(0), length("covered") - window))
    )
    digest = unhex(sha2(substring("covered", col("skip") + 1, lit(window)), 256))
    window_counts = windows.groupBy(digest).agg(
        F.sum("n").alias("n"),
        F.min("bundle").alias("bundle"),
        F.min(col("first") + col("skip")).alias("first"),
    )
    unique_windows = window_counts.filter("n = 1").select(
        "bundle", "first", col("first") + 1, lit(-1)
    )
    return runs.select("bundle", "first", "end", lit(1)).union(unique_windows)


def _find_repeated_spans(
    bundle: pa.StructScalar, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of a bundle's maximal byte spans covered by repeated windows."""
    first, end = (field.to_numpy() for field in bundle["local"].values.flatten())
    endpoints = [first, end]
    deltas = [np.ones_like(first), -np.ones_like(end)]
    if bundle["remote"].is_valid:
        first, end, sign = (
            field.to_numpy() for field in bundle["remote"].values.flatten()
        )
        endpoints = [*endpoints, first, end]
        deltas = [*deltas, sign, -sign]
    positions, inverse = np.unique(np.concatenate(endpoints), return_inverse=True)
    run_starts, run_ends = find_true_runs(
        np.cumsum(np.bincount(inverse, np.concatenate(deltas))) > 0
    )
    starts = positions[run_starts].astype(np.int64)
    ends = positions[run_ends].astype(np.int64) + window - 1
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap[:-1]], ends[has_gap[1:]]


def _remove_repeated_spans(batches: Batches, window: int) -> Batches:
    for bundle in iter_rows(batches):
        data, offsets = get_bytes_and_offsets(unpack_bundle(bundle))
        starts, ends = _find_repeated_spans(bundle, window)
        separated_offsets = offsets + np.arange(len(offsets))
        span_offsets = np.searchsorted(starts, separated_offsets)
        doc_index = np.repeat(np.arange(len(offsets) - 1), np.diff(span_offsets))
        run_lengths = np.diff(
            np.column_stack([starts - doc_index, ends - doc_index]).ravel(),
            prepend=0,
            append=len(data),
        )
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        doc_starts = separated_offsets[doc_index]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "id": bundle["ids"].values,
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    kept_bytes,
                    lengths_to_offsets(
                        np.diff(offsets) - row_sums(ends - starts, span_offsets)
                    ),
                ),
            }
        )
