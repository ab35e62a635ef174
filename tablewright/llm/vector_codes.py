"""Product quantisation to one byte per subvector, using exact integer arithmetic (Jégou et al., 2011).

Codebooks are trained by k-means with norm-of-sum bounds (Newling and Fleuret, 2016). Each subvector stores an upper
bound on the distance to its assigned centroid and a lower bound on the distance to any other, along with the iteration
in which each bound was exact. All previous codebooks are retained, so bounds are relaxed by the centroids' net drift
since that iteration. This is tighter than summing the drift of each iteration, and only subvectors whose relaxed bounds
overlap are compared against all centroids again.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    conv,
    desc,
    flatten,
    lit,
    posexplode,
    size,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from tablewright.errors import InputError
from tablewright.functions.columns import column, constant
from tablewright.llm.groups import checkpoint_with_cleanup
from tablewright.runtime.arrays import Batches, list_array_to_matrix
from tablewright.runtime.ragged import to_list_array, pack_rows
from tablewright.runtime.reuse import IterativeState
from tablewright.runtime.sizing import repartition_if_small
from tablewright.sources.files import read_json, write_json

MAX_ENTRIES = MAX_ROUNDS = 256
# Per-subvector state carried between iterations.
BOUNDS_DTYPE = np.dtype(
    [
        ("code", "u1"),
        ("upper", "f4"),
        ("upper_round", "u1"),
        ("lower", "f4"),
        ("lower_round", "u1"),
    ]
)
# Bounds are stored as float32, so pruning needs a margin for rounding error. Ties are always rechecked.
BOUND_SAFETY_FACTOR = 1 + 1e-5
ROWS_PER_BLOCK = 4096


class PruningStats(NamedTuple):
    """Subvector counts for one iteration: total, upper bound recomputed, and compared against all centroids."""

    n_parts: int
    n_tightened: int
    n_rescanned: int


@dataclass(frozen=True)
class ProductQuantizer:
    """A product quantizer with integer `codebooks` indexed by subspace, centroid and dimension.

    Each vector component x is converted to fixed point as floor(`scale` * x).
    """

    codebooks: np.ndarray
    scale: int

    def encode(self, df: DataFrame, vector: str = "embedding") -> DataFrame:
        """Replace each vector with its `code` and `error`, dropping invalid rows as `compress_vectors` does."""
        return _encode_blocks(self._blocks(df, vector), self.codebooks[None])

    def refine(
        self, df: DataFrame, n_rounds: int, vector: str = "embedding"
    ) -> CompressionResult:
        """Warm-start the training in `compress_vectors` from these codebooks, on the same or new vectors.

        Centroid indices are preserved and unused centroids are unchanged. Training stops early once no centroid moves,
        which does not affect the result. Vectors of a different dimension are dropped, and empty codebooks yield no rows.
        """
        if not 0 <= n_rounds < MAX_ROUNDS:
            raise InputError(
                f"codebooks take from 0 to {MAX_ROUNDS - 1} rounds at a time"
            )
        history, stats = self.codebooks[None], []
        with IterativeState(
            checkpoint_with_cleanup(self._blocks(df, vector))
        ) as blocks:
            for _ in range(n_rounds):
                blocks.advance(
                    blocks.current.mapInArrow(
                        partial(_assign_blocks, history), blocks.current.schema
                    )
                )
                if not (totals := _collect_cluster_totals(blocks.current)):
                    break
                codebooks, round_stats = _update_centroids(history[-1], totals)
                history, stats = np.concatenate([history, codebooks[None]]), [
                    *stats,
                    round_stats,
                ]
                if np.array_equal(*history[-2:]):
                    break
            return CompressionResult(
                checkpoint_with_cleanup(_encode_blocks(blocks.current, history)),
                ProductQuantizer(history[-1], self.scale),
                stats,
            )

    def _blocks(self, df: DataFrame, vector: str) -> DataFrame:
        n_parts, n_entries, subvector_dim = self.codebooks.shape
        is_encodable = (size("vector") == n_parts * subvector_dim) & lit(n_entries > 0)
        return _group_into_blocks(
            _filter_valid_vectors(df, vector, self.scale).filter(is_encodable),
            self.scale,
        )

    def decode(self, code: str = "code") -> Column:
        """Reconstruct the approximate vector from its code."""
        codebooks = constant(
            ((self.codebooks + 0.5) / self.scale).tolist(),
            "array<array<array<double>>>",
        )

        def lookup_centroid(codebook: Column, subspace: Column) -> Column:
            return codebook[
                conv(F.hex(substring(column(code), subspace + 1, lit(1))), 16, 10).cast(
                    "int"
                )
            ]

        return flatten(transform(codebooks, lookup_centroid))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks and scale to a directory as JSON."""
        payload = {
            "shape": self.codebooks.shape,
            "components": self.codebooks.ravel().tolist(),
            "scale": self.scale,
        }
        write_json(spark, f"{path}/quantizer.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProductQuantizer:
        """Load a quantizer written by `save`."""
        payload = read_json(spark, f"{path}/quantizer.json")
        return cls(
            np.array(payload["components"], np.int64).reshape(payload["shape"]),
            payload["scale"],
        )


class CompressionResult(NamedTuple):
    """The encoded rows, the trained quantizer, and the pruning statistics for each iteration."""

    codes: DataFrame
    quantizer: ProductQuantizer
    effort: list[PruningStats]


def compress_vectors(
    df: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    n_rounds: int = 6,
    scale: int = 4096,
    key: str = "vec_id",
    vector: str = "embedding",
) -> CompressionResult:
    """Train codebooks on all vectors and replace each with its `code` (one byte per subvector) and squared `error`.

    Centroids are initialised from the `n_entries` rows with the smallest keys, or from all rows if there are fewer.
    Each iteration assigns every subvector to its nearest centroid, breaking ties by lowest index, and updates each
    non-empty cluster's centroid to the floored mean of its subvectors. A final assignment follows the last iteration.
    Only per-centroid sums are shuffled.

    A row is dropped if its vector is null or empty, has a null or non-finite component, has a component large enough
    for the error to overflow 64 bits, or does not have the most common dimension divisible by `n_parts`. Duplicate rows
    all count. Null keys sort last, and equal keys are ordered by vector. Other columns pass through, except any named
    `code` or `error`. If there are no valid rows, the codebooks and the result are empty.
    """
    if not (
        n_parts > 0
        and scale > 0
        and 0 < n_entries <= MAX_ENTRIES
        and 0 <= n_rounds < MAX_ROUNDS
    ):
        raise InputError(
            f"codes need parts, a scale, 1 to {MAX_ENTRIES} entries and under {MAX_ROUNDS} rounds"
        )
    valid_df = _filter_valid_vectors(df, vector, scale).filter(
        size("vector") % n_parts == 0
    )
    most_common = (
        valid_df.groupBy(size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    dim = most_common.size if most_common else n_parts
    valid_df = valid_df.filter(size("vector") == dim)
    seed_rows = (
        valid_df.orderBy(col("row")[key].asc_nulls_last(), "vector")
        .select("vector")
        .take(n_entries)
    )
    initial_centroids = _to_fixed_point(
        np.array([row.vector for row in seed_rows]), scale
    )
    codebooks = initial_centroids.reshape(
        len(seed_rows), n_parts, dim // n_parts
    ).swapaxes(0, 1)
    return ProductQuantizer(codebooks, scale).refine(df, n_rounds, vector)


def _filter_valid_vectors(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """Keep vectors whose components are all in range, returning `vector` and a `row` struct of the other columns."""
    passthrough_cols = [
        name
        for name in df.columns
        if name != vector and name.lower() not in ("code", "error")
    ]
    packed_df = df.select(
        struct(*map(column, passthrough_cols)).alias("row"),
        column(vector).alias("vector"),
    )
    # Spark orders NaN above all numbers, so the range check rejects it. Components differ by at most 2 * max_abs.
    max_abs = sqrt(try_divide(lit(2.0**60), size("vector"))) / scale
    has_no_nulls = size(array_compact("vector")) == size("vector")
    return packed_df.filter(
        has_no_nulls
        & (array_max("vector") < max_abs)
        & (array_min("vector") > -max_abs)
    )


def _to_fixed_point(components: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(components * scale).astype(np.int64)


def _group_into_blocks(df: DataFrame, scale: int) -> DataFrame:
    """Pack up to `ROWS_PER_BLOCK` `rows` into each output row, with one fixed-point `points` buffer and empty `bounds`."""

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BLOCK):
                block = batch.slice(start, ROWS_PER_BLOCK)
                points = _to_fixed_point(
                    list_array_to_matrix(block["vector"], len(block["vector"][0])),
                    scale,
                ).astype(np.int32)
                initial_state = {
                    "bounds": [b""],
                    "tallies": to_list_array(np.zeros(0, np.int64)),
                }
                yield pa.record_batch(
                    {
                        "rows": to_list_array(block["row"]),
                        "points": [points.tobytes()],
                        **initial_state,
                    }
                )

    state_schema = StructType.fromDDL(
        "points binary, bounds binary, tallies array<long>"
    )
    rows_field = StructField("rows", ArrayType(df.schema["row"].dataType))
    return repartition_if_small(df).mapInArrow(
        pack, StructType([rows_field, *state_schema])
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    diffs = points - centroids
    return np.einsum("...i,...i->...", diffs, diffs)


def _assign_subspace(
    points: np.ndarray, bounds: np.ndarray, history: np.ndarray
) -> PruningStats:
    """Update one subspace's assignments and `bounds` in place against the latest codebook in `history`."""
    current_round = len(history) - 1
    centroids = history[-1]
    drift = np.sqrt(_squared_distances(history, centroids))
    max_other_drift = np.where(
        np.eye(len(centroids), dtype=bool), 0, drift[:, None]
    ).max(axis=2)
    lower_drift = max_other_drift[bounds["lower_round"], bounds["code"]]
    upper = bounds["upper"] + drift[bounds["upper_round"], bounds["code"]]

    tighten_idx = np.flatnonzero(
        (upper + lower_drift) * BOUND_SAFETY_FACTOR >= bounds["lower"]
    )
    assigned_distances = np.sqrt(
        _squared_distances(points[tighten_idx], centroids[bounds["code"][tighten_idx]])
    )
    bounds["upper"][tighten_idx], bounds["upper_round"][tighten_idx] = (
        assigned_distances,
        current_round,
    )

    rescan_idx = tighten_idx[
        (assigned_distances + lower_drift[tighten_idx]) * BOUND_SAFETY_FACTOR
        >= bounds["lower"][tighten_idx]
    ]
    rescan_points = points[rescan_idx]
    row_idx = np.arange(len(rescan_idx))
    sq_distances = (
        _squared_distances(rescan_points, 0)[:, None]
        - 2 * rescan_points @ centroids.T
        + _squared_distances(centroids, 0)
    )
    nearest = sq_distances.argmin(axis=1)
    distances = np.sqrt(sq_distances)
    bounds["code"][rescan_idx], bounds["upper"][rescan_idx] = (
        nearest,
        distances[row_idx, nearest],
    )
    distances[row_idx, nearest] = math.inf
    bounds["lower"][rescan_idx], bounds["lower_round"][rescan_idx] = (
        distances.min(axis=1),
        current_round,
    )
    return PruningStats(len(points), len(tighten_idx), len(rescan_idx))


def _assign_block(
    block: pa.RecordBatch, history: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's points and updated bounds, both indexed by subspace and row, and its pruning statistics.

    Uninitialised bounds default to zero, so they overlap and force a full scan.
    """
    _, n_parts, _, subvector_dim = history.shape
    points = np.frombuffer(block["points"][0].as_buffer(), np.int32).reshape(
        -1, n_parts, subvector_dim
    )
    points = points.swapaxes(0, 1).astype(np.int64, order="C")
    stored_bounds = np.frombuffer(block["bounds"][0].as_buffer(), BOUNDS_DTYPE)
    bounds = (
        stored_bounds.reshape(n_parts, -1).copy()
        if len(stored_bounds)
        else np.zeros(points.shape[:2], BOUNDS_DTYPE)
    )
    stats = [
        _assign_subspace(*subspace)
        for subspace in zip(points, bounds, history.swapaxes(0, 1))
    ]
    return points, bounds, np.sum(stats, axis=0)


def _iter_blocks(batches: Batches) -> Batches:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _assign_blocks(history: np.ndarray, batches: Batches) -> Batches:
    """Run the assignment step on each block. `tallies` holds per-centroid sums and counts, then pruning statistics."""
    _, n_parts, n_entries, subvector_dim = history.shape
    for block in _iter_blocks(batches):
        points, bounds, stats = _assign_block(block, history)
        centroid_ids = (
            bounds["code"] + n_entries * np.arange(n_parts)[:, None]
        ).ravel()
        # Per-block sums are far below 2 ** 53, so float64 represents them exactly.
        sums = [
            np.bincount(centroid_ids, weights, n_parts * n_entries)
            for weights in (*points.reshape(-1, subvector_dim).T, None)
        ]
        tallies = to_list_array(np.append(np.transpose(sums), stats).astype(np.int64))
        yield pa.record_batch(
            [block["rows"], block["points"], [bounds.tobytes()], tallies],
            block.schema.names,
        )


def _collect_cluster_totals(blocks: DataFrame) -> list[int]:
    """Sum `tallies` across blocks and collect them. The result is about codebook-sized, or empty if there are no blocks."""
    totals_df = (
        blocks.select(posexplode("tallies"))
        .groupBy("pos")
        .agg(F.sum(col("col").cast("decimal(38, 0)")))
    )
    return [int(total) for _, total in sorted(totals_df.collect())]


def _update_centroids(
    codebooks: np.ndarray, totals: list[int]
) -> tuple[np.ndarray, PruningStats]:
    """Update each centroid to the floored mean of its assigned subvectors."""
    *tallies, n_parts, n_tightened, n_rescanned = totals
    sums, counts = np.split(
        np.array(tallies, object).reshape(*codebooks.shape[:2], -1), [-1], axis=2
    )
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
    return means.astype(np.int64), PruningStats(n_parts, n_tightened, n_rescanned)


def _encode_blocks(blocks: DataFrame, history: np.ndarray) -> DataFrame:
    def unpack(batches: Batches) -> Batches:
        for block in _iter_blocks(batches):
            points, bounds, _ = _assign_block(block, history)
            centroids = np.take_along_axis(
                history[-1], bounds["code"][:, :, None], axis=1
            )
            encoded = {
                "code": pack_rows(bounds["code"].T),
                "error": _squared_distances(points, centroids).sum(axis=0),
            }
            yield pa.record_batch({"row": block["rows"].flatten(), **encoded})

    row_field = StructField("row", blocks.schema["rows"].dataType.elementType)
    schema = StructType([row_field, *StructType.fromDDL("code binary, error long")])
    return blocks.mapInArrow(unpack, schema).select("row.*", "code", "error")
