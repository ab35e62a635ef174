"""Prepare labelled rows for tree training: bin every non-zero feature value once and pack the rows into shards."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    transform,
    unwrap_udt,
    when,
    xxhash64,
)

from tablewright.errors import InputError
from tablewright.functions.columns import (
    ColumnOrName,
    column,
    finite_or_null,
    is_finite,
    integer_divide,
)
from tablewright.functions.randomness import DEFAULT_SEED, draw
from tablewright.models.dense_inputs import INPUTS
from tablewright.models.trees.histograms import (
    ZERO_BIN,
    EncodedRows,
    Histogram,
    GrowthRules,
)
from tablewright.models.trees.nodes import COMPARED_NODES, DenseRows, SparseRows, Tree
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import with_running_total
from tablewright.runtime.arrays import Batches
from tablewright.runtime.blocks import BLOCK_COL, cogroup_by_block, repartition_blocks
from tablewright.runtime.ragged import iter_rows, to_list_array
from tablewright.runtime.reuse import together
from tablewright.runtime.sizing import create_local_df
from tablewright.runtime.workspace import settle

# Minimum entries for a shard to justify a task, and the approximate maximum. Each row counts as one extra entry.
MIN_SHARD_ENTRIES = 100_000
MAX_SHARD_ENTRIES = 2_000_000
# Limits for multi-pass training: shards per task, and dense cells per entry for a shard to use columnar storage.
SHARDS_PER_TASK, MAX_STORED_CELLS_PER_ENTRY = 8, 3
# A total uses this many of a double's 53 significand bits, leaving headroom for rows that are counted several times.
TOTAL_BITS = 44
ROW_DTYPES = {
    "ids": np.int64,
    "draws": np.int64,
    "parts": np.int32,
    "labels": np.float64,
    "weights": np.float64,
}
SHARD_DTYPES = ROW_DTYPES | {"bounds": np.int64, "places": np.int32, "codes": np.int64}
# In columnar shards, these arrays are serialized with their dtype, and `places` holds the bin indices.
DOWNCAST_ARRAYS = ("labels", "weights", "places")


def input_lists(df: DataFrame) -> tuple[Column, Column]:
    """Return `slots` (feature indices) and `values` from `inputs`, or else the dense or sparse `features` vector."""
    if INPUTS in df.columns:
        return transform(INPUTS, lambda _, index: index).alias("slots"), col(
            INPUTS
        ).alias("values")
    vector = unwrap_udt("features")
    slots = coalesce(
        vector["indices"], transform(vector["values"], lambda _, index: index)
    )
    return slots.alias("slots"), vector["values"].alias("values")


def explode_nonzero_entries(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode the `input_lists` columns into one row of `keep_cols`, `slot` and `value` per finite, non-zero value."""
    entries = df.select(
        *keep_cols, inline(arrays_zip("slots", "values")).alias("slot", "value")
    )
    return entries.filter(is_finite("value") & (col("value") != 0))


def encode_targets(labels: np.ndarray, n_classes: int | None) -> np.ndarray:
    """Return regression labels as a single column, or class labels one-hot encoded."""
    return (
        labels[:, None] if n_classes is None else np.eye(n_classes)[labels.astype(int)]
    )


class Shard(NamedTuple):
    """One task's binned `rows` and their encoding `coded`, with each row's ID, random draw, part, label and weight.

    In a columnar shard, `ids` and `parts` are empty and `coded` holds only the codes.
    """

    ids: np.ndarray
    draws: np.ndarray
    parts: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    rows: SparseRows | DenseRows
    coded: EncodedRows

    @classmethod
    def read(cls, block: pa.StructScalar) -> Shard:
        """Deserialize a row of `BinnedRows.shards` without copying its buffers."""
        buffers = {name: block[name].as_buffer() for name in SHARD_DTYPES}
        if buffers["bounds"].size:
            arrays = [
                np.frombuffer(buffers[name], dtype)
                for name, dtype in SHARD_DTYPES.items()
            ]
            encoded = EncodedRows(*arrays[len(ROW_DTYPES) :])
            return cls(*arrays[: len(ROW_DTYPES)], encoded.indexed(), encoded)
        draws, codes, empty = (
            np.frombuffer(buffers[name], np.int64)
            for name in ("draws", "codes", "bounds")
        )
        labels, weights, bins = (
            pa.ipc.read_tensor(buffers[name]).to_numpy() for name in DOWNCAST_ARRAYS
        )
        rows = DenseRows(len(draws), len(bins) // len(draws), bins)
        return cls(
            empty, draws, empty, labels, weights, rows, EncodedRows(empty, empty, codes)
        )

    def leaves(self, tree: Tree, row_indices: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf of every row, or of `row_indices`. Sparse rows densify the features a small tree uses."""
        is_small_subset = (
            row_indices is not None and 3 * len(row_indices) < self.rows.n_rows
        )
        if (
            is_small_subset
            or isinstance(self.rows, DenseRows)
            or not 1 < len(tree.left) <= COMPARED_NODES
        ):
            return tree.leaves(self.rows, row_indices)
        used_slots, remapped_slots = np.unique(tree.slot, return_inverse=True)
        return tree._replace(slot=remapped_slots).leaves(
            self.coded.columns(used_slots), row_indices
        )

    def histogram(
        self,
        rules: GrowthRules,
        row_indices: np.ndarray,
        nodes: np.ndarray,
        stats: np.ndarray,
    ) -> Histogram:
        """Build the histogram of the rows at `row_indices`, given each row's node and statistics."""
        if len(self.coded.bounds):
            return Histogram.of(
                rules.visible(self.coded.take(row_indices)), nodes, stats
            )
        codes = self.coded.codes[rules.sees(self.coded.codes)]
        return Histogram.of_columns(self.rows, codes, row_indices, nodes, stats)


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data: checkpointed `shards`, and `bins` as rows of `slot, bin, low, high` with zero in bin 0.

    `center` is the mean label or the class priors. `units` are the quantization steps that keep statistic sums exact.
    """

    shards: DataFrame
    bins: DataFrame
    n_classes: int | None
    center: np.ndarray
    units: tuple[float, float]
    n_shards: int
    n_entries: int
    n_bins: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: ColumnOrName,
        label: ColumnOrName,
        n_classes: int | None = None,
        weight: ColumnOrName | None = None,
        part: ColumnOrName | None = None,
        max_bins: int = 64,
        scores: Column | None = None,
    ) -> BinnedRows:
        """Bin the `inputs` or `features` of the labelled rows. A label is a numeric target or a class index.

        Each bin holds about 1 / `max_bins` of all rows, so a rare term gets one bin and no feature is ever dropped.
        Rows with a negative `part` are held out for testing and do not affect the bin edges. `scores` come from
        earlier trees, which were trained on different bins and must therefore be applied to the raw values.
        """
        if not 1 < max_bins < ZERO_BIN - 1:
            raise InputError(f"max_bins must be from 2 to {ZERO_BIN - 2}")
        row_columns = {
            "ids": monotonically_increasing_id(),
            "draws": draw(key, DEFAULT_SEED, "trees"),
            "parts": lit(0) if part is None else column(part).cast("int"),
            "labels": finite_or_null(label),
            "weights": lit(1.0) if weight is None else column(weight).cast("double"),
            "scores": F.array().cast("array<double>") if scores is None else scores,
        }
        rows_df = df.select(
            *(expr.alias(name) for name, expr in row_columns.items()), *input_lists(df)
        )
        rows_df = settle(rows_df.dropna(subset=list(ROW_DTYPES)))
        train_df = rows_df.filter(col("parts") >= 0)
        n_rows, n_entries, center, units = _summarize_rows(rows_df, n_classes)
        bins = settle(_fit_bins(explode_nonzero_entries(train_df), n_rows, max_bins))

        n_useful_tasks = min(
            _get_parallelism(df), n_entries * len(center) // MIN_SHARD_ENTRIES
        )
        n_shards = max(2, n_useful_tasks, math.ceil(n_entries / MAX_SHARD_ENTRIES))
        shards, n_bins = together(
            df.sparkSession, lambda: _build_shards(rows_df, bins, n_shards), bins.count
        )
        return cls(shards, bins, n_classes, center, units, n_shards, n_entries, n_bins)

    def for_many_passes(self, columnar: bool) -> BinnedRows:
        """Repartition into fewer tasks, which `n_shards` then counts. If `columnar`, store dense shards by column."""

        def compact(batches: Batches) -> Batches:
            for block in iter_rows(batches):
                yield pa.RecordBatch.from_pylist(
                    [
                        block.as_py()
                        | (_to_columnar(Shard.read(block)) if columnar else {})
                    ]
                )

        shards = self.shards.mapInArrow(compact, self.shards.schema)
        n_cores = _get_parallelism(self.shards)
        n_tasks = min(
            self.n_shards,
            n_cores * math.ceil(self.n_shards / n_cores / SHARDS_PER_TASK),
        )
        if n_tasks < self.n_shards:
            shards = repartition_blocks(shards, n_tasks).select(*shards.columns)
        return replace(self, shards=settle(shards), n_shards=n_tasks)

    def with_requests(self, requests: DataFrame) -> DataFrame:
        """Attach to each shard its `tree, ids` requests as the array columns `asking_trees` and `asked_ids`."""

        def attach_requests(shard: pa.Table, shard_requests: pa.Table) -> pa.Table:
            trees, ids = (
                to_list_array(shard_requests[name].to_numpy())
                for name in ("tree", "ids")
            )
            return (
                shard.select(list(SHARD_DTYPES))
                .append_column("asking_trees", trees)
                .append_column("asked_ids", ids)
            )

        shard_schema = ", ".join(f"{name} binary" for name in SHARD_DTYPES)
        schema = f"{shard_schema}, asking_trees array<long>, asked_ids array<long>"
        keyed_requests = requests.select("tree", "ids", _shard_id_column(self.n_shards))
        return cogroup_by_block(
            self.shards, keyed_requests, self.n_shards
        ).applyInArrow(attach_requests, schema)

    def in_raw_values(self, trees: Sequence[Tree]) -> list[Tree]:
        """Convert the thresholds of trees trained on these bins from bin indices to the bins' upper edges."""
        splits_by_tree = [
            list(zip(tree.slot.tolist(), tree.threshold.astype(int).tolist()))
            for tree in trees
        ]
        used_bins = create_local_df(
            self.bins.sparkSession, set().union(*splits_by_tree), "slot int, bin int"
        )
        edges = {
            (row.slot, row.bin): row.high
            for row in self.bins.join(used_bins, ["slot", "bin"]).collect()
        }
        thresholds = (
            np.array([edges.get(split, 0.0) for split in splits])
            for splits in splits_by_tree
        )
        return [
            tree._replace(threshold=tree_thresholds)
            for tree, tree_thresholds in zip(trees, thresholds)
        ]


def _get_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _downcast_and_serialize(values: np.ndarray) -> bytes:
    """Serialize the values as an Arrow tensor, downcasting to int8 when that is lossless."""
    downcast = values.clip(-128, 127).astype(np.int8)
    sink = pa.BufferOutputStream()
    pa.ipc.write_tensor(
        pa.Tensor.from_numpy(downcast if np.array_equal(downcast, values) else values),
        sink,
    )
    return sink.getvalue().to_pybytes()


def _to_columnar(shard: Shard) -> dict[str, bytes]:
    """Return the fields to overwrite for columnar storage, or an empty dict if the shard is too sparse."""
    rows = shard.rows
    if not isinstance(rows, DenseRows) or len(
        rows.values
    ) > MAX_STORED_CELLS_PER_ENTRY * len(shard.coded.places):
        return {}
    serialized = zip(
        DOWNCAST_ARRAYS,
        map(_downcast_and_serialize, (shard.labels, shard.weights, rows.values)),
    )
    return dict.fromkeys(("ids", "parts", "bounds"), b"") | dict(serialized)


def _summarize_rows(
    df: DataFrame, n_classes: int | None
) -> tuple[int, int, np.ndarray, tuple[float, float]]:
    """Return the training row count, the total entry count, and the `center` and `units` of `BinnedRows`."""
    label = col("labels")
    weight = when(col("parts") >= 0, col("weights"))
    targets = (
        [label]
        if n_classes is None
        else [(label == index).cast("double") for index in range(n_classes)]
    )
    n_rows, n_entries, total_weight, label_stddev, rmse, *target_sums = df.agg(
        count(weight),
        count("*") + F.sum(greatest(size("slots"), lit(0))),
        F.sum(weight),
        stddev_pop(when(weight > 0, label)),
        sqrt(avg((label - get("scores", 0)) ** 2)),
        *(F.sum(weight * target) for target in targets),
    ).first()
    if not total_weight:
        raise InputError("there are no labelled rows to train on")
    # Round to float32: summation order affects the last digits, and a rerun must start from exactly the same value.
    center = (np.array(target_sums) / total_weight).astype(np.float32).astype(float)
    gradient_scale = (
        1.0
        if n_classes
        else rmse
        or label_stddev + abs(target_sums[0] / total_weight - center[0])
        or 1.0
    )
    units = tuple(
        2.0 ** (math.ceil(math.log2(total_weight * scale)) - TOTAL_BITS)
        for scale in (1, gradient_scale)
    )
    return n_rows, n_entries, center, units


def _fit_bins(entries: DataFrame, n_rows: int, max_bins: int) -> DataFrame:
    """Fit right-closed quantile bins over the real line from exact running counts of each feature's non-zero values."""
    counts = with_running_total(
        entries.groupBy("slot", "value").count(), ["value"], "count", ["slot"]
    )
    quantile_bucket = integer_divide(col("before") * max_bins, n_rows)
    upper_edges = counts.groupBy("slot", col("value") > 0, quantile_bucket).agg(
        F.max("value").alias("high")
    )
    edges = sort_array(concat(collect_list("high"), lit([0.0, math.inf]))).alias(
        "edges"
    )
    exploded_edges = (
        upper_edges.groupBy("slot")
        .agg(edges)
        .select("*", posexplode("edges").alias("place", "high"))
    )
    return exploded_edges.select(
        "slot",
        (col("place") + 1 - array_position("edges", 0.0)).cast("int").alias("bin"),
        coalesce(get("edges", col("place") - 1), lit(-math.inf)).alias("low"),
        "high",
    )


def _shard_id_column(n_shards: int) -> Column:
    return pmod(xxhash64("ids"), lit(n_shards)).alias(BLOCK_COL)


def _build_shards(df: DataFrame, bins: DataFrame, n_shards: int) -> DataFrame:
    def serialize_shard(shard_rows: pa.Table, entries: pa.Table) -> pa.Table:
        shard_rows = shard_rows.sort_by("ids")
        keys = (
            np.searchsorted(shard_rows["ids"], entries["ids"]) << 32
            | entries["slot"].to_numpy()
        )
        order = np.argsort(keys)
        encoded = EncodedRows.of(
            SparseRows(len(shard_rows), keys[order], entries["bin"].to_numpy()[order])
        )
        arrays = [*(shard_rows[name].to_numpy() for name in ROW_DTYPES), *encoded]
        serialized = {
            name: [array.tobytes()] for name, array in zip(SHARD_DTYPES, arrays)
        }
        scores = pc.list_flatten(shard_rows["scores"]).to_numpy().tobytes()
        return pa.table(
            {BLOCK_COL: shard_rows[BLOCK_COL][:1], **serialized, "scores": [scores]}
        )

    binned = lookup_join(
        explode_nonzero_entries(df, "ids"), bins, "slot", "inner"
    ).filter("low < value and value <= high")
    shard_id = _shard_id_column(n_shards)
    dfs = df.select(shard_id, *ROW_DTYPES, "scores"), binned.select(
        shard_id, "ids", "slot", col("bin").cast("short")
    )
    schema = f"{BLOCK_COL} long" + "".join(
        f", {name} binary" for name in (*SHARD_DTYPES, "scores")
    )
    return settle(
        cogroup_by_block(*dfs, n_shards).applyInArrow(serialize_shard, schema)
    )
