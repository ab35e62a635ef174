"""Pack a few megabytes of whole documents into one row (a bundle), for operators that make multiple passes over them.

Bundles are compressed, so storing or shuffling one costs about a third of its raw text size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from tablewright.runtime.arrays import Batches
from tablewright.runtime.ragged import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_list_array,
    split_text_batches,
)

BUNDLE_COLUMNS = ["bundle", "ids", "lengths", "packed"]
BUNDLE_SCHEMA = "bundle long, ids array<long>, lengths array<long>, packed binary"
ROW_BITS = 33
CODEC = "zstd"


def slices_with_row_ids(
    batches: Batches, max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each `split_text_batches` slice with its first row ID. Row IDs are unique across all tasks of a stage."""
    row_id = TaskContext.get().partitionId() << ROW_BITS
    for batch in split_text_batches(batches, max_bytes):
        yield row_id, batch
        row_id += len(batch)


def pack_bundle(first_row_id: int, batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Pack a batch of `(id, text)` rows into the columns of one bundle, using `first_row_id` as the bundle ID."""
    data, offsets = get_bytes_and_offsets(batch["text"])
    return {
        "bundle": pa.array([first_row_id], pa.int64()),
        "ids": to_list_array(batch["id"]),
        "lengths": to_list_array(np.diff(offsets)),
        "packed": pa.array(
            [pa.Codec(CODEC, 3).compress(data, asbytes=True)], pa.binary()
        ),
    }


def unpack_bundle(bundle: pa.StructScalar) -> pa.Array:
    """Decompress a bundle and return its texts."""
    offsets = lengths_to_offsets(bundle["lengths"].values.to_numpy())
    data = pa.decompress(bundle["packed"].as_buffer(), int(offsets[-1]), CODEC)
    return to_binary_array(np.frombuffer(data, np.uint8), offsets).view(pa.string())
