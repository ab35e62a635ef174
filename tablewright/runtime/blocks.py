"""Block-wise processing for models stored as DataFrames: each block is joined only to the model rows it needs.

Each key is looked up once per block, however many rows reference it, and no process holds the full model in memory.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tablewright.functions.columns import integer_divide
from tablewright.runtime.arrays import Batches
from tablewright.runtime.ragged import pack_rows, find_run_offsets, unpack_rows
from tablewright.runtime.sizing import get_num_partitions
from tablewright.runtime.workspace import settle

BLOCK_COL = "block"
# A prime stride spreads both the blocks within a partition and the first blocks of all partitions across tasks.
BLOCK_STRIDE = 1_000_003
PARTIAL_VECTOR_SCHEMA = f"id long, {BLOCK_COL} long, vector binary"


def assign_blocks(df: DataFrame, rows_per_block: int) -> DataFrame:
    """Assign a `block` ID to each group of consecutive rows without a shuffle, and checkpoint the result."""
    partition_id = spark_partition_id().cast("long")
    row_index = monotonically_increasing_id() - shiftleft(partition_id, 33)
    return settle(
        df.withColumn(
            BLOCK_COL,
            integer_divide(row_index, rows_per_block) * BLOCK_STRIDE + partition_id,
        )
    )


def repartition_blocks(df: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition blocks round-robin, unless already assigned to tasks. Hash partitioning would skew the load."""
    if "_task" in df.columns:
        return df
    assigned = df.withColumns(
        {
            BLOCK_COL: col(BLOCK_COL).cast("long"),
            "_task": pmod(BLOCK_COL, lit(n_tasks)).cast("int"),
        }
    )
    return assigned.repartitionById(n_tasks, "_task")


def by_block(df: DataFrame, n_tasks: int, *keys: str) -> GroupedData:
    """Group rows by `block` and any additional keys."""
    return repartition_blocks(df, n_tasks).groupBy("_task", BLOCK_COL, *keys)


def cogroup_by_block(
    left: DataFrame, right: DataFrame, n_tasks: int
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by `block`. Columns are re-aliased so that Spark accepts inputs with shared lineage."""
    left, right = (
        by_block(side.toDF(*side.columns), n_tasks) for side in (left, right)
    )
    return left.cogroup(right)


def apply_to_blocks(
    blocks: DataFrame,
    needs: DataFrame,
    model: DataFrame,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply `function(rows, model_rows)` to each `block`.

    `needs` holds each block's distinct join keys, using the key columns of `model`.
    """
    n_tasks = n_tasks or get_num_partitions(blocks.sparkSession)
    model_rows = needs.join(model.hint("merge"), needs.drop(BLOCK_COL).columns)
    return cogroup_by_block(blocks, model_rows, n_tasks).applyInArrow(function, schema)


def lookup_vectors(
    ids: pa.Array, model_rows: pa.Table, dtype: np.dtype, width: int
) -> np.ndarray:
    """Look up and unpack the `vector` for each of `ids`, returning zeros for IDs missing from `model_rows`."""
    indices = (
        pc.index_in(ids, model_rows["id"].combine_chunks(), skip_nulls=True)
        .fill_null(len(model_rows))
        .to_numpy()
    )
    return np.vstack(
        [unpack_rows(model_rows["vector"], dtype, width), np.zeros(width, dtype)]
    )[indices]


def sum_vectors(partial_vectors: DataFrame, dtype: np.dtype, width: int) -> DataFrame:
    """Sum the packed vectors in `PARTIAL_VECTOR_SCHEMA` rows by ID, returning `id, vector`.

    Each ID's vectors are streamed in block order, which bounds memory use and keeps floating-point sums deterministic.
    """

    def sum_partition(batches: Batches) -> Batches:
        carryover = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*carryover, batch])
            starts = find_run_offsets(rows["id"].to_numpy(zero_copy_only=False))[:-1]
            sums = np.add.reduceat(
                unpack_rows(rows["vector"], dtype, width), starts, dtype=dtype
            )
            summed = pa.record_batch(
                [rows["id"].take(starts), pack_rows(sums)], batch.schema
            )
            carryover = [summed.slice(len(summed) - 1)]
            yield summed.slice(0, len(summed) - 1)
        yield from carryover

    sorted_df = (
        partial_vectors.repartition("id")
        .sortWithinPartitions("id", BLOCK_COL)
        .select("id", "vector")
    )
    return sorted_df.mapInArrow(sum_partition, sorted_df.schema)
