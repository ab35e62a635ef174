"""Size checks that guard collects and broadcasts."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.errors import LimitError
from tablewright.functions.columns import column
from tablewright.runtime.reuse import cached

# Below this many bytes per core, a file scan has too few splits to keep every core busy.
SMALL_INPUT_BYTES_PER_CORE = 16 << 20
# Approximate maximum number of rows per training task.
MAX_SHARD_ROWS = 250_000
# Broadcast limit for measured tables. Spark's own threshold has to allow for inaccurate estimates.
MAX_MEASURED_BROADCAST_BYTES = 64 << 20
# Per-row overhead in a join's hash table, excluding field data.
ROW_OVERHEAD_BYTES = 32
# Model size is capped because every training or scoring task holds a full copy in memory.
MAX_MODEL_BYTES = 2 << 30
# Maximum number of columns for which pairwise statistics are held in a single process.
MAX_DENSE_WIDTH = 2_048


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows. Raise `LimitError` instead of truncating if there are more than `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise LimitError(f"more than {limit} {description}")
    return rows


def check_dense_width(width: int, alternative: str) -> None:
    """Raise `LimitError`, suggesting `alternative`, if a `width` x `width` matrix is too large for one process."""
    if width > MAX_DENSE_WIDTH:
        raise LimitError(
            f"all pairs of {width} columns do not fit into one process; use {alternative}"
        )


def collect_model_table(df: DataFrame, description: str) -> pa.Table:
    """Collect model data, such as feature names, as an Arrow table after checking it against the model size limit."""
    with cached(df):
        if measure_size_bytes(df) > MAX_MODEL_BYTES:
            raise LimitError(
                f"the {description} take more than the {MAX_MODEL_BYTES} bytes that a model may have"
            )
        return df.toArrow()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of parameters or metrics whose exact size is known to the optimiser."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate without running a job. It is far too high after joins and aggregations."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the size of `df` as the build side of a join, in a single pass."""
    row_bytes = sum(
        (_field_size_bytes(field) for field in df.schema),
        lit(ROW_OVERHEAD_BYTES).cast("long"),
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _field_size_bytes(field: StructField) -> Column | int:
    value = column(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return 8
    return coalesce(octet_length(value), lit(0)) + 8


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasts are disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether broadcasts are enabled and the measured size of `df` is small enough to broadcast."""
    threshold = get_broadcast_threshold(df.sparkSession)
    return threshold > 0 and measure_size_bytes(df) <= max(
        threshold, MAX_MEASURED_BROADCAST_BYTES
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimate_size_bytes(df) > cores * SMALL_INPUT_BYTES_PER_CORE
        or len(df.inputFiles()) >= cores
    ):
        return df
    return df.repartition(cores)


def shard_count(n_rows: int, n_fits: int = 1) -> int:
    """Return the number of tasks for each of `n_fits` concurrent fits.

    Sharding affects the trained model, so the count depends on the number of rows and not on the cluster size. It
    grows with the cube root of the row count until shards reach `MAX_SHARD_ROWS`.
    """
    return max(
        2, math.ceil(math.cbrt(n_rows) / 4 / n_fits), -(-n_rows // MAX_SHARD_ROWS)
    )


def get_num_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
