"""Streaming helpers: a Parquet file source, state store settings and two checkpointed sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.sources.files import exists, write_json
from tablewright.sources.store import SCHEMA_FILE

Trigger = Mapping[str, Any]

# Process all available data, then stop. Use `{"processingTime": "1 minute"}` for a long-running job instead.
AVAILABLE_NOW: Trigger = {"availableNow": True}
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


@contextmanager
def state_settings(
    spark: SparkSession, n_partitions: int | None, on_disk: bool = False
) -> Iterator[None]:
    """Configure the state store for queries started in this context. Both settings are fixed on a query's first run."""
    overrides = {}
    if n_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(n_partitions)
    if on_disk:
        overrides["spark.sql.streaming.stateStore.providerClass"] = (
            ROCKSDB_STATE_STORE_PROVIDER
        )
        overrides[
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = "true"
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_to_table(
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    trigger: Trigger,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics. `read_parquet` reads only committed batches."""
    table_path = f"{output_dir}/{name}"
    if not exists(stream_df.sparkSession, f"{table_path}/{SCHEMA_FILE}"):
        write_json(
            stream_df.sparkSession,
            f"{table_path}/{SCHEMA_FILE}",
            stream_df.schema.jsonValue(),
        )
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .trigger(**trigger)
    )
    return writer.start(
        table_path, checkpointLocation=f"{output_dir}/checkpoints/{name}"
    )


def start_foreach_batch(
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    trigger: Trigger,
    batch_fn: Callable[[DataFrame], Any],
    mode: str = "append",
) -> StreamingQuery:
    """Call `batch_fn` on each micro-batch. It must be idempotent, because a restart may replay the last batch."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_fn(batch_df)

    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{output_dir}/checkpoints/{name}")


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others before propagating its error."""
    try:
        while pending := [
            query for query in queries if query.isActive or query.exception()
        ]:
            for query in pending:
                query.awaitTermination(1)
    finally:
        for query in queries:
            query.stop()
