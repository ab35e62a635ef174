"""Monitor model accuracy by trade and confidence band from a stream of scores."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.confidence import (
    count_by_band,
    accuracy_percent,
    invalid_score_reason,
    with_prediction_outcomes,
)
from tablewright.plans.claims.tables import DECILE_LABELS, KEY_COL
from tablewright.runtime.sizing import get_num_partitions
from tablewright.runtime.workspace import resolve_output_dir
from tablewright.sources.store import load_table, save_table
from tablewright.streaming.queries import (
    AVAILABLE_NOW,
    Trigger,
    start_foreach_batch,
    state_settings,
)


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit shuffle skew, as streaming `dropDuplicates` has no partial aggregation."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def write_bucketed_trades(claims: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Write and return a claim-to-trade lookup table, bucketed by claim ID so joins shuffle only the other side."""
    spark = claims.sparkSession
    table_name = f"trades_{uuid.uuid4().hex}"
    n_buckets = n_buckets or get_num_partitions(spark)
    writer = (
        claims.select(KEY_COL, "display_name")
        .repartition(n_buckets, KEY_COL)
        .write.bucketBy(n_buckets, KEY_COL)
        .sortBy(KEY_COL)
    )
    writer.saveAsTable(
        table_name, "parquet", path=resolve_output_dir(spark, None, "trades")
    )
    return spark.table(table_name)


def start_band_monitor(
    scores: DataFrame,
    claims: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Maintain the `bands` table from a stream of amount-bin scores joined to the static claims table.

    Duplicates must be dropped however late they arrive, so every scored claim ID stays in state. This state is
    unbounded, so it is stored on disk in `state_partitions` partitions (default: the session's shuffle partitions).
    """
    outcomes = with_prediction_outcomes(
        scores.filter(invalid_score_reason(DECILE_LABELS).isNull()), DECILE_LABELS
    ).select(KEY_COL, "band", "bin_distance")
    deduplicated = outcomes.mapInArrow(
        _deduplicate_within_partition, outcomes.schema
    ).dropDuplicates([KEY_COL])
    enriched = deduplicated.join(
        write_bucketed_trades(claims, state_partitions), KEY_COL, "left"
    )
    counts = count_by_band(
        enriched.fillna({"display_name": "unknown"}), ["display_name"]
    )
    bands = counts.withColumn("accuracy", accuracy_percent())

    def write_snapshot(snapshot_df: DataFrame) -> None:
        save_table(snapshot_df, f"{output_dir}/bands")

    with state_settings(scores.sparkSession, state_partitions, on_disk=True):
        return [
            start_foreach_batch(
                bands, output_dir, "bands", trigger, write_snapshot, mode="complete"
            )
        ]


def read_monitored_bands(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the confidence band metrics as of the last completed micro-batch."""
    return load_table(spark, f"{output_dir}/bands")
