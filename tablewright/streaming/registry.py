"""Update the model registry from a stream of requests that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.service.registry import ModelRegistry, invalid_requests
from tablewright.streaming.queries import (
    AVAILABLE_NOW,
    Trigger,
    append_to_table,
    start_foreach_batch,
)


def start_registry_updates(
    requests: DataFrame, home: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Merge each micro-batch into `registry` and append invalid requests, with the reason, to `invalid_requests`.

    The registry stores the latest change for each model name, so the stream is stateless and needs no watermark.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        ModelRegistry(batch_df.sparkSession, f"{home}/registry").apply(batch_df)

    return [
        start_foreach_batch(requests, home, "registry", trigger, merge_batch),
        append_to_table(invalid_requests(requests), home, "invalid_requests", trigger),
    ]
