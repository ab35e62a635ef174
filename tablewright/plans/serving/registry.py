"""Jobs that update the model registry from its request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, max_by, pmod, struct, when

from tablewright.runtime.reuse import run_concurrently
from tablewright.runtime.workspace import resolve_output_dir
from tablewright.service.registry import (
    ModelRegistry,
    invalid_requests,
    request_validation_error,
)
from tablewright.sources.store import read_table, save_table


def registry_apply_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all saves, renames and deletes into the stored `registry`, and write invalid requests to `quarantine`."""
    base_dir = resolve_output_dir(spark, output_dir, "registry_apply_requests")
    requests = read_table(spark, data_dir, "registry_requests")
    registry = ModelRegistry(spark, f"{base_dir}/registry")
    save_table(invalid_requests(requests), f"{base_dir}/quarantine")
    registry.apply(requests)
    return registry.entries()


def registry_as_of(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """As-of join each request to the preceding registry entry for its model name, and derive its `outcome`.

    `changes_target` flags a save that replaced a model with a different target column, which changes what is
    predicted for consumers that score by that model name.
    """
    requests = read_table(spark, data_dir, "registry_requests")
    registry = ModelRegistry(
        spark, f"{resolve_output_dir(spark, output_dir, 'registry_as_of')}/registry"
    )
    registry.apply(requests)
    request_cols = ["request_id", "requested_at", "model_name"]
    projected = requests.select(
        *request_cols,
        "request_kind",
        "new_name",
        "target_column",
        request_validation_error().alias("fault"),
    )
    has_entry = col("entry").isNotNull()
    outcome = (
        when(col("fault").isNotNull(), "invalid")
        .when(
            col("request_kind") == "delete",
            when(has_entry, "deleted").otherwise("nothing_to_delete"),
        )
        .when(col("new_name") != col("model_name"), "renamed")
        .otherwise(when(has_entry, "replaced").otherwise("created"))
    )
    return registry.as_of(
        projected, "requested_at", before_request="request_id"
    ).select(
        *request_cols,
        col("entry.request_id").alias("entry_request_id"),
        col("entry.target_column").alias("entry_target_column"),
        outcome.alias("outcome"),
        (
            (outcome == "replaced")
            & (col("target_column") != col("entry.target_column"))
        ).alias("changes_target"),
    )


def registry_concurrent_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_sessions: int = 4,
    n_batches: int = 12,
) -> DataFrame:
    """Commit request batches from concurrent sessions that share only the stored `registry`.

    Returns each model name's save and delete counts from the registry history, its latest request and current entry.
    """
    registry_dir = f"{resolve_output_dir(spark, output_dir, 'registry_concurrent_sessions')}/registry"

    def run_session(session_index: int) -> None:
        session = spark.newSession()
        requests = read_table(session, data_dir, "registry_requests")
        registry = ModelRegistry(session, registry_dir)
        for batch in range(session_index, n_batches, n_sessions):
            registry.apply(requests.filter(pmod("request_id", lit(n_batches)) == batch))

    run_concurrently(spark, run_session, range(n_sessions), parallelism=n_sessions)
    registry = ModelRegistry(spark, registry_dir)
    is_delete = col("is_deleted")
    history_stats = (
        registry.history()
        .groupBy("model_name")
        .agg(
            count_if(~is_delete).alias("n_saves"),
            count_if(is_delete).alias("n_deletes"),
            max_by("request_id", struct("requested_at", "request_id")).alias(
                "request_id"
            ),
        )
    )
    entries = registry.entries().select(
        "model_name", lit(True).alias("is_registered"), "model_type", "target_column"
    )
    summary = history_stats.join(entries, "model_name", "left").fillna(
        {"is_registered": False}
    )
    return summary.withColumn("n_commits", lit(registry.n_commits()))
