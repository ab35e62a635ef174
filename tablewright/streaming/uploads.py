"""Score uploaded files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, struct, when
from pyspark.sql.streaming import StreamingQuery

from tablewright.service.scoring import refusals
from tablewright.service.table_model import TableModel
from tablewright.sources.store import read_parquet
from tablewright.sources.uploads import OK, parse_uploads, typed_field, with_status
from tablewright.streaming.queries import AVAILABLE_NOW, Trigger, append_to_table


def start_upload_scoring(
    uploads: DataFrame,
    model_name: str,
    home: str,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append the scored records of accepted uploads, and one row per rejected upload, to the `outcomes` table.

    Writing both to one table, partitioned by status, means each file is parsed only once. The registered model is
    loaded at startup, and scoring is stateless.
    """
    model = TableModel.load(uploads.sparkSession, home, model_name)
    matches_model = col("model_name") == model_name
    # Reject uploads for other models without parsing their contents.
    parsed = parse_uploads(
        uploads.withColumn("file_bytes", when(matches_model, col("file_bytes")))
    )
    parsed = with_status(parsed, model.layout, model.key, model.optional_columns)
    parsed = parsed.withColumn(
        "upload_status", when(matches_model, col("status")).otherwise("other_model")
    )
    accepted_records = when(col("upload_status") == OK, col("records"))
    outcomes = parsed.select(
        "*", posexplode_outer(accepted_records).alias("_index", "fields")
    ).select(
        "upload_status",
        struct("missing_columns", "extra_columns").alias("upload_faults"),
        "upload_id",
        (col("_index") + 1).alias("record_no"),
        *(typed_field(field).alias(field.name) for field in model.reading_layout),
    )
    return [
        append_to_table(
            model.predict(outcomes), output_dir, "outcomes", trigger, ["upload_status"]
        )
    ]


def read_streamed_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scored records from all committed micro-batches, in the same format as batch scoring."""
    outcomes = read_parquet(spark, f"{output_dir}/outcomes")
    return outcomes.filter(col("upload_status") == OK).drop(
        "upload_status", "upload_faults"
    )


def read_rejected_uploads(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rejected uploads and their rejection reasons from all committed micro-batches."""
    outcomes = read_parquet(spark, f"{output_dir}/outcomes")
    return refusals(
        outcomes.select(
            "upload_id", col("upload_status").alias("status"), "upload_faults.*"
        )
    )
