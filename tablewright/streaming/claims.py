"""Streaming ingestion of claims, partitioned by loss month, with running monthly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.columns import finite_or_null
from tablewright.plans.claims.tables import AMOUNT_COL, MONTH_COL
from tablewright.sources.store import load_table, save_table
from tablewright.streaming.queries import (
    AVAILABLE_NOW,
    Trigger,
    append_to_table,
    start_foreach_batch,
    state_settings,
)

# Claims are partially aggregated by month before the shuffle, so a few partitions are enough for any volume.
STATE_PARTITIONS = 4


def start_claim_ingestion(
    claims: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append every claim to `claims`, partitioned by `loss_month`, and keep `monthly_totals` up to date.

    Claims can arrive months late and must still be counted, so there is no watermark. The state is one row per month.
    """
    claims_by_month = claims.withColumn(
        "loss_month", coalesce(col(MONTH_COL).cast("string"), lit("unknown"))
    )
    amount = finite_or_null(AMOUNT_COL)
    totals = claims_by_month.groupBy("loss_month").agg(
        count("*").alias("n_claims"),
        count_if(amount != 0).alias("n_nonzero"),
        count_if(col("started_flag") == 1).alias("n_started"),
        F.sum(amount).alias("total_estimate"),
        F.max(amount).alias("max_estimate"),
    )

    def save_totals(batch_df: DataFrame) -> None:
        save_table(batch_df, f"{output_dir}/monthly_totals")

    query = append_to_table(
        claims_by_month, output_dir, "claims", trigger, partition_by=["loss_month"]
    )
    with state_settings(claims.sparkSession, STATE_PARTITIONS):
        return [
            query,
            start_foreach_batch(
                totals,
                output_dir,
                "monthly_totals",
                trigger,
                save_totals,
                mode="complete",
            ),
        ]


def monthly_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the monthly totals as of the last completed micro-batch."""
    return load_table(spark, f"{output_dir}/monthly_totals")
