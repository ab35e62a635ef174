"""Validation of the candidate keys used for training and merging."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.operators.reshaping import union_by_name
from tablewright.operators.validation import build_key_report
from tablewright.sources.store import read_table

CANDIDATE_KEYS = {
    "claims": ["claim_id"],
    "houses": ["house_id"],
    "freight_orders": ["order_id"],
    "freight_lines": ["order_id", "product_id"],
    "flag_scores": ["claim_id", "target_name"],
}


def table_key_audit(
    spark: SparkSession,
    data_dir: str,
    keys: Mapping[str, Sequence[str]] = CANDIDATE_KEYS,
) -> DataFrame:
    """Report null and duplicate counts for each table's candidate key, and whether the key is valid."""
    return union_by_name(
        build_key_report(read_table(spark, data_dir, name), *key_cols).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key_cols in keys.items()
    )
