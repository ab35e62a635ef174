"""Readers and column groups for the house tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.explain.importance import explode_attributions
from tablewright.operators.splitting import SPLIT, in_split
from tablewright.sources.store import read_table

KEY_COL = "house_id"
PRICE_COL = "sale_price"
ZONING_COL = "ms_zoning"
SALE_DATE_COL = "sale_date"
# A categorical code, although it is stored as a number.
BUILDING_CODE_COL = "ms_sub_class"

MEASURE_COLS = [
    "lot_frontage",
    "lot_area",
    "overall_qual",
    "overall_cond",
    "year_built",
    "total_bsmt_sf",
    "first_flr_sf",
    "gr_liv_area",
    "tot_rms_abv_grd",
    "bedroom_abv_gr",
    "kitchen_abv_gr",
    "garage_cars",
    "garage_area",
    "misc_val",
]
NUMERIC_FEATURES = [*MEASURE_COLS, "central_air"]
CATEGORICAL_COLS = [
    BUILDING_CODE_COL,
    ZONING_COL,
    "alley",
    "neighborhood",
    "bsmt_qual",
    "kitchen_qual",
    "fireplace_qu",
    "garage_type",
    "pool_qc",
    "fence",
    "sale_condition",
]


def read_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the house sales table, which has one row per `house_id`."""
    return read_table(spark, data_dir, "houses")


def read_split_houses(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read houses in the given splits, joined to their deduplicated `split_name` from `house_scores`."""
    assignments = (
        read_table(spark, data_dir, "house_scores")
        .filter(in_split(*splits))
        .select(KEY_COL, SPLIT)
        .distinct()
    )
    return read_houses(spark, data_dir).join(assignments, KEY_COL)


def read_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the external price model's feature attributions as `house_id, predicted_price, feature, weight`."""
    return explode_attributions(
        read_table(spark, data_dir, "house_scores"), KEY_COL, ["predicted_price"]
    )
