"""Preprocessing jobs for house sales: cleaning, encoding, scaling and splitting."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import day, lit, month, year

from tablewright.functions.columns import constant
from tablewright.functions.dates import age_days, parse_mixed_date
from tablewright.functions.randomness import DEFAULT_SEED
from tablewright.operators.cleaning import (
    drop_sparse_columns,
    fill_constants,
    non_finite_as_null,
)
from tablewright.operators.encoding import FeatureLayout
from tablewright.operators.scaling import scale, compute_scaling_statistics
from tablewright.operators.splitting import SPLIT, TRAIN, holdout_without_duplicates
from tablewright.plans.houses.tables import (
    CATEGORICAL_COLS,
    KEY_COL,
    MEASURE_COLS,
    PRICE_COL,
    SALE_DATE_COL,
    read_houses,
    read_split_houses,
)
from tablewright.runtime.workspace import resolve_output_dir
from tablewright.sources.store import save_table

# Defaults for nulls with a known meaning: typical frontage, no basement, no fireplace and no garage.
FILL_VALUES = {
    "lot_frontage": 60,
    "bsmt_qual": "NB",
    "fireplace_qu": "NF",
    "garage_type": "NG",
}
HOLDOUT_FRACTION = 0.043
AS_OF_DATE = datetime.date(2019, 1, 1)


def houses_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop sparse columns, fill nulls that have known defaults, drop rows still incomplete, and write `prepared`."""
    output_dir = resolve_output_dir(spark, output_dir, "houses_prepare")
    houses = non_finite_as_null(read_houses(spark, data_dir))
    pruned_df, dropped_cols = drop_sparse_columns(houses)
    prepared_df = save_table(
        fill_constants(pruned_df, FILL_VALUES).dropna(), f"{output_dir}/prepared"
    )
    null_cols = {
        name: lit(None).cast(houses.schema[name].dataType) for name in dropped_cols
    }
    return prepared_df.withColumns(null_cols).select(
        KEY_COL,
        *FILL_VALUES,
        PRICE_COL,
        constant(dropped_cols, "array<string>").alias("dropped_columns"),
    )


def house_date_features(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF_DATE
) -> DataFrame:
    """Parse mixed-format sale dates and derive the year, month, day and age in days."""
    return (
        read_houses(spark, data_dir)
        .select(KEY_COL, parse_mixed_date(SALE_DATE_COL).alias("sold"))
        .select(
            KEY_COL,
            year("sold").alias("sale_year"),
            month("sold").alias("sale_month"),
            day("sold").alias("sale_day"),
            age_days("sold", as_of).alias("age_days"),
        )
    )


def houses_scale_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the measure columns of all houses using training set statistics only. Writes these to `statistics`."""
    output_dir = resolve_output_dir(spark, output_dir, "houses_scale_features")
    statistics = compute_scaling_statistics(
        read_split_houses(spark, data_dir, TRAIN), MEASURE_COLS
    )
    return scale(
        read_houses(spark, data_dir),
        KEY_COL,
        MEASURE_COLS,
        save_table(statistics, f"{output_dir}/statistics"),
    )


def houses_one_hot_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical columns, write `encoded` and `layout`, and decode from those outputs alone."""
    output_dir = resolve_output_dir(spark, output_dir, "houses_one_hot_decode")
    houses = read_houses(spark, data_dir)
    layout = FeatureLayout.fit(houses, [], CATEGORICAL_COLS).save(
        f"{output_dir}/layout"
    )
    encoded_df = save_table(
        layout.encode(houses).select(KEY_COL, "slots"), f"{output_dir}/encoded"
    )
    return (
        FeatureLayout.load(spark, f"{output_dir}/layout")
        .decode(encoded_df)
        .select(KEY_COL, *CATEGORICAL_COLS)
    )


def houses_holdout_without_copies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create a random holdout without leaking duplicate listings into training. Writes `sets` with all columns."""
    output_dir = resolve_output_dir(spark, output_dir, "houses_holdout_without_copies")
    split_df = holdout_without_duplicates(
        read_houses(spark, data_dir), KEY_COL, HOLDOUT_FRACTION, seed
    )
    return save_table(split_df, f"{output_dir}/sets", partition_by=[SPLIT]).select(
        KEY_COL, "copy_group", SPLIT
    )
