"""Distribution, correlation and outlier profiling for the numeric house columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from tablewright.operators.correlations import (
    flag_correlated_features,
    compute_pairwise_trends,
)
from tablewright.operators.distributions import (
    estimate_density,
    drop_outliers,
    compute_histograms,
    find_iqr_outliers,
)
from tablewright.operators.profiling import condition_counts
from tablewright.plans.houses.tables import (
    KEY_COL,
    MEASURE_COLS,
    PRICE_COL,
    read_houses,
)

NUMERIC_COLS = [PRICE_COL, *MEASURE_COLS]
SIZE_COLS = ["lot_area", "gr_liv_area"]


def house_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms with ten equal-width bins for the price and each measure column."""
    return compute_histograms(read_houses(spark, data_dir), NUMERIC_COLS)


def house_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density curve for the sale prices."""
    return estimate_density(read_houses(spark, data_dir), PRICE_COL).withColumnRenamed(
        "location", "price"
    )


def house_quality_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count houses per quality band: poor (below 5), average (5 or 6), good (7 or more) and ungraded."""
    grade = col("overall_qual")
    bands = {
        "poor": grade < 5,
        "average": grade.between(5, 6),
        "good": grade > 6,
        "ungraded": grade.isNull(),
    }
    return condition_counts(read_houses(spark, data_dir), bands).select(
        col("name").alias("band"),
        col("n").alias("n_houses"),
        try_divide(col("n") * 100, "n_rows").alias("percent"),
    )


def house_correlations_and_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and least-squares line for every pair of numeric columns."""
    return compute_pairwise_trends(read_houses(spark, data_dir), NUMERIC_COLS)


def correlated_feature_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag measure columns that can be dropped because they are highly correlated with an earlier one."""
    return flag_correlated_features(read_houses(spark, data_dir), MEASURE_COLS)


def house_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each numeric column using the 1.5 * IQR rule."""
    return find_iqr_outliers(read_houses(spark, data_dir), KEY_COL, NUMERIC_COLS)


def houses_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop houses whose price, lot area or living area is an outlier, for models sensitive to extreme values."""
    return drop_outliers(
        read_houses(spark, data_dir).select(KEY_COL, *SIZE_COLS, PRICE_COL),
        KEY_COL,
        [*SIZE_COLS, PRICE_COL],
    )
