"""Data profiling jobs for the raw claims, before cleaning or modelling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from tablewright.functions.classes import bin_letter, bin_letters, bin_label
from tablewright.operators.distributions import fit_normal_distribution
from tablewright.operators.profiling import (
    approximate_cardinality,
    approximate_percentiles,
    category_summary,
    class_balance,
    compare_levels,
    level_profile,
    null_profile,
    numeric_summary,
)
from tablewright.operators.quantiles import deduplicate_edges, compute_quantile_edges
from tablewright.operators.reshaping import fill_grid, with_global_aggregates
from tablewright.plans.claims.tables import (
    AMOUNT_COL,
    COUNT_COLS,
    DESCRIPTION_COL,
    KEY_COL,
    MONTH_COL,
    AMOUNT_BIN_EDGES,
    WIDE_CATEGORICAL_COLS,
    has_positive_amount,
    is_test_period,
    read_claims,
)
from tablewright.runtime.sizing import create_local_df
from tablewright.runtime.workspace import resolve_output_dir
from tablewright.sources.store import save_table

PERCENTS = [1, 10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90, 99]


def claims_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per column, most incomplete first, and flag mostly empty columns."""
    return null_profile(read_claims(spark, data_dir))


def claims_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the amount and count columns with exact percentiles, grouped by training and test period."""
    period = (
        when(is_test_period(), "from_2017")
        .when(~is_test_period(), "upto_2016")
        .otherwise("unknown")
    )
    claims = read_claims(spark, data_dir).withColumn("period", period)
    return numeric_summary(claims, [AMOUNT_COL, *COUNT_COLS], PERCENTS, by=["period"])


def claims_approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the amount and count columns in a single scan, for when exact ones are too expensive."""
    return approximate_percentiles(
        read_claims(spark, data_dir), [AMOUNT_COL, *COUNT_COLS], PERCENTS
    )


def claims_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each string column's cardinality and number of spelling variants, plus the total one-hot width."""
    claims = read_claims(spark, data_dir)
    summary = category_summary(
        claims, [name for name, data_type in claims.dtypes if data_type == "string"]
    )
    return with_global_aggregates(
        summary,
        one_hot_width=F.sum(
            when(col("column_name") != DESCRIPTION_COL, col("n_distinct"))
        ),
    )


def claims_approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-column cardinality and the one-hot encoding width in a single scan."""
    claims = read_claims(spark, data_dir).drop(AMOUNT_COL)
    is_encoded = col("column_name").isin(
        MONTH_COL, *WIDE_CATEGORICAL_COLS, "started_flag"
    )
    return with_global_aggregates(
        approximate_cardinality(claims, claims.columns),
        approx_one_hot_width=F.sum(when(is_encoded, col("approx_distinct"))),
    )


def claims_level_counts_and_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim frequency and amount statistics for each office, location, trade and customer type."""
    columns = [
        "franchisor_id",
        "city",
        "state_code",
        "zip",
        "division_name",
        "display_name",
        "policy_holder_type",
    ]
    return level_profile(
        read_claims(spark, data_dir), columns, AMOUNT_COL, per=1000
    ).select(
        "column_name",
        "level",
        col("n").alias("n_claims"),
        col("rate").alias("per_thousand"),
        col("n_values").alias("n_amounts"),
        col("mean").alias("mean_amount"),
        col("stddev").alias("stddev_amount"),
    )


def claims_level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category levels in the training (a) and test (b) periods. `only_b` levels are unseen during training."""
    return compare_levels(
        read_claims(spark, data_dir),
        WIDE_CATEGORICAL_COLS,
        ~is_test_period(),
        is_test_period(),
    )


def claim_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate label's class indices, balanced weights and whether it is within the class limit."""
    label_cols = ["started_flag", "policy_holder_type", "display_name", "division_name"]
    return class_balance(read_claims(spark, data_dir), label_cols).withColumnRenamed(
        "n", "n_claims"
    )


def claim_amount_normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well a normal distribution fits the claim amounts."""
    return fit_normal_distribution(read_claims(spark, data_dir), AMOUNT_COL)


def claim_amount_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims in each of the twelve fixed amount bins, with unbinned claims under `none`."""
    claims = read_claims(spark, data_dir)
    counts = claims.groupBy(
        coalesce(bin_label(AMOUNT_COL, AMOUNT_BIN_EDGES), lit("none")).alias("bin")
    ).agg(
        count("*").alias("n_claims"),
        count_if(col("started_flag") == 1).alias("n_started"),
    )
    labels = bin_letters(len(AMOUNT_BIN_EDGES) - 1)
    bin_index = array_position(lit(labels), col("bin")).cast("int") - 1
    return fill_grid(
        counts, [], {"bin": lit([*labels, "none"])}, ["n_claims", "n_started"]
    ).select(
        "bin",
        get(lit(AMOUNT_BIN_EDGES[:-1]), bin_index).cast("long").alias("lower_edge"),
        get(lit(AMOUNT_BIN_EDGES[1:]), bin_index).cast("long").alias("upper_edge"),
        "n_claims",
        try_divide(col("n_claims") * 100, claims.agg(count("*")).scalar()).alias(
            "percent"
        ),
        "n_started",
    )


def claim_amount_quantile_bins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bin_counts: Sequence[int] = (2, 5, 10, 20),
) -> DataFrame:
    """Bin positive amounts by quantile for each of `bin_counts`, write `claim_bins`, and count the claims per bin."""
    output_dir = resolve_output_dir(spark, output_dir, "claim_amount_quantile_bins")
    amounts = (
        read_claims(spark, data_dir)
        .filter(has_positive_amount())
        .select(KEY_COL, AMOUNT_COL)
    )
    # Quantiles for the least common multiple of the bin counts include the edges of every requested binning.
    lcm_bins = math.lcm(*bin_counts)
    quantiles = compute_quantile_edges(amounts, AMOUNT_COL, lcm_bins)
    edges = {
        n_bins: deduplicate_edges(quantiles[:: lcm_bins // n_bins])
        for n_bins in bin_counts
    }
    bin_cols = {
        f"bin_of_{n_bins}": bin_letter(AMOUNT_COL, edges[n_bins][1:-1])
        for n_bins in bin_counts
    }
    counts = (
        save_table(amounts.withColumns(bin_cols), f"{output_dir}/claim_bins")
        .select(
            explode(map_from_arrays(lit(list(bin_counts)), array(*bin_cols))).alias(
                "n_bins", "bin"
            )
        )
        .groupBy("n_bins", "bin")
        .agg(count("*").alias("n_claims"))
    )
    bin_ranges = [
        (n, *bounds)
        for n in bin_counts
        for bounds in zip(bin_letters(n), edges[n], edges[n][1:])
    ]
    return (
        create_local_df(
            spark,
            bin_ranges,
            "n_bins int, bin string, lower_edge double, upper_edge double",
        )
        .join(counts, ["n_bins", "bin"], "left")
        .fillna({"n_claims": 0})
    )
