"""Detection of highly correlated numeric and one-hot features, at any cardinality, without enumerating all pairs.

The correlation of two indicators is determined by their marginal and co-occurrence counts. The marginal counts alone
give an upper bound (Xiong et al., 2004), so co-occurring pairs that cannot reach the threshold are pruned before
counting. Two levels that never co-occur can reach it only if one is frequent, and each column has few frequent levels.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tablewright.errors import InputError
from tablewright.functions.columns import column, constant, finite_or_null
from tablewright.operators.correlations import compute_pairwise_trends
from tablewright.operators.encoding import FeatureLayout, level_key
from tablewright.operators.joins import lookup_join, lookup_join_many
from tablewright.operators.reshaping import union_by_name, melt_levels
from tablewright.runtime.sizing import collect_bounded, create_local_df
from tablewright.runtime.workspace import settle

PAIR_SCHEMA = "earlier int, slot int, correlation double"
# Accept correlations that miss the threshold only because of floating-point error.
ROUNDING_TOLERANCE = 1e-13


def flag_correlated_slots(
    df: DataFrame, layout: FeatureLayout, threshold: float = 0.8
) -> DataFrame:
    """Flag the features in `layout` that are highly correlated with an earlier feature.

    Returns `slot, feature, n_partners, dropped, partner, correlation` for every feature. Partners are earlier features,
    dropped or not, with an absolute Pearson correlation of at least `threshold`; `partner` is the earliest of them.
    Missing values are excluded pairwise, and constant features have no partners.
    """
    earliest = F.min(struct("earlier", "correlation")).alias("earliest")
    partners_df = (
        strong_pairs(df, layout, threshold)
        .groupBy("slot")
        .agg(count("*").alias("n_partners"), earliest)
    )
    features_df = layout.slots.select("slot", "feature")
    partners_df = partners_df.select("slot", "n_partners", "earliest.*")
    named_partners_df = lookup_join(
        settle(partners_df), features_df.toDF("earlier", "partner"), "earlier"
    )
    joined_df = features_df.join(named_partners_df, "slot", "left").fillna(
        {"n_partners": 0}
    )
    return joined_df.selectExpr(
        "slot",
        "feature",
        "n_partners",
        "n_partners > 0 as dropped",
        "partner",
        "correlation",
    )


def strong_pairs(df: DataFrame, layout: FeatureLayout, threshold: float) -> DataFrame:
    """Return all slot pairs with an absolute correlation of at least `threshold`, as `PAIR_SCHEMA` rows."""
    if not 0 < threshold <= 1:
        raise InputError("the threshold must be above 0 and at most 1")
    numeric_cols = [finite_or_null(name) for name in layout.numeric]
    moments = (
        struct(count(x), avg(x), when(F.min(x) < F.max(x), stddev_pop(x)))
        for x in numeric_cols
    )
    n_rows, *moments = df.agg(count("*"), *moments).first()
    z_scores = [
        try_divide(x - lit(mean), lit(stddev))
        for x, (_, mean, stddev) in zip(numeric_cols, moments)
    ]
    levels_df = _compute_level_sums(df, layout, z_scores)

    pair_dfs = [create_local_df(df.sparkSession, [], PAIR_SCHEMA)]
    if len(numeric_cols) > 1:
        slots = (
            array_position(lit(layout.numeric), col(side)) - 1
            for side in ("x_column", "y_column")
        )
        pair_dfs.append(
            compute_pairwise_trends(df, layout.numeric).select(*slots, "correlation")
        )
    for slot, (n_valid, _, _) in enumerate(moments):
        n_in_level = col(f"n_{slot}").cast("double")
        correlation = try_divide(
            f"sum_{slot}", sqrt(n_in_level * (n_valid - n_in_level))
        )
        pair_dfs.append(levels_df.select(lit(slot), "level.slot", correlation))
    if layout.n_levels:
        pair_dfs.append(
            _correlate_indicators(
                df, list(layout.n_levels), levels_df, n_rows, threshold
            )
        )
    candidates_df = union_by_name(
        pair_df.toDF(*pair_dfs[0].columns) for pair_df in pair_dfs
    )
    correlated_df = candidates_df.filter(
        (col("earlier") < col("slot"))
        & (F.abs("correlation") >= threshold - ROUNDING_TOLERANCE)
    )
    return correlated_df.selectExpr(
        "int(earlier)",
        "int(slot)",
        "greatest(-1d, least(1d, correlation)) as correlation",
    )


def _compute_level_sums(
    df: DataFrame, layout: FeatureLayout, z_scores: list[Column]
) -> DataFrame:
    """Compute the non-null count and z-score sum of each numeric feature per categorical level.

    Each row also has the level's join `key` and a `level` struct with its slot and row count.
    """
    score_cols = {f"_score_{slot}": z_score for slot, z_score in enumerate(z_scores)}
    aggregates = [
        count(name).alias(f"n_{slot}") for slot, name in enumerate(score_cols)
    ]
    aggregates += [
        F.sum(name).alias(f"sum_{slot}") for slot, name in enumerate(score_cols)
    ]
    melted_df = melt_levels(
        df.withColumns(score_cols), list(layout.n_levels), list(score_cols)
    ).dropna(subset="level")
    stats_df = melted_df.groupBy(
        level_key(col("column_name"), "level").alias("key")
    ).agg(count("*").alias("n"), *aggregates)
    slots_df = layout.slots.select(
        level_key(col("source_column"), "level").alias("key"), "slot"
    )
    return settle(
        stats_df.join(slots_df, "key").withColumn(
            "level", expr("struct(slot, double(n) as n)")
        )
    )


def _correlate_indicators(
    df: DataFrame,
    columns: list[str],
    levels_df: DataFrame,
    n_rows: int,
    threshold: float,
) -> DataFrame:
    def compute_odds(count_col: str) -> Column:
        return try_divide(count_col, n_rows - col(count_col))

    join_keys = {
        f"_level_{index}": level_key(lit(name), name)
        for index, name in enumerate(columns)
    }
    joined_df = lookup_join_many(
        df.select(*map(column, columns)), levels_df.select("key", "level"), join_keys
    )
    exploded_df = joined_df.select(
        array_compact(array(*join_keys)).alias("all")
    ).selectExpr("*", "posexplode(all) as (place, a)")
    cooccurrences_df = exploded_df.selectExpr(
        "a", "explode(slice(all, place + 2, size(all))) as b", "1 as together"
    )

    # Two levels that never co-occur have a correlation of -sqrt(odds_a * odds_b).
    frequent_levels = levels_df.filter(
        compute_odds("n") >= threshold * (1 - 1e-9)
    ).select("level.*")
    frequent_levels = collect_bounded(
        frequent_levels, len(columns) * math.ceil(2 + 1 / threshold), "common levels"
    )
    other_level = explode(
        constant(
            [level.asDict() for level in frequent_levels],
            "array<struct<slot: int, n: double>>",
        )
    )
    zero_count_pairs_df = levels_df.withColumn("other", other_level).selectExpr(
        "least(level, other)", "greatest(level, other)", "0"
    )

    log_odds_gap = F.abs(
        F.abs(log(compute_odds("a.n"))) - F.abs(log(compute_odds("b.n")))
    )
    candidates_df = cooccurrences_df.union(zero_count_pairs_df).filter(
        log_odds_gap <= 1e-9 - 2 * math.log(threshold)
    )
    counts_df = candidates_df.selectExpr("a.*", "b.*", "together").toDF(
        "earlier", "a", "slot", "b", "together"
    )
    counts_df = counts_df.groupBy("earlier", "slot", "a", "b").agg(
        F.sum("together").cast("double").alias("together")
    )
    n_a, n_b = col("a"), col("b")
    denominator = sqrt(n_a * (n_rows - n_a)) * sqrt(n_b * (n_rows - n_b))
    return counts_df.select(
        "earlier", "slot", try_divide(col("together") * n_rows - n_a * n_b, denominator)
    )
