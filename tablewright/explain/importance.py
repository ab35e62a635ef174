"""Aggregate per-row explanation weights into a feature ranking and derive candidate feature subsets from it.

Attributions are `feature, weight` rows, produced by this library's surrogate models or by an external explainer.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    size,
    sqrt,
    struct,
    when,
)

from tablewright.functions.columns import column, constant, is_finite, quoted
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import with_position
from tablewright.operators.reshaping import with_global_aggregates
from tablewright.runtime.sizing import create_local_df
from tablewright.runtime.workspace import settle

DROP_PERCENTS = range(5, 100, 5)
# Relative tolerance: gains this close to the maximum differ only by rounding error and are treated as ties.
GAIN_TOLERANCE = 1e-9


def explode_attributions(
    explanations: DataFrame, key: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key and explode the `weights` array of (feature, weight) structs into attribution rows."""
    return (
        explanations.filter(size("weights") > 0)
        .select(column(key), *extra_cols, "weights")
        .dropDuplicates([key])
        .select(column(key), *extra_cols, inline("weights"))
        .filter(col("feature").isNotNull() & is_finite("weight"))
    )


def aggregate_importance(attributions: DataFrame) -> DataFrame:
    """Compute `n_weights` and `importance` (the sum of absolute weights) per feature, ignoring null weights."""
    return attributions.groupBy("feature").agg(
        F.count("weight").alias("n_weights"),
        coalesce(F.sum(F.abs("weight")), lit(0.0)).alias("importance"),
    )


def rank_features(attributions: DataFrame) -> DataFrame:
    """Return `aggregate_importance` with a 1-based `position` by descending importance, breaking ties by name."""
    return with_position(
        aggregate_importance(attributions), [desc("importance"), "feature"]
    )


def select_by_score(ranking: DataFrame, min_score: float) -> DataFrame:
    """Add `score` (importance min-max scaled to 0..100) and a `selected` flag for scores of at least `min_score`."""
    low, high = col("_low"), col("_high")
    score = when(low < high, 100 * (col("importance") - low) / (high - low)).otherwise(
        0.0
    )
    return (
        with_global_aggregates(
            ranking, _low=F.min("importance"), _high=F.max("importance")
        )
        .withColumns({"score": score, "selected": score >= min_score})
        .drop("_low", "_high")
    )


def compute_subset_sizes(
    ranking: DataFrame, drop_percents: Sequence[int] = DROP_PERCENTS
) -> dict[str, int]:
    """Count the top-ranked features in `all`, `non_zero` and each `drop_<p>`, which excludes the bottom p percent."""
    n_total, n_nonzero = ranking.agg(
        F.count("*"), count_if(col("importance") > 0)
    ).first()
    trimmed_sizes = {
        f"drop_{percent}": -(-n_total * (100 - percent) // 100)
        for percent in drop_percents
    }
    return {"all": n_total, "non_zero": n_nonzero} | trimmed_sizes


def build_candidate_subsets(
    ranking: DataFrame, drop_percents: Sequence[int] = DROP_PERCENTS
) -> DataFrame:
    """List the features in each subset from `compute_subset_sizes`, plus a `zero` subset for zero importance."""
    ranking = settle(ranking)
    sizes = compute_subset_sizes(ranking, drop_percents)
    sizes["zero"] = sizes["all"] - sizes["non_zero"]
    position = col("position")
    is_top_n = position <= col("subset_size")
    is_member = when(
        col("subset_name") == "zero", position > sizes["non_zero"]
    ).otherwise(is_top_n)
    return (
        ranking.select(
            "*",
            explode(constant(sizes, "map<string,int>")).alias(
                "subset_name", "subset_size"
            ),
        )
        .filter(is_member)
        .select("subset_name", "feature", position.cast("int"), "subset_size")
    )


def build_importance_histogram(
    importances: DataFrame, n_bins: int = 1000, quantile: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Build a histogram of positive importances with cumulative area, flagging the bin that contains `quantile`.

    Features up to that bin's `upper_edge` are candidates for removal. Returns no rows if all values are equal.
    """
    schema = "bin int, upper_edge double, n_features long, area double, running_area double, is_cutoff boolean"
    positive_df = settle(importances.filter(col("importance") > 0).select("importance"))
    low, high = positive_df.agg(F.min("importance"), F.max("importance")).first()
    if low == high:
        return create_local_df(importances.sparkSession, [], schema)
    bin_width = (high - low) / n_bins
    bin_index = least(floor((col("importance") - low) / bin_width), lit(n_bins - 1))
    counts_by_bin = dict(positive_df.groupBy(bin_index).count().collect())
    counts = [counts_by_bin.get(i, 0) for i in range(n_bins)]
    cum_counts = list(accumulate(counts))
    cutoff_bin = next(
        i
        for i, cum_count in enumerate(cum_counts)
        if cum_count >= quantile * cum_counts[-1]
    )
    rows = [
        (
            i,
            low + (i + 1) * bin_width,
            count,
            count * bin_width,
            cum_count * bin_width,
            i == cutoff_bin,
        )
        for i, (count, cum_count) in enumerate(zip(counts, cum_counts))
    ]
    return create_local_df(importances.sparkSession, rows, schema)


def submodular_pick(attributions: DataFrame, key: str, n_picks: int) -> DataFrame:
    """Greedily pick rows whose explanations together cover the most important features (Ribeiro et al., 2016).

    Each feature scores the square root of its importance, and a row covers the features it gives a non-zero weight.
    Each pick is a scan without a shuffle. Returns `pick, <key>, n_new_features, gain, coverage`.
    """
    attributions = settle(attributions.select(column(key), "feature", "weight"))
    scores = settle(
        aggregate_importance(attributions).select(
            "feature", sqrt("importance").alias("worth")
        )
    )
    feature_set = collect_set(when(col("weight") != 0, struct("feature", "worth")))
    candidates = settle(
        lookup_join(attributions, scores, "feature")
        .groupBy(column(key))
        .agg(feature_set.alias("covers"))
    )
    picks, covered, coverage = [], [], 0.0
    while len(picks) < n_picks:
        best = _find_best_candidate(
            candidates.filter(~column(key).isin([pick[1] for pick in picks])),
            key,
            covered,
        )
        if best is None:
            break
        covered += best.features
        coverage += best.gain
        picks.append(
            (len(picks) + 1, best[key], len(best.features), best.gain, coverage)
        )
    key_field = f"{quoted(key)} {attributions.schema[key].dataType.simpleString()}"
    schema = f"pick int, {key_field}, n_new_features int, gain double, coverage double"
    return create_local_df(attributions.sparkSession, picks, schema)


def _find_best_candidate(
    candidates: DataFrame, key: str, covered: list[str]
) -> Row | None:
    covered_array = constant(covered, "array<string>")
    uncovered = F.filter("covers", lambda x: ~array_contains(covered_array, x.feature))
    gain = aggregate(uncovered["worth"], lit(0.0), lambda acc, x: acc + x)
    gains_df = candidates.select(
        column(key), uncovered["feature"].alias("features"), gain.alias("gain")
    )
    max_gain = gains_df.agg(F.max("gain")).scalar()
    return (
        gains_df.filter(col("gain") >= max_gain * (1 - GAIN_TOLERANCE))
        .orderBy(column(key))
        .first()
    )
