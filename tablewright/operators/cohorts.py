"""Compare prediction cohorts by categorical levels, term frequencies and text lengths.

The comparisons take cohort members: rows with a `comparison` name and a `cohort` of `a` or `b`.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    least,
    lit,
    posexplode_outer,
    size,
    struct,
    try_divide,
    when,
)

from tablewright.functions.columns import column
from tablewright.operators.confidence import FAR_MISS_DISTANCE
from tablewright.operators.joins import lookup_join
from tablewright.operators.profiling import presence
from tablewright.operators.ranking import top_k
from tablewright.operators.tokens import WORDS
from tablewright.runtime.workspace import settle

CLEAR, UNCLEAR, CONFIDENT = 0.7, 0.3, 0.5
# Minimum rate, per thousand members, for a level or term to be considered characteristic of a cohort.
MIN_RATE = 10
LEANS_TO_A = Fraction(3)
LEANS_TO_B = Fraction(1, 5)


def assign_prediction_cohorts(outcomes: DataFrame) -> DataFrame:
    """Assign prediction outcomes to cohorts in two comparisons. An outcome may appear in one, both or neither.

    `clarity` compares high-confidence predictions (a) with low-confidence ones (b). `correctness` splits the confident
    predictions into those close to the actual bin (a) and those far from it (b).
    """
    probability = col("max_probability")
    clarity = when(probability > CLEAR, "a").when(probability < UNCLEAR, "b")
    correctness = when(
        probability > CONFIDENT,
        when(col("bin_distance") < FAR_MISS_DISTANCE, "a").otherwise("b"),
    )
    cohorts = create_map(lit("clarity"), clarity, lit("correctness"), correctness)
    return outcomes.select("*", explode(cohorts).alias("comparison", "cohort")).dropna(
        subset="cohort"
    )


def _compute_item_rates(members: DataFrame, items: Column) -> DataFrame:
    """Compute counts, cohort sizes, rates per thousand and the rate ratio for each comparison and array item."""
    in_cohort = {side: col("cohort") == side for side in "ab"}
    # Counting each member's first item gives the cohort sizes in the same pass.
    is_first = coalesce("place", lit(0)) == 0
    counts = settle(
        members.select(
            "comparison", "cohort", posexplode_outer(items).alias("place", "item")
        )
        .groupBy("comparison", "item")
        .agg(
            *(
                count_if(is_member).alias(f"n_{side}")
                for side, is_member in in_cohort.items()
            ),
            *(
                count_if(is_member & is_first).alias(f"first_{side}")
                for side, is_member in in_cohort.items()
            ),
        )
    )
    cohort_sizes = counts.groupBy("comparison").agg(
        *(F.sum(f"first_{side}").alias(f"size_{side}") for side in "ab")
    )
    rates = {
        f"rate_{side}": coalesce(
            try_divide(col(f"n_{side}") * 1000, f"size_{side}"), lit(0.0)
        )
        for side in "ab"
    }
    in_both = (col("n_a") > 0) & (col("n_b") > 0)
    return (
        lookup_join(counts, cohort_sizes, "comparison", "inner")
        .withColumns(rates)
        .withColumn("ratio", when(in_both, col("rate_a") / col("rate_b")))
    )


def _ratio_minus(threshold: Fraction) -> Column:
    """Return a value with the sign of `ratio - threshold`, cross-multiplying to avoid rounding error."""
    n_a, n_b = (col(name).cast("decimal(18,0)") for name in ("n_a", "n_b"))
    return (
        n_a * col("size_b") * threshold.denominator
        - n_b * col("size_a") * threshold.numerator
    )


def compare_level_rates(members: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each level's rate and presence in both cohorts, and the cohort in which it is overrepresented, if any."""
    levels = [
        struct(
            lit(name).alias("column_name"), column(name).cast("string").alias("level")
        )
        for name in columns
    ]
    dominant_cohort = (
        when(col("ratio").isNull(), None)
        .when((col("rate_a") > MIN_RATE) & (_ratio_minus(LEANS_TO_A) > 0), "a")
        .when((col("rate_b") > MIN_RATE) & (_ratio_minus(LEANS_TO_B) < 0), "b")
    )
    return (
        _compute_item_rates(members, array(*levels))
        .filter(col("item.level").isNotNull())
        .select(
            "comparison",
            "item.*",
            "n_a",
            "n_b",
            "rate_a",
            "rate_b",
            presence(col("n_a"), col("n_b")).alias("presence"),
            "ratio",
            dominant_cohort.alias("leaning"),
        )
    )


def compare_term_rates(members: DataFrame, n_terms: int = 30) -> DataFrame:
    """Return the frequent terms with the highest rate relative to the other cohort, per comparison and `side`."""
    sides = array_compact(
        array(*(when(col(f"rate_{side}") >= MIN_RATE, side) for side in "ab"))
    )
    candidates = (
        _compute_item_rates(members, col(WORDS))
        .dropna(subset="ratio")
        .withColumnRenamed("item", "term")
        .withColumn("side", explode(sides))
    )
    # Dividing the raw counts preserves exact ties, which the ratio of two rounded rates would not.
    count_ratio = col("n_a") / col("n_b")
    order_by = [when(col("side") == "a", -count_ratio).otherwise(count_ratio), "term"]
    return top_k(candidates, order_by, n_terms, ["comparison", "side"]).select(
        "comparison", "side", "position", "term", "rate_a", "rate_b", "ratio"
    )


def compute_length_distribution(members: DataFrame, max_length: int) -> DataFrame:
    """Return the count `n` and `percent` of each cohort's members by word count, capped at `max_length`."""
    return (
        members.groupBy(
            "comparison", "cohort", least(size(WORDS), lit(max_length)).alias("n_words")
        )
        .agg(count("*").alias("n"))
        .withColumn(
            "percent",
            col("n")
            * 100
            / F.sum("n").over(Window.partitionBy("comparison", "cohort")),
        )
    )
