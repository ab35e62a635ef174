"""Mix data sources to target weights using hash-threshold sampling, without sorting the documents.

Each source's target is a number of full epochs plus a remainder. The remainder is filled with the documents whose hash
is below a threshold. A histogram of sizes by hash bucket locates the bucket containing the threshold, and only that
bucket is rescanned with finer buckets. Samples are nested: a larger target selects a superset of a smaller one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
)

from tablewright.functions.columns import column
from tablewright.functions.randomness import DEFAULT_SEED, draw
from tablewright.llm.documents import text_hash, sanitize_text
from tablewright.llm.groups import checkpoint_with_cleanup
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import with_position
from tablewright.runtime.sizing import repartition_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
BUCKET_BITS = 10

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source's weight by name, falling back to `default`."""
    weight_cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(*weight_cases, lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to the sources in code point order, nulls last."""
    weight_array = array(*(lit(float(weight)) for weight in weights))

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_position(sources_df, [asc_nulls_last("source")])
        return ranked_df.withColumn(
            "weight", weight_array[(col("position") - 1) % len(weights)]
        ).drop("position")

    return assign_weights


class DataMixture:
    """Weighted mixture of sources that determines how many times each document is sampled.

    Document size is measured in words. The total budget, `share` times the corpus size, is split across the sources by
    weight. Each target is capped at `max_epochs` times the source size, and the excess is redistributed by weight.
    Documents are never split, so a source misses its target by at most half a document. The result is deterministic
    for a given seed regardless of partitioning. Sources are not collected to the driver, so their number is unlimited.

    Null text has size 0, a null source is treated like any other, and IDs may be null. Rows with the same ID and text
    are sampled equally often and count as one document in the bound above. Sources with no words or a non-positive
    weight are not sampled. Texts are counted and sampled in full regardless of length, other columns may have any
    name, and empty input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        share: float = 1.0,
        max_epochs: int = 3,
        seed: int = DEFAULT_SEED,
        key: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ):
        self._docs, self._key = docs, key
        # Wrap the source in a struct to make the join key null-safe.
        self._group = struct(column(source).cast("string").alias("source")).alias(
            "group"
        )
        sampling_key = struct(column(key).cast("long"), text_hash(text))
        self._ticket = shiftrightunsigned(
            draw(sampling_key, seed, "mix"), 64 - HASH_BITS
        ).alias("ticket")
        word_count = (
            regexp_count(sanitize_text(text), lit(WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        self._rows = checkpoint_with_cleanup(
            repartition_if_small(docs).select(
                column(key).alias("id"), self._group, self._ticket, word_count
            )
        )

        sizes_df = checkpoint_with_cleanup(
            self._rows.groupBy("group").agg(F.sum("size").alias("source_size"))
        )
        targets_df = _with_targets(
            checkpoint_with_cleanup(
                weighting(sizes_df.withColumn("source", col("group.source")))
            ),
            share,
            max_epochs,
        )
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        budgets_df = targets_df.select(
            "group", (col("target") - epochs * col("source_size")).alias("budget")
        )
        plan_df = targets_df.withColumn("epochs", epochs).join(
            _compute_sampling_thresholds(self._rows, budgets_df), "group", "left"
        )
        self._plan = checkpoint_with_cleanup(plan_df.fillna({"threshold": 0}))

    def sources(self) -> DataFrame:
        """Return `(source, weight, source_size, target, epochs, threshold)` for every source."""
        return self._plan.select(
            "source", "weight", "source_size", "target", "epochs", "threshold"
        )

    def decisions(self) -> DataFrame:
        """Return `(key, size, source_size, target, taken, source, copies)` per row, where `taken` is size * copies."""
        decisions_df = self._with_copies(self._rows).withColumn(
            "taken", col("size") * col("copies")
        )
        key_col = col("id").alias(self._key)
        return decisions_df.select(
            key_col, "size", "source_size", "target", "taken", "source", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their columns, each repeated as many times as it was sampled."""
        keyed_docs = self._docs.select(
            self._group,
            self._ticket,
            struct(*map(column, self._docs.columns)).alias("doc"),
        )
        exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
        return (
            self._with_copies(keyed_docs).select("doc", exploded_copies).select("doc.*")
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        copies = col("epochs") + (col("ticket") < col("threshold")).cast("long")
        return lookup_join(
            df, self._plan, "group", "inner", keys_from=self._rows
        ).withColumn("copies", copies)


def _with_targets(sources_df: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = col("source_size") * max_epochs
    weight = greatest("weight", lit(0.0))
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, weight))
        n_capped, next_words_per_weight = sources_df.agg(
            count_if(is_capped), try_divide(remaining_budget, uncapped_weight)
        ).first()
        if n_capped <= prev_n_capped or next_words_per_weight is None:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = next_words_per_weight
        prev_n_capped = n_capped


def _compute_sampling_thresholds(df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """For each source with a budget, find the hash threshold whose total sampled size is closest to that budget."""
    threshold_dfs = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = shiftright("ticket", shift)
        boundary_df = checkpoint_with_cleanup(
            _find_boundary_buckets(df, budgets_df, bucket)
        )
        rounds_up = (2 * col("budget") >= col("mass")).cast("long")
        threshold_dfs.append(
            boundary_df.filter("low = high").select(
                "group", (col("low") + rounds_up).alias("threshold")
            )
        )
        unresolved_df = boundary_df.filter("low < high")
        if unresolved_df.count() == 0:
            break
        budgets_df = unresolved_df.select("group", "budget")
        candidates_df = lookup_join(
            df, unresolved_df.select("group", "bucket"), "group", "inner"
        ).filter(bucket == col("bucket"))
        df = checkpoint_with_cleanup(candidates_df.select("group", "ticket", "size"))
    return reduce(DataFrame.union, threshold_dfs)


def _find_boundary_buckets(
    df: DataFrame, budgets_df: DataFrame, bucket: Column
) -> DataFrame:
    """Return the bucket where each source's cumulative size reaches its budget, with the budget left at its start."""
    histogram_df = df.groupBy("group", bucket.alias("bucket")).agg(
        F.sum("size").alias("mass"),
        F.min("ticket").alias("low"),
        F.max("ticket").alias("high"),
    )
    preceding_size = F.sum("mass").over(
        Window.partitionBy("group").orderBy("bucket")
    ) - col("mass")
    remaining_df = histogram_df.join(budgets_df, "group").withColumn(
        "budget", col("budget") - preceding_size
    )
    return remaining_df.filter("budget > 0 and budget <= mass")
