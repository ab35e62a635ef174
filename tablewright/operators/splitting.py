"""Deterministic splits, samples and cross-validation folds.

A row's assignment depends only on its key and the seed, never on partitioning or row order. Operations that guarantee
exact sizes require unique keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sha2,
    shiftright,
    to_json,
    unhex,
    when,
)

from tablewright.functions.columns import ColumnOrName, column, is_floating
from tablewright.functions.randomness import DEFAULT_SEED, draw, uniform
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import with_position
from tablewright.runtime.workspace import settle

SPLIT = "split_name"
TRAIN, VALID, TEST = "train", "valid", "test"

# Each radix selection pass resolves this many bits of a cutoff, so it collects at most 2 ** bits counts per cutoff.
BITS_PER_PASS = 11


def in_split(*names: str) -> Column:
    """Return a predicate that matches rows in any of the named splits."""
    return col(SPLIT).isin(*names)


class _Bucket(NamedTuple):
    """A bucket of `size` random draws sharing a bit `prefix`, in which the cutoff is the `rank`-th smallest."""

    prefix: int
    rank: int
    size: int


def _count_by_prefix(draws: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(
        map(tuple, draws.groupBy(shiftright("draw", shift)).count().collect())
    )


def _find_bucket_for_rank(counts: Sequence[tuple[int, int]], rank: int) -> _Bucket:
    for prefix, size in counts:
        if rank <= size:
            return _Bucket(prefix, rank, size)
        rank -= size
    raise RuntimeError("the input changed between two passes")


def random_subsets(
    df: DataFrame,
    key: ColumnOrName,
    sizes: Callable[[int], Sequence[int]],
    seed: int = DEFAULT_SEED,
    salt: str = "split",
) -> list[Column]:
    """Return predicates that select nested random subsets of exactly `sizes(n)` of the n rows.

    The subset of size k contains the k smallest random draws. The cutoff is found by radix selection, counting
    progressively longer bit prefixes. This takes a few passes over the key column and never shuffles the rows.
    """
    random_value = draw(key, seed, salt)
    draws = df.select(random_value.alias("draw"))
    shift = 64 - BITS_PER_PASS
    counts = _count_by_prefix(draws, shift)
    n_rows = sum(size for _, size in counts)
    target_sizes = [min(size, n_rows) for size in sizes(n_rows)]
    buckets = {
        size: _find_bucket_for_rank(counts, size)
        for size in target_sizes
        if 0 < size < n_rows
    }
    while shift and buckets:
        is_last_pass = all(
            bucket.size <= 2**BITS_PER_PASS for bucket in buckets.values()
        )
        n_bits = shift if is_last_pass else min(shift, BITS_PER_PASS)
        in_target_bucket = shiftright("draw", shift).isin(
            [bucket.prefix for bucket in buckets.values()]
        )
        shift -= n_bits
        counts = _count_by_prefix(draws.filter(in_target_bucket), shift)
        buckets = {
            size: _find_bucket_for_rank(
                [count for count in counts if count[0] >> n_bits == bucket.prefix],
                bucket.rank,
            )
            for size, bucket in buckets.items()
        }
    return [
        random_value <= buckets[size].prefix if size in buckets else lit(size > 0)
        for size in target_sizes
    ]


def _first_matching_name(conditions: Sequence[Column], names: Sequence) -> Column:
    return coalesce(
        *(when(condition, name) for condition, name in zip(conditions, names)),
        lit(names[-1]),
    )


def exact_split(
    df: DataFrame,
    key: ColumnOrName,
    names: Sequence,
    sizes: Callable[[int], Sequence[int]],
    seed: int = DEFAULT_SEED,
    salt: str = "split",
) -> Column:
    """Return each row's split name. `sizes(n)` gives exact sizes for all splits but the last, which gets the rest."""
    return _first_matching_name(
        random_subsets(df, key, lambda n: list(accumulate(sizes(n))), seed, salt), names
    )


def weighted_split(
    df: DataFrame,
    key: ColumnOrName,
    weights: Mapping[str, int],
    seed: int = DEFAULT_SEED,
) -> Column:
    """Assign exact-size splits in proportion to integer weights, rounding down all sizes but the last."""
    *leading_weights, _ = weights.values()
    return exact_split(
        df,
        key,
        list(weights),
        lambda n: [n * w // sum(weights.values()) for w in leading_weights],
        seed,
    )


def holdout_split(df: DataFrame, key: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """Split 60/20/20 for automatic training: 20% for test, then 25% of the rest for validation, both rounded up."""

    def compute_sizes(n: int) -> list[int]:
        n_test = -(-n // 5)
        return [n_test, -(-(n - n_test) // 4)]

    return exact_split(df, key, [TEST, VALID, TRAIN], compute_sizes, seed)


def approximate_split(
    key: ColumnOrName, weights: Mapping[str, float], seed: int = DEFAULT_SEED
) -> Column:
    """Assign splits without scanning the data. Sizes match the weights only in expectation."""
    random_value = uniform(key, seed, "split") * sum(weights.values())
    return _first_matching_name(
        [random_value < cutoff for cutoff in accumulate(weights.values())],
        list(weights),
    )


def temporal_split(
    is_test: Column, key: ColumnOrName, train_share: float, seed: int = DEFAULT_SEED
) -> Column:
    """Assign the latest period (`is_test`) to test, and randomly split earlier rows into train and validation."""
    train_valid_split = approximate_split(
        key, {TRAIN: train_share, VALID: 1 - train_share}, seed
    )
    return when(is_test, TEST).otherwise(train_valid_split)


def ordered_holdout(
    df: DataFrame, order: Sequence[ColumnOrName], share: Fraction
) -> DataFrame:
    """Add each row's `position` in the given order, and hold out exactly the last floor(share * n) rows."""
    ranked_df = with_position(df, order, total="_n")
    is_holdout = (col("_n") - col("position") + 1) * share.denominator <= col(
        "_n"
    ) * share.numerator
    return ranked_df.withColumn(
        SPLIT, when(is_holdout, "holdout").otherwise(TRAIN)
    ).drop("_n")


def exact_sample(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `size` rows without replacement (all rows if fewer), adding a random 1-based `position`."""
    (is_sampled,) = random_subsets(df, key, lambda _: [size], seed, "sample")
    return with_position(df.filter(is_sampled), [draw(key, seed, "sample"), key])


def random_folds(
    df: DataFrame, key: ColumnOrName, n_folds: int, seed: int = DEFAULT_SEED
) -> Column:
    """Assign each row a random 0-based fold index. Fold sizes differ by at most one."""

    def compute_sizes(n: int) -> list[int]:
        return [n // n_folds + (fold < n % n_folds) for fold in range(n_folds - 1)]

    return exact_split(df, key, range(n_folds), compute_sizes, seed, "folds")


def with_stratified_folds(
    df: DataFrame,
    key: str,
    label: str,
    n_folds: int,
    seed: int = DEFAULT_SEED,
    name: str = "fold",
) -> DataFrame:
    """Assign folds round-robin in random order within each class. Sizes differ by at most one per class and overall."""
    ranked_df = with_position(
        df, [label, draw(key, seed, "stratified folds"), key], name=name
    )
    return ranked_df.withColumn(name, ((column(name) - 1) % n_folds).cast("int"))


def holdout_without_duplicates(
    df: DataFrame, key: str, share: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row into test with probability `share`, and mark unsampled duplicates of test rows as `removed`.

    Rows are duplicates if they match on every column except the key. `copy_group` is the smallest key in the group.
    Only a 256-bit digest of each row is shuffled, and only groups with duplicates are joined back.
    """
    # Adding zero normalizes -0.0 to 0.0; casting to string preserves timestamp microseconds that JSON would truncate.
    values = [
        column(f.name) + 0.0 if is_floating(f) else column(f.name)
        for f in df.schema
        if f.name != key
    ]
    digest = unhex(
        sha2(to_json(array(*(value.cast("string") for value in values))), 256)
    )
    hashed_df = df.withColumns(
        {"_digest": digest, "_drawn": uniform(key, seed, "holdout") < share}
    )
    duplicate_groups_df = (
        hashed_df.groupBy("_digest")
        .agg(
            F.min(column(key)).alias("_first"),
            F.max("_drawn").alias("_any_drawn"),
            F.count("*").alias("_copies"),
        )
        .filter(col("_copies") > 1)
    )
    return lookup_join(hashed_df, settle(duplicate_groups_df), "_digest").select(
        *map(column, df.columns),
        coalesce("_first", column(key)).alias("copy_group"),
        when(col("_drawn"), TEST)
        .when(col("_any_drawn"), "removed")
        .otherwise(TRAIN)
        .alias(SPLIT),
    )
