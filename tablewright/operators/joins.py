"""Joins that handle data skew, where a single key accounts for a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tablewright.functions.columns import ColumnOrName, column, quoted
from tablewright.operators.ranking import fill_forward
from tablewright.runtime.sizing import (
    get_broadcast_threshold,
    estimate_size_bytes,
    can_broadcast,
    get_num_partitions,
)

# A key is hot if it exceeds this fraction of the rows, so there are at most 1 / HOT_KEY_SHARE hot keys.
HOT_KEY_SHARE = 0.002
MAX_SALTS = 2048


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    """Return a predicate for each key column that matches its hot (frequent) values.

    The first pass uses `freqItems` to find candidates in all columns with bounded memory. The second pass counts
    those candidates exactly.
    """
    hash_exprs = [
        f"xxhash64(try_cast({quoted(key)} as {df.schema[key].dataType.simpleString()}))"
        for key in keys
    ]
    hashed = df.selectExpr(
        *(f"{expression} as key_{index}" for index, expression in enumerate(hash_exprs))
    )
    candidates = hashed.freqItems(hashed.columns, HOT_KEY_SHARE).first()
    candidate_cols = [
        when(_is_in(name, hashes), col(name))
        for name, hashes in zip(hashed.columns, candidates)
    ]
    counts = (
        hashed.select(posexplode(array(*candidate_cols)))
        .groupBy("pos", "col")
        .count()
        .collect()
    )
    threshold = max(1, HOT_KEY_SHARE * sum(n for _, _, n in counts) / len(keys))
    return {
        key: _is_in(
            hash_exprs[index],
            [
                value
                for pos, value, n in counts
                if pos == index and value and n > threshold
            ],
        )
        for index, key in enumerate(keys)
    }


def _is_in(expression: str, values: Sequence[int]) -> Column:
    return (
        expr(f"{expression} in ({', '.join(f'{value}L' for value in values)})")
        if values
        else lit(False)
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, keys_from: DataFrame | None
) -> DataFrame:
    return _join_on_salts(
        df,
        lookup_df,
        key,
        how,
        detect_hot_keys(df if keys_from is None else keys_from, [key])[key],
    )


def _join_on_salts(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, is_hot: Column
) -> DataFrame:
    n_salts = min(get_num_partitions(df.sparkSession), MAX_SALTS)
    # Salting by input partition ID spreads out even identical rows and is deterministic across task retries.
    salted = df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    )
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join where `df` may have hot keys.

    Spark broadcasts `lookup_df` if its estimated size is within the broadcast threshold. Otherwise the hot keys are
    salted. Pass `keys_from` to detect them in another DataFrame when `df` is itself the result of expensive joins.
    """
    if estimate_size_bytes(lookup_df) <= get_broadcast_threshold(df.sparkSession):
        return df.join(lookup_df, key, how)
    return _salted_join(df, lookup_df, key, how, keys_from)


def _broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Return `df` ready for a broadcast join if its estimated or measured size is small enough, otherwise None."""
    if estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession):
        return df
    return broadcast(df) if can_broadcast(df) else None


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join like `join_skewed`, for a materialized table of levels or terms whose size Spark greatly overestimates.

    `lookup_df` is measured and, if small enough, broadcast to avoid shuffling `df`.
    """
    broadcast_df = _broadcast_if_small(lookup_df)
    return (
        _salted_join(df, lookup_df, key, how, keys_from)
        if broadcast_df is None
        else df.join(broadcast_df, key, how)
    )


def lookup_join_many(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Look up multiple keys per row in a two-column (unique key, value) table.

    `keys` maps each output column name to its join key expression. Unmatched keys produce null. A small lookup table
    is broadcast once and reused for all keys.
    """
    lookup_df = lookup_df.toDF("_key", "_value")
    broadcast_df = _broadcast_if_small(lookup_df)
    joined = df
    for name, key in keys.items():
        keyed = joined.withColumn("_key", key)
        if broadcast_df is None:
            joined = _salted_join(
                keyed, lookup_df, "_key", "left", df.select(key.alias("_key"))
            )
        else:
            joined = keyed.join(broadcast_df, "_key", "left")
        joined = joined.drop("_key").withColumnRenamed("_value", name)
    return joined


def join_as_of(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    event_time: ColumnOrName,
    change_time: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add struct column `name` with the latest record in `changes` for each row's key, strictly before `event_time`.

    The struct is null if there is no such record. Times may be of any orderable type, and `change_time` should be
    unique per key. Null keys and times never match. Both inputs are unioned and range-partitioned, which avoids
    generating row pairs and spreads hot keys across tasks.
    """

    def to_events(source: DataFrame, time: ColumnOrName, is_change: bool) -> DataFrame:
        record = struct(*map(column, source.columns)).alias(
            "change" if is_change else "row"
        )
        return source.select(
            column(key).alias("key"),
            column(time).alias("time"),
            lit(is_change).alias("side"),
            record,
        )

    events = (
        to_events(changes, change_time, True)
        .dropna()
        .unionByName(to_events(df, event_time, False), allowMissingColumns=True)
    )
    filled = fill_forward(events, "change", ["time", "side"], by=["key"])
    return filled.filter(~col("side")).select("row.*", col("change").alias(name))


class Dimension(NamedTuple):
    """A dimension table and its join keys: `fact_key` in the fact table references `key` in `table`."""

    table: DataFrame
    fact_key: str
    key: str


def denormalize(fact: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Inner-join every dimension to a fact table. For a snowflake schema, denormalize the outer dimensions first."""
    joined = fact
    threshold = get_broadcast_threshold(fact.sparkSession)
    shuffle_keys = [
        dimension.fact_key
        for dimension in dimensions
        if estimate_size_bytes(dimension.table) > threshold
    ]
    hot_key_predicates = detect_hot_keys(fact, shuffle_keys) if shuffle_keys else {}
    # Join the largest dimensions first so that shuffles happen while the rows are still narrow.
    for dim_df, fact_key, key in sorted(
        dimensions, key=lambda dimension: -estimate_size_bytes(dimension.table)
    ):
        renamed = dim_df.withColumnRenamed(key, fact_key)
        if fact_key in hot_key_predicates:
            joined = _join_on_salts(
                joined, renamed, fact_key, "inner", hot_key_predicates[fact_key]
            )
        else:
            joined = joined.join(renamed, fact_key)
    return joined


def merge_predictions(
    df: DataFrame, predictions: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Inner-join each model's predictions, one `(actual, probability, decision)` row per key, to `df`.

    The columns are renamed to `<target>`, `probability_of_<target>` and `prediction_of_<target>`.
    """
    for target, prediction_df in predictions.items():
        renamed = prediction_df.select(
            column(key),
            col("actual").alias(target),
            col("probability").alias(f"probability_of_{target}"),
            col("decision").alias(f"prediction_of_{target}"),
        )
        df = df.join(renamed, key)
    return df
