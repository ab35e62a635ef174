"""One-hot encoding with a feature layout that is fitted once and then reused unchanged.

The layout is stored as a DataFrame and encoded rows are sparse, so high-cardinality columns and levels containing
special characters are both supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_repeat,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    map_from_arrays,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StructField, StructType

from tablewright.functions.columns import ColumnOrName, column, finite_or_null
from tablewright.functions.randomness import DEFAULT_SEED, choice
from tablewright.operators.joins import lookup_join_many
from tablewright.operators.ranking import with_position
from tablewright.operators.reshaping import melt_levels
from tablewright.runtime.sizing import create_local_df
from tablewright.runtime.workspace import settle
from tablewright.sources.files import read_json, write_json
from tablewright.sources.store import (
    get_current_version,
    new_version,
    read_parquet,
    write_parquet,
)

SLOT_SCHEMA = "slot int, feature string, source_column string, level string"
NOISE_COLUMNS = ("noise_category", "noise_flag")


@dataclass(frozen=True)
class FeatureLayout:
    """Mapping of features to vector indices (slots): one per numeric column, then one per categorical level.

    `slots` follows `SLOT_SCHEMA`. Indicator features are named `<column>_<level>`, but that name is never parsed to
    recover the column or level.
    """

    numeric: list[str]
    n_levels: dict[str, int]
    slots: DataFrame

    @property
    def width(self) -> int:
        """The total number of slots."""
        return len(self.numeric) + sum(self.n_levels.values())

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> FeatureLayout:
        """Fit a layout to the non-null levels in a single pass.

        String levels sort by code point and numeric levels by value. No reference level is dropped.
        """
        numeric_categoricals = [
            name
            for name in categorical
            if isinstance(df.schema[name].dataType, NumericType)
        ]
        order_by = [
            array_position(
                lit(list(categorical)).cast("array<string>"), col("column_name")
            ),
            when(
                col("column_name").isin(numeric_categoricals),
                col("level").try_cast("double"),
            ),
            "level",
        ]
        indicators = with_position(
            melt_levels(df, categorical).dropna().distinct(), order_by
        ).select(
            (col("position") + len(numeric) - 1).cast("int"),
            concat_ws("_", "column_name", "level"),
            "column_name",
            "level",
        )
        numeric_slots = [(slot, name, name, None) for slot, name in enumerate(numeric)]
        slots = settle(
            create_local_df(df.sparkSession, numeric_slots, SLOT_SCHEMA)
            .coalesce(1)
            .union(indicators)
        )
        slot_counts = dict(slots.groupBy("source_column").count().collect())
        return cls(
            list(numeric),
            {name: slot_counts.get(name, 0) for name in categorical},
            slots,
        )

    def only(self, selected_slots: DataFrame) -> FeatureLayout:
        """Return a layout restricted to `selected_slots`, reindexed in their original order."""
        ranked = with_position(
            self.slots.join(selected_slots.select("slot"), "slot", "left_semi"),
            ["slot"],
        )
        slots = settle(
            ranked.withColumn("slot", (col("position") - 1).cast("int")).drop(
                "position"
            )
        )
        slot_counts = dict(slots.groupBy("source_column").count().collect())
        numeric = [name for name in self.numeric if name in slot_counts]
        return FeatureLayout(
            numeric, {name: slot_counts.get(name, 0) for name in self.n_levels}, slots
        )

    def save(self, directory: str) -> FeatureLayout:
        """Save the layout as a new version and return a copy backed by the saved data."""
        spark = self.slots.sparkSession
        with new_version(spark, directory) as path:
            write_json(
                spark,
                f"{path}/columns.json",
                {"numeric": self.numeric, "n_levels": self.n_levels},
            )
            return FeatureLayout(
                self.numeric, self.n_levels, write_parquet(self.slots, f"{path}/slots")
            )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> FeatureLayout:
        """Load the current version of a layout written by `save`."""
        path = get_current_version(spark, directory)
        return cls(
            **read_json(spark, f"{path}/columns.json"),
            slots=read_parquet(spark, f"{path}/slots"),
        )

    def _indicators(self) -> DataFrame:
        return self.slots.filter(col("level").isNotNull())

    def encode(self, df: DataFrame) -> DataFrame:
        """Add each row's non-zero `slots` in ascending order, their `slot_values`, and its active `indicators` by name.

        Missing numeric values, null levels and levels not in the layout produce no entry.
        """
        lookup_df = self._indicators().select(
            level_key(col("source_column"), "level"), struct("slot", "feature")
        )
        join_keys = {
            f"_found_{index}": level_key(lit(name), name)
            for index, name in enumerate(self.n_levels)
        }
        entries = [
            (lit(slot), finite_or_null(name)) for slot, name in enumerate(self.numeric)
        ]
        entries += [(col(f"{match_col}.slot"), lit(1.0)) for match_col in join_keys]
        active_entries = F.filter(
            array(
                *(
                    struct(slot.alias("slot"), value.alias("value"))
                    for slot, value in entries
                )
            ),
            lambda entry: entry.slot.isNotNull() & (entry.value != 0),
        )
        return (
            lookup_join_many(df, lookup_df, join_keys)
            .withColumn("_active", active_entries)
            .select(
                *map(column, df.columns),
                col("_active.slot").alias("slots"),
                col("_active.value").alias("slot_values"),
                array_compact(
                    array(*(f"{match_col}.feature" for match_col in join_keys))
                )
                .cast("array<string>")
                .alias("indicators"),
            )
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Reconstruct each categorical column as a string from `slots` alone; null if none of its indicators is set."""
        offsets = list(accumulate(self.n_levels.values(), initial=len(self.numeric)))
        active_slots = {
            name: _slot_within(*bounds)
            for name, bounds in zip(self.n_levels, pairwise(offsets))
        }
        return lookup_join_many(
            encoded_df, self._indicators().select("slot", "level"), active_slots
        )

    def dense_values(self) -> Column:
        """Return the encoded row as a dense array. Intended for layouts with few slots."""
        values_by_slot = map_from_arrays("slots", "slot_values")

        def value_at(default: Column, slot: Column) -> Column:
            return when(array_contains("slots", slot), values_by_slot[slot]).otherwise(
                default
            )

        return transform(array_repeat(lit(0.0), self.width), value_at)

    def vector(self) -> Column:
        """Return the encoded row as a sparse MLlib vector."""
        return sparse_vector(self.width, "slots", "slot_values")


def level_key(column_name: Column, level: ColumnOrName) -> Column:
    """Build a string join key for a (column name, level) pair. The name is length-prefixed to prevent collisions."""
    return concat(
        length(column_name).cast("string"),
        lit(":"),
        column_name,
        column(level).cast("string"),
    )


def _slot_within(start: int, stop: int) -> Column:
    return get(F.filter("slots", lambda slot: (slot >= start) & (slot < stop)), 0)


def sparse_vector(size: int, indices: ColumnOrName, values: ColumnOrName) -> Column:
    """Build a sparse MLlib vector from ascending indices and their values, without a Python UDF."""
    # Spark cannot cast a struct to a vector, but `from_json` can parse one from the same fields.
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        column(indices).alias("indices"),
        column(values).alias("values"),
    )
    wrapper_schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(fields.alias("vector"))), wrapper_schema)["vector"]


def source_column(feature: ColumnOrName, columns: Sequence[str]) -> Column:
    """Infer a feature's source column when its layout is unknown.

    Return the longest column name that either equals the feature name or is a prefix of it followed by `_`.
    """
    name = concat(column(feature), lit("_"))
    longest_first = lit(sorted(columns, key=len, reverse=True))
    return get(
        F.filter(
            longest_first, lambda source: name.startswith(concat(source, lit("_")))
        ),
        0,
    )


def with_noise_controls(df: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a random ten-level category and a random binary flag as feature importance baselines.

    A feature that is no more important to a model than these controls is not useful.
    """
    category, flag = NOISE_COLUMNS
    return df.withColumns(
        {
            category: choice(key, 10, seed, category).cast("string"),
            flag: choice(key, 2, seed, flag),
        }
    )
