"""Low-dimensional dense feature arrays for tree models, which do not support missing values."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, count, lit, zip_with

from tablewright.errors import InputError
from tablewright.functions.columns import ColumnOrName, column, constant, finite_or_null
from tablewright.functions.randomness import DEFAULT_SEED, draw
from tablewright.models.inputs import Features
from tablewright.operators.encoding import level_key
from tablewright.operators.joins import lookup_join_many
from tablewright.operators.reshaping import melt_levels, melt_numbers
from tablewright.runtime.reuse import cached
from tablewright.runtime.sizing import shard_count
from tablewright.runtime.workspace import settle
from tablewright.sources.files import read_json, write_json
from tablewright.sources.store import read_parquet, write_parquet

INPUTS = "inputs"
# Smoothing pseudocount that shrinks each target encoding toward zero, which keeps rare levels from overfitting.
PRIOR_ROWS = 20.0


def compute_column_means(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, float]:
    """Return the mean of each column's finite values, or 0 if it has none."""
    means = dict(
        melt_numbers(train_df, columns).groupBy("column_name").avg("value").collect()
    )
    return {name: means.get(name) or 0.0 for name in columns}


def imputed_array(means: Mapping[str, float]) -> Column:
    """Combine the columns in `means` into one array, imputing null and non-finite values with the column mean."""
    fill_values = constant(list(means.values()), "array<double>")
    return zip_with(
        Features(list(means)).numbers(),
        fill_values,
        lambda value, mean: coalesce(finite_or_null(value), mean),
    )


def imputed_columns(means: Mapping[str, float]) -> dict[str, Column]:
    """Return an expression for each column in `means` that imputes null and non-finite values with its mean."""
    return {
        name: coalesce(finite_or_null(name), lit(mean)) for name, mean in means.items()
    }


@dataclass(frozen=True)
class NumericInputs:
    """Mean-imputed numeric features."""

    means: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, numeric: Sequence[str]) -> NumericInputs:
        """Compute the column means from the training data."""
        return cls(compute_column_means(train_df, numeric))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `inputs` array column."""
        return df.withColumn(INPUTS, imputed_array(self.means))


@dataclass(frozen=True)
class TargetEncodedInputs:
    """Mean-imputed numeric features followed by one target-encoded feature per categorical column.

    A level is encoded as the smoothed deviation of its mean label from the global mean. This orders the levels
    for tree splits and needs only one feature regardless of cardinality.
    """

    means: dict[str, float]
    categorical: list[str]
    effects: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        label: ColumnOrName,
    ) -> TargetEncodedInputs:
        """Compute the column means and target encodings from labelled rows."""
        train_df = train_df.withColumn("_label", column(label).cast("double"))
        means = compute_column_means(train_df, [*numeric, "_label"])
        mean_label = means.pop("_label")
        effects_df = (
            melt_levels(train_df, categorical, ["_label"])
            .dropna()
            .groupBy(level_key(col("column_name"), "level").alias("level_key"))
            .agg(
                (F.sum(col("_label") - mean_label) / (count("*") + PRIOR_ROWS)).alias(
                    "effect"
                )
            )
        )
        return cls(means, list(categorical), settle(effects_df))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `inputs` array column. Null and unseen levels are encoded as 0."""
        join_keys = {
            f"_effect_{index}": level_key(lit(name), name)
            for index, name in enumerate(self.categorical)
        }
        effects = array(*(coalesce(effect_col, lit(0.0)) for effect_col in join_keys))
        return (
            lookup_join_many(df, self.effects, join_keys)
            .withColumn(INPUTS, concat(imputed_array(self.means), effects))
            .drop(*join_keys)
        )

    def save(self, path: str) -> None:
        """Save the fitted encoder to a model directory."""
        write_json(
            self.effects.sparkSession,
            f"{path}/inputs.json",
            {"means": self.means, "categorical": self.categorical},
        )
        write_parquet(self.effects, f"{path}/effects")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TargetEncodedInputs:
        """Load an encoder written by `save`."""
        return cls(
            **read_json(spark, f"{path}/inputs.json"),
            effects=read_parquet(spark, f"{path}/effects"),
        )


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the MLlib vector column `features` from `inputs`, unless it already exists."""
    return (
        df
        if "features" in df.columns
        else df.withColumn("features", array_to_vector(INPUTS))
    )


@contextmanager
def fitting_rows(
    df: DataFrame, key: ColumnOrName, *columns: ColumnOrName, n_fits: int = 1
) -> Iterator[DataFrame]:
    """Yield `inputs` (if present), `features` and `columns`, evenly partitioned and cached for iterative MLlib training.

    MLlib's sampling depends on partitioning and row order. Both are derived from the key here, so fits are reproducible.
    Every partition shuffles statistics for every tree node, so `n_fits` concurrent fits get fewer partitions each.
    """
    n_rows = df.count()
    if not n_rows:
        raise InputError("there are no labelled rows to train on")
    input_col = INPUTS if INPUTS in df.columns else "features"
    keyed_df = df.select(
        input_col,
        *map(column, columns),
        draw(key, DEFAULT_SEED, "shards").alias("_draw"),
    )
    partitioned_df = (
        keyed_df.repartition(shard_count(n_rows, n_fits), "_draw")
        .sortWithinPartitions("_draw")
        .drop("_draw")
    )
    with cached(with_feature_vector(settle(partitioned_df))) as cached_df:
        yield cached_df
