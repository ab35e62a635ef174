"""Sparse MLlib vectors with one feature for each category level and each term in the training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from tablewright.functions.columns import column
from tablewright.models.dense_inputs import compute_column_means, imputed_columns
from tablewright.operators.corpus import fit_idf, tfidf
from tablewright.operators.encoding import FeatureLayout, sparse_vector
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import with_position
from tablewright.runtime.sizing import collect_model_table
from tablewright.runtime.workspace import settle
from tablewright.sources.store import read_parquet, write_parquet


def with_slots(terms: DataFrame, first_slot: int = 0) -> DataFrame:
    """Assign each vocabulary `term` a vector index (`slot`), in code point order."""
    indexed = with_position(terms, ["term"], name="slot")
    return settle(
        indexed.withColumn("slot", (col("slot") + first_slot - 1).cast("int"))
    )


def sorted_entries(value_col: str) -> Column:
    """Return an aggregate expression that collects `(slot, value)` structs, sorted by ascending slot."""
    return sort_array(
        collect_list(struct("slot", column(value_col).cast("double").alias("value")))
    )


@dataclass(frozen=True)
class IndicatorInputs:
    """Mean-imputed numeric features followed by one-hot encoded levels, for evaluating each level separately."""

    means: dict[str, float]
    layout: FeatureLayout

    @classmethod
    def fit(
        cls, train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> IndicatorInputs:
        """Learn the column means and category levels."""
        return cls(
            compute_column_means(train, numeric),
            FeatureLayout.fit(train, numeric, categorical),
        )

    def describe(self) -> tuple[list[str], list[str]]:
        """Return the feature names and their source columns."""
        slots = collect_model_table(
            self.layout.slots.drop("level"), "names of the inputs"
        ).sort_by("slot")
        return slots["feature"].to_pylist(), slots["source_column"].to_pylist()

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the numeric columns and add the `features` vector."""
        encoded = self.layout.encode(df.withColumns(imputed_columns(self.means)))
        return encoded.select(
            *map(column, df.columns), self.layout.vector().alias("features")
        )


@dataclass(frozen=True)
class TfidfInputs:
    """One-hot encoded levels followed by the TF-IDF weights of `words`. `terms` has columns `term, idf, slot`."""

    layout: FeatureLayout
    terms: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, categorical: Sequence[str]) -> TfidfInputs:
        """Learn the category levels, the terms and their inverse document frequencies."""
        layout = FeatureLayout.fit(train, [], categorical)
        return cls(layout, with_slots(fit_idf(train), layout.width))

    def names(self, text_col: str) -> DataFrame:
        """Return `slot, source_column, feature` for every feature, with `text_col` as the terms' source column."""
        terms = self.terms.select("slot", lit(text_col), "term")
        return self.layout.slots.select("slot", "source_column", "feature").union(terms)

    def transform(self, df: DataFrame, key: str) -> DataFrame:
        """Add the `features` vector. Null or unseen levels and terms produce no entry."""
        weights = lookup_join(
            tfidf(df, key, self.terms.drop("slot")),
            self.terms.drop("idf"),
            "term",
            "inner",
        )
        entries = weights.groupBy(column(key)).agg(
            sorted_entries("weight").alias("_terms")
        )
        slots = concat("slots", coalesce("_terms.slot", array()))
        values = concat("slot_values", coalesce("_terms.value", array()))
        vector = sparse_vector(self.layout.width + self.terms.count(), slots, values)
        joined = self.layout.encode(df).join(entries, key, "left")
        return joined.select(*map(column, df.columns), vector.alias("features"))

    def save(self, path: str) -> None:
        """Write the feature layout and vocabulary to a model directory."""
        self.layout.save(f"{path}/layout")
        write_parquet(self.terms, f"{path}/terms")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TfidfInputs:
        """Load an instance written by `save`."""
        return cls(
            FeatureLayout.load(spark, f"{path}/layout"),
            read_parquet(spark, f"{path}/terms"),
        )
