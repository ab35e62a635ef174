"""A binary bag-of-words text classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, struct

from tablewright.explain.texts import Predict
from tablewright.functions.columns import column
from tablewright.models.linear import ridge_logistic, with_weights
from tablewright.models.sparse_inputs import sorted_entries, with_slots
from tablewright.operators.encoding import sparse_vector
from tablewright.operators.joins import lookup_join
from tablewright.operators.tokens import WORDS, rewrite_words, count_words
from tablewright.runtime.workspace import settle


@dataclass(frozen=True)
class BagOfWordsModel:
    """Logistic regression on word counts, with a `term, weight` table covering the training vocabulary."""

    intercept: float
    weights: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, key: str, label: str) -> BagOfWordsModel:
        """Fit the model on documents with a `words` column and a 0/1 label."""
        vocabulary = with_slots(count_words(documents).select("term"))
        tokens = documents.select(
            column(key), column(label).alias("label"), explode(WORDS).alias("term")
        )
        term_counts = (
            lookup_join(tokens, vocabulary, "term", "inner")
            .groupBy(column(key), "label", "slot")
            .count()
        )
        entries_df = term_counts.groupBy(column(key), "label").agg(
            sorted_entries("count").alias("entries")
        )
        features = sparse_vector(
            vocabulary.count(), col("entries.slot"), col("entries.value")
        )
        train_df = settle(entries_df.select(features.alias("features"), "label"))
        model = ridge_logistic(train_df.count()).fit(train_df)
        return cls(
            model.intercept,
            settle(with_weights(vocabulary, model.coefficients.toArray()).drop("slot")),
        )

    def annotate(self, documents: DataFrame, key: str) -> DataFrame:
        """Replace each element of `words` with a struct of its `term` and weight (`value`, 0 if out of vocabulary)."""
        return rewrite_words(
            documents,
            key,
            self.weights,
            lambda word, weight: struct(
                word.alias("term"), coalesce(weight, lit(0.0)).alias("value")
            ),
        )

    def predictor(self) -> Predict:
        """Return a serializable function that maps a text's word weights and counts to the probability of class 1."""
        intercept = self.intercept
        return lambda weights, counts: 0.5 + 0.5 * np.tanh(
            (counts @ weights + intercept) / 2
        )
