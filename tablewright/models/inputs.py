"""Encoding of network inputs: numeric features, categorical levels, and token sequences or bags of words."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, least, lit, posexplode

from tablewright.functions.columns import quoted
from tablewright.functions.text import pad_tokens
from tablewright.runtime.arrays import list_array_to_matrix
from tablewright.runtime.sizing import collect_model_table


class WordBags(NamedTuple):
    """The concatenated token ids of all rows. The ids of row i are `ids[bounds[i] : bounds[i + 1]]`."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, ids: np.ndarray, sizes: np.ndarray) -> WordBags:
        """Build bags from concatenated ids and the number of tokens in each bag."""
        return cls(ids, np.append(0, np.cumsum(sizes)))

    def take(self, rows: np.ndarray | slice) -> WordBags:
        """Return the selected rows."""
        starts = self.bounds[:-1][rows]
        sizes = self.bounds[1:][rows] - self.bounds[:-1][rows]
        indices = np.arange(sizes.sum()) + np.repeat(
            starts + sizes - np.cumsum(sizes), sizes
        )
        return WordBags.of_sizes(self.ids[indices], sizes)

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's row index and its pooling weight, 1 / sqrt(bag size)."""
        sizes = np.diff(self.bounds)
        row_indices = np.repeat(np.arange(len(sizes)), sizes)
        return row_indices, sizes[row_indices, None].astype(np.float32) ** -0.5


class Inputs(NamedTuple):
    """A batch of encoded rows.

    `values` holds the numeric features (NaN if missing), `ids` holds one id per categorical feature and token position
    (0 if missing), and `bags` holds the optional bags of words.
    """

    values: np.ndarray
    ids: np.ndarray
    bags: WordBags | None = None

    def take(self, rows: np.ndarray | slice) -> Inputs:
        """Return the selected rows."""
        values, ids = (
            arr[rows] if isinstance(rows, slice) else arr.take(rows, 0)
            for arr in (self.values, self.ids)
        )
        return Inputs(values, ids, self.bags and self.bags.take(rows))


@dataclass(frozen=True)
class Features:
    """The input columns of a model.

    `skewed` lists the long-tailed numeric columns, such as counts, which are log-scaled with asinh. `sequence` names a
    token array column whose last `sequence_length` tokens are used in order. If the length is 0, all tokens are used as
    a bag of words.
    """

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    skewed: Sequence[str] = ()
    sequence: str | None = None
    sequence_length: int = 0

    @property
    def has_bag(self) -> bool:
        """Whether the sequence column is treated as an unordered bag of words."""
        return bool(self.sequence) and not self.sequence_length

    def numbers(self) -> Column:
        """Return the numeric features as a single array column."""
        values = [f"cast({quoted(name)} as double)" for name in self.numeric]
        scaled = [
            f"asinh({value})" if name in self.skewed else value
            for name, value in zip(self.numeric, values)
        ]
        return expr(f"cast(array({', '.join(scaled)}) as array<double>)")

    def texts(self) -> Column:
        """Return one array column of the categorical levels, then the tokens (left-padded unless they form a bag)."""
        levels = [f"cast({quoted(name)} as string)" for name in self.categorical]
        level_array = expr(f"cast(array({', '.join(levels)}) as array<string>)")
        if not self.sequence:
            return level_array
        tokens = expr(f"coalesce({quoted(self.sequence)}, array())")
        if self.has_bag:
            return concat(level_array, tokens)
        return concat(
            level_array,
            pad_tokens(tokens, self.sequence_length, lit(None).cast("string")),
        )

    @property
    def text_sources(self) -> list[str]:
        """The source column of each fixed position in `texts`."""
        return [*self.categorical, *[self.sequence] * self.sequence_length]


@dataclass(frozen=True)
class FeatureSpace:
    """Features together with the vocabulary of categorical levels and tokens seen in training.

    Each vocabulary entry has its own weights, and its name is stored with them. Unseen values are treated as nulls.
    """

    features: Features
    levels: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Features, min_word_count: int = 1
    ) -> FeatureSpace:
        """Build the vocabulary in one pass: every level, and the tokens that occur at least `min_word_count` times."""
        n_categorical = len(features.categorical)
        if not n_categorical and not features.sequence:
            return cls(features)
        counts = (
            train_df.select(posexplode(features.texts()).alias("place", "level"))
            .dropna()
            .groupBy(least("place", lit(n_categorical)).alias("place"), "level")
            .count()
            .filter((col("place") < n_categorical) | (col("count") >= min_word_count))
        )
        return cls.of_levels(
            features,
            collect_model_table(counts.drop("count"), "levels and words").sort_by(
                "level"
            ),
        )

    @classmethod
    def of_levels(cls, features: Features, vocabulary: pa.Table) -> FeatureSpace:
        """Build a feature space from a table of `place` (source column index) and `level`, preserving level order."""
        sources = [*features.categorical, *filter(None, [features.sequence])]
        levels = [
            vocabulary.filter(pc.field("place") == index)["level"].to_pylist()
            for index in range(len(sources))
        ]
        return cls(features, dict(zip(sources, levels)))

    @property
    def n_ids(self) -> int:
        """The number of ids, including the reserved id 0."""
        return 1 + sum(map(len, self.levels.values()))

    @property
    def sources(self) -> dict[str, str]:
        """The source column of each encoded feature: numeric features, `<column>_<level>` indicators, the sequence."""
        numeric = self.features.numeric
        sequence = self.features.sequence
        indicators = {
            f"{name}_{level}": name
            for name in self.features.categorical
            for level in self.levels[name]
        }
        return (
            dict(zip(numeric, numeric))
            | indicators
            | ({sequence: sequence} if sequence else {})
        )

    def only(self, selected: Sequence[str]) -> FeatureSpace:
        """Return a copy with the numeric features and indicators restricted to `selected`."""
        included = set(selected)
        categorical = self.features.categorical
        numeric = [name for name in self.features.numeric if name in included]
        levels = {
            name: [
                level for level in self.levels[name] if f"{name}_{level}" in included
            ]
            for name in categorical
        }
        return FeatureSpace(
            replace(self.features, numeric=numeric), self.levels | levels
        )

    def masks(self, selected: Sequence[str] | None) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the numeric features and ids in the `selected` encoded features. None selects all."""
        included = set(self.sources if selected is None else selected)
        names = [
            name if name == self.features.sequence else f"{name}_{level}"
            for name, levels in self.levels.items()
            for level in levels
        ]
        id_mask = [False, *(name in included for name in names)]
        return np.array(
            [name in included for name in self.features.numeric], dtype=bool
        ), np.array(id_mask)

    def encode(self, numbers: pa.Array, texts: pa.Array) -> Inputs:
        """Encode one batch of `Features.numbers` and `Features.texts` as matrices."""
        features = self.features
        n_positions = len(self.features.text_sources)
        flat_texts = texts.flatten()
        sizes = texts.value_lengths().to_numpy()
        row_indices = np.repeat(np.arange(len(texts)), sizes)
        positions = np.arange(len(flat_texts)) - (np.cumsum(sizes) - sizes)[row_indices]
        ids = np.zeros(len(flat_texts), np.int32)
        offsets = accumulate(map(len, self.levels.values()), initial=1)
        for source_index, (levels, offset) in enumerate(
            zip(self.levels.values(), offsets)
        ):
            mask = np.minimum(positions, len(features.categorical)) == source_index
            ids[mask] = pc.add(
                pc.index_in(flat_texts.filter(mask), pa.array(levels, pa.string())),
                offset,
            ).fill_null(0)
        in_bag = (positions >= n_positions) & (ids > 0)
        bags = (
            WordBags.of_sizes(
                ids[in_bag], np.bincount(row_indices[in_bag], minlength=len(texts))
            )
            if features.has_bag
            else None
        )
        values = list_array_to_matrix(numbers, len(features.numeric))
        positional_ids = ids[positions < n_positions].reshape(len(texts), n_positions)
        return Inputs(
            np.where(np.isfinite(values), values, np.nan), positional_ids, bags
        )
