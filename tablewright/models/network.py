"""Scoring, saving and loading of fitted feed-forward networks."""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tablewright.models import OUTPUTS_COLUMN
from tablewright.models.inputs import Features, FeatureSpace, Inputs
from tablewright.models.layers import Layers, NetworkParams, softmax
from tablewright.runtime.arrays import matrix_to_list_array
from tablewright.sources.files import read_bytes, read_json, write_bytes, write_json

ROWS_PER_FORWARD_PASS = 512
# Clip inputs at this many standard deviations; beyond that, a squared gradient would overflow float32.
OVERFLOW_DEVIATIONS = 1e9
# The last digits of a matrix product depend on a row's position in its batch. Round so equal rows get equal outputs.
OUTPUT_DIGITS = 10
ARRAY_FIELDS = ("center", "scale", "id_mask", "weights")


@dataclass(frozen=True)
class Network:
    """A regressor if `classes` is None, otherwise a classifier with one probability per class.

    Numeric features are standardised by `center` and `scale`, and missing values are imputed with the training mean.
    Features not selected for the model have a scale of 0 or are masked out by `id_mask`.
    """

    space: FeatureSpace
    params: NetworkParams
    classes: Sequence | None
    label_center: float
    label_scale: float
    center: np.ndarray
    scale: np.ndarray
    id_mask: np.ndarray
    weights: np.ndarray | None = None

    @property
    def has_table(self) -> bool:
        """Whether the network has categorical or text features, and therefore an embedding table."""
        return bool(self.space.levels)

    @property
    def n_places(self) -> int:
        """The number of fixed-position ids per row."""
        return len(self.space.features.text_sources)

    @property
    def sizes(self) -> list[int]:
        """The layer sizes: numeric inputs, units in each hidden layer, and outputs."""
        return [
            len(self.center),
            *self.params.hidden,
            len(self.classes) if self.classes else 1,
        ]

    def initial_weights(self) -> np.ndarray:
        """Return the initial weight vector for training."""
        n_embeddings = self.space.n_ids if self.has_table else 0
        weights = Layers.initial_weights(
            self.sizes, self.n_places, n_embeddings, self.params.seed
        )
        if self.space.features.has_bag:
            # Break symmetry: zero-initialised word embeddings would update alike and cause dead units before diverging.
            n_bag_weights = (
                len(self.space.levels[self.space.features.sequence]) * self.sizes[1]
            )
            rng = np.random.default_rng(self.params.seed)
            weights[len(weights) - n_bag_weights :] = rng.uniform(
                -0.05, 0.05, n_bag_weights
            )
        return weights

    def standardize(self, inputs: Inputs, dtype: np.dtype) -> Inputs:
        """Standardise, clip and impute the numeric inputs, and mask the ids of unselected features."""
        with np.errstate(over="ignore", invalid="ignore"):
            z_scores = inputs.values - self.center
            z_scores *= self.scale
        values = z_scores.clip(
            -OVERFLOW_DEVIATIONS, OVERFLOW_DEVIATIONS, z_scores
        ).astype(dtype, copy=False)
        values[np.isnan(values)] = 0
        ids = inputs.ids * self.id_mask.take(inputs.ids)
        uses_bags = inputs.bags and self.id_mask[inputs.bags.ids].all()
        return Inputs(values, ids, inputs.bags if uses_bags else None)

    def outputs(self, standardized: Inputs, weights: np.ndarray) -> np.ndarray:
        """Predict class probabilities, or the label on its original scale, using the given weights."""
        layers = Layers(weights, self.sizes, self.n_places)
        batch_slices = (
            slice(start, start + ROWS_PER_FORWARD_PASS)
            for start in range(0, len(standardized.ids) + 1, ROWS_PER_FORWARD_PASS)
        )
        return self.finished(
            np.vstack(
                [
                    layers.forward(standardized.take(rows), self.params)[0]
                    for rows in batch_slices
                ]
            )
        )

    def finished(self, raw_outputs: np.ndarray) -> np.ndarray:
        """Convert the last layer's raw outputs to class probabilities, or to the label's original scale."""
        raw_outputs = raw_outputs.astype(np.float64, copy=False)
        if self.classes:
            return softmax(raw_outputs).round(OUTPUT_DIGITS)
        return raw_outputs.round(OUTPUT_DIGITS) * self.label_scale + self.label_center

    def transform(self, df: DataFrame, output_col: str = OUTPUTS_COLUMN) -> DataFrame:
        """Add a column with the network's outputs. Requires no shuffle and supports streaming DataFrames."""

        @arrow_udf("array<double>")
        def network_outputs(numbers: pa.Array, texts: pa.Array) -> pa.Array:
            inputs = self.standardize(self.space.encode(numbers, texts), np.float64)
            return matrix_to_list_array(
                self.outputs(inputs, self.weights.astype(np.float64))
            )

        return df.withColumn(
            output_col,
            network_outputs(self.space.features.numbers(), self.space.features.texts()),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the network to a directory as JSON and NumPy arrays. Nothing is pickled."""
        metadata, buffer = asdict(self), io.BytesIO()
        np.savez(buffer, **{name: metadata.pop(name) for name in ARRAY_FIELDS})
        write_json(spark, f"{path}/network.json", metadata)
        write_bytes(spark, f"{path}/network.npz", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Network:
        """Load a network written by `save`."""
        metadata = read_json(spark, f"{path}/network.json")
        space = metadata.pop("space")
        return cls(
            space=FeatureSpace(Features(**space.pop("features")), **space),
            params=NetworkParams(**metadata.pop("params")),
            **metadata,
            **np.load(io.BytesIO(read_bytes(spark, f"{path}/network.npz"))),
        )
