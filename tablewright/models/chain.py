"""Spark ML pipeline stages for preprocessing and a neural network, tuned, saved and loaded as one model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from tablewright.functions.classes import argmax_class
from tablewright.models.dense_inputs import compute_column_means, imputed_array
from tablewright.models.inputs import Features, FeatureSpace
from tablewright.models.layers import NetworkParams
from tablewright.models.network import Network
from tablewright.models.trainer import Candidate, network_trainer
from tablewright.operators.splitting import SPLIT, TRAIN
from tablewright.operators.validation import check_classes
from tablewright.runtime.workspace import settle

ParamMap = dict[Param, Any]


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages whose params are passed as keyword arguments and persisted as JSON."""

    def __init__(self, **values: Any):
        super().__init__()
        self._set(**values)


class MeanFiller(_Stage, Estimator, HasInputCols, HasOutputCol):
    """Mean imputer for null and non-finite values. Unlike MLlib's Imputer, it accepts columns with no valid values."""

    def _fit(self, dataset: DataFrame) -> MeanFillerModel:
        return self._copyValues(
            MeanFillerModel(
                means=list(compute_column_means(dataset, self.getInputCols()).values())
            )
        )


class MeanFillerModel(_Stage, Model, HasInputCols, HasOutputCol):
    """Imputes the input columns and assembles them into a single vector column."""

    means = Param(
        Params._dummy(),
        "means",
        "the fill of each input column",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = dict(zip(self.getInputCols(), self.getOrDefault(self.means)))
        return dataset.withColumn(
            self.getOutputCol(), array_to_vector(imputed_array(means))
        )


class _NetworkStage(
    _Stage,
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
):
    """Base class for stages that read the `featuresCol` vector and raw or indexed categoricals in `inputCols`."""

    def _with_numbers(self, dataset: DataFrame, features: Features) -> DataFrame:
        feature_array = vector_to_array(self.getFeaturesCol())
        return dataset.withColumns(
            {name: feature_array[i] for i, name in enumerate(features.numeric)}
        )


class NetworkClassifier(_NetworkStage, Estimator):
    """Trains a feed-forward classifier on all labelled rows for a fixed number of epochs. Labels may be strings."""

    keyCol = Param(
        Params._dummy(),
        "keyCol",
        "the key by which rows are dealt and ordered",
        TypeConverters.toString,
    )
    hidden = Param(
        Params._dummy(),
        "hidden",
        "the units of each hidden layer",
        TypeConverters.toListInt,
    )
    epochs = Param(
        Params._dummy(),
        "epochs",
        "how often every row is trained on",
        TypeConverters.toInt,
    )
    settings = Param(Params._dummy(), "settings", "further fields of NetworkParams")

    def __init__(self, **values: Any):
        super().__init__(**values)
        self._setDefault(inputCols=[], hidden=[64], epochs=100, settings={})

    def _fit(self, dataset: DataFrame) -> NetworkClassifierModel:
        return next(self.fitMultiple(dataset, [{}]))[1]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[ParamMap]
    ) -> Iterator[tuple[int, Model]]:
        """Fit one model per param map, sharing passes over the data when all of them read the same columns."""
        if not all(
            set(param_map) <= {self.hidden, self.epochs, self.settings}
            for param_map in paramMaps
        ):
            return super().fitMultiple(dataset, paramMaps)
        key = self.getOrDefault(self.keyCol)
        label = self.getLabelCol()
        categorical = self.getInputCols()
        train_df = settle(
            dataset.select(self.getFeaturesCol(), key, label, *categorical).dropna(
                subset=label
            )
        )
        classes = check_classes(train_df, label)
        features = Features(
            [f"_number_{i}" for i in range(len(train_df.first()[0]))], categorical
        )
        train_df = self._with_numbers(train_df, features).selectExpr(
            "*", f"'{TRAIN}' as {SPLIT}"
        )
        with network_trainer(
            train_df, key, label, FeatureSpace.fit(train_df, features), classes
        ) as trainer:
            results = trainer.fit(
                [
                    Candidate(self.copy(param_map)._network_params())
                    for param_map in paramMaps
                ]
            )
        return enumerate(
            [
                self._copyValues(NetworkClassifierModel(result.network))
                for result in results
            ]
        )

    def _network_params(self) -> NetworkParams:
        hidden, epochs, settings = map(
            self.getOrDefault, (self.hidden, self.epochs, self.settings)
        )
        defaults = {
            "dropout": [0.25] * len(hidden),
            "max_epochs": epochs,
            "patience": epochs,
            "epochs_per_sync": 10,
        }
        return NetworkParams(hidden, **defaults | settings)


class NetworkClassifierModel(_NetworkStage, Model):
    """Adds an array of class probabilities from `network` and the most probable class as the prediction."""

    def __init__(self, network: Network | None = None):
        super().__init__()
        self.network = network

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.network.space.features
        probability_col = self.getProbabilityCol()
        scored_df = self.network.transform(
            self._with_numbers(dataset, features), probability_col
        ).drop(*features.numeric)
        return scored_df.withColumn(
            self.getPredictionCol(), argmax_class(probability_col, self.network.classes)
        )

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the network and its class list alongside the params."""
        return _NetworkWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with `write`."""
        return _NetworkReader(cls)


class _NetworkWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.network.save(self.sparkSession, path)


class _NetworkReader(DefaultParamsReader):
    def load(self, path: str) -> NetworkClassifierModel:
        model = super().load(path)
        model.network = Network.load(self.sparkSession, path)
        return model


class SharedStagePipeline(Pipeline):
    """A pipeline that fits its preprocessing stages only once when the param maps affect only the final stage."""

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[ParamMap]
    ) -> Iterator[tuple[int, Model]]:
        """Fit a standard `PipelineModel` for each param map."""
        *preprocessing_stages, estimator = self.getStages()
        if any(
            param.parent != estimator.uid
            for param_map in paramMaps
            for param in param_map
        ):
            return super().fitMultiple(dataset, paramMaps)
        preprocessor = Pipeline(stages=preprocessing_stages).fit(dataset)
        models = estimator.fitMultiple(preprocessor.transform(dataset), paramMaps)
        return iter(
            [
                (index, PipelineModel([*preprocessor.stages, model]))
                for index, model in models
            ]
        )


def build_network_pipeline(
    key: str,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    **network: Any,
) -> SharedStagePipeline:
    """Build a pipeline that imputes and standardises numeric columns, indexes categoricals and trains a network.

    Null and unseen categories map to the same index.
    """
    stages = [
        MeanFiller(inputCols=list(numeric), outputCol="_filled"),
        StandardScaler(inputCol="_filled", outputCol="_standardized", withMean=True),
    ]
    if indexed_cols := [f"_code_{i}" for i in range(len(categorical))]:
        indexer_params = {"handleInvalid": "keep", "stringOrderType": "alphabetAsc"}
        stages.append(
            StringIndexer(
                inputCols=list(categorical), outputCols=indexed_cols, **indexer_params
            )
        )
    column_params = {
        "featuresCol": "_standardized",
        "inputCols": indexed_cols,
        "keyCol": key,
        "labelCol": label,
    }
    return SharedStagePipeline(
        stages=[*stages, NetworkClassifier(**column_params | network)]
    )
