"""Document toxicity scoring with FTRL-proximal logistic regression on hashed word features (McMahan et al., 2013).

Each coordinate has its own learning rate, and L1 regularisation keeps uninformative weights at exactly zero. The
resulting sparse model is only a few kilobytes and is broadcast, so scoring a corpus needs no shuffle.

Each feature is scaled by the magnitude of its naive Bayes log-count ratio (Wang and Manning, 2012). This prevents the
thousands of neutral words in a long text from outweighing a single insult.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, count_if, desc, lit

from tablewright.errors import InputError
from tablewright.functions.columns import column
from tablewright.functions.randomness import DEFAULT_SEED, choice, draw, uniform
from tablewright.llm.documents import select_id_and_text, sanitize_text
from tablewright.llm.groups import checkpoint_with_cleanup
from tablewright.llm.ragged import row_sums
from tablewright.llm.word_features import WordFeatureHasher
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import with_running_total
from tablewright.runtime.arrays import Batches
from tablewright.runtime.blocks import PARTIAL_VECTOR_SCHEMA, sum_vectors
from tablewright.runtime.ragged import (
    to_binary_array,
    get_bytes_and_offsets,
    pack_rows,
    split_text_batches,
    unpack_rows,
)
from tablewright.runtime.sizing import shard_count
from tablewright.sources.files import read_json, write_json

SLICE_BYTES = 1 << 20
# Number of buckets packed into each row of a task's partial aggregates.
PAGE_BUCKETS = 1 << 14
# Additive smoothing: toxic rates are estimated as if this many extra rows had the prior rate.
PRIOR_PSEUDOCOUNT = 5
PRIOR_TOXIC_RATE = 0.1
# Pattern features are down-weighted because each word contributes to several of them.
PATTERN_FEATURE_VALUE = 0.25


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-proximal optimizer with per-coordinate learning rate `alpha` / (`beta` + sqrt(sum of squared gradients)).

    The state has one row per coordinate: adjusted gradient sum z, sum of squared gradients and sum of proximal terms.
    """

    alpha: float = 0.4
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.0
    n_epochs: int = 5

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative loss. A weight is zero unless |z| exceeds `l1`."""
        z, _, proximal = state.T
        return (z.clip(-self.l1, self.l1) - z) / (
            self.beta / self.alpha + proximal + self.l2
        )

    def learn(
        self,
        state: np.ndarray,
        values: np.ndarray,
        offset: float,
        label: int,
        weight: float,
    ) -> np.ndarray:
        """Apply the update for one example and return the new state of its coordinates."""
        weights = self.weights(state)
        sum_squares = state[:, 1]
        gradients = weight * (_sigmoid(offset + weights @ values) - label) * values
        proximal = (
            np.sqrt(sum_squares + gradients**2) - np.sqrt(sum_squares)
        ) / self.alpha
        return state + np.column_stack(
            [gradients - proximal * weights, gradients**2, proximal]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic model. A text's log odds are the `intercept` plus the `weights` of the `buckets` it contains."""

    features: WordFeatureHasher
    intercept: float
    buckets: list[int]
    weights: list[float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        max_examples: int = 40_000,
        features: WordFeatureHasher = WordFeatureHasher(),
        learner: FtrlOptimizer = FtrlOptimizer(),
        seed: int = DEFAULT_SEED,
    ) -> ToxicityModel:
        """Train on the full texts of a hash-based sample of about `max_examples` labelled ids, or all if fewer.

        In each epoch, all shards start from the same state and weight their examples by the number of shards, and Spark
        averages the resulting states. Labels other than 0 and 1, null ids and labels without a document are ignored.
        Duplicate ids are reduced to their highest label and their first text in code point order. With no training
        examples, every text scores `PRIOR_TOXIC_RATE`.
        """
        examples, n_shards = _sample_training_examples(
            select_id_and_text(docs, key, text), labels, key, label, max_examples, seed
        )
        n_examples, n_toxic = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        toxic_rate = (n_toxic + PRIOR_PSEUDOCOUNT * PRIOR_TOXIC_RATE) / (
            n_examples + PRIOR_PSEUDOCOUNT
        )
        buckets, values = _select_candidate_buckets(
            examples, features, toxic_rate, learner
        )

        # The last coordinate is the intercept, which is active in every example.
        offset = math.log(toxic_rate / (1 - toxic_rate))
        values = np.append(values, 1)
        encoded_df = checkpoint_with_cleanup(
            examples.mapInArrow(
                partial(_encode_features, features, buckets),
                "label int, coordinates binary",
            )
        )
        state = np.zeros((len(values), 3))
        for _ in range(learner.n_epochs if n_examples else 0):
            run_epoch = partial(_run_epoch, learner, state, values, offset, n_shards)
            pages = (
                _sum_shard_matrices(encoded_df, run_epoch, np.float64, 3)
                .toArrow()
                .sort_by("id")
            )
            deltas = unpack_rows(pages["vector"], np.float64, 3 * PAGE_BUCKETS).reshape(
                len(pages), -1, 3
            )
            state = (
                state + deltas.swapaxes(0, 1).reshape(-1, 3)[: len(state)] / n_shards
            )
        *weights, bias = (learner.weights(state) * values).tolist()
        return cls(
            features,
            offset + bias,
            buckets[np.flatnonzero(weights)].tolist(),
            list(filter(None, weights)),
        )

    def score(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return `(key, score)` for every row: the probability that it is toxic, based only on its full text.

        Null text is treated as empty and scored by the intercept alone. Each pattern counts once per text, even if
        repeated. Ids may be null or duplicated, other columns are ignored, and empty input returns no rows.
        """
        scorer = self._scorer(docs.sparkSession)
        return (
            select_id_and_text(docs, key, text)
            .mapInArrow(scorer, "id long, score double")
            .toDF(key, "score")
        )

    def threshold(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_false_alarms: float = 0.01,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
    ) -> float:
        """Return the lowest score threshold whose false positive rate is at most `max_false_alarms`.

        It is computed exactly over all rows whose id is labelled 0, so those should be held out from `fit`. Labels are
        handled as in `fit`, and tied scores fall on the same side. With no clean documents, nothing is flagged.
        """
        if not 0 <= max_false_alarms < 1:
            raise InputError("the share of false alarms must be from 0 to below 1")
        clean_ids = checkpoint_with_cleanup(
            _get_valid_labels(labels, key, label).filter("label = 0").select("id")
        )
        clean_scores = self.score(
            lookup_join(
                select_id_and_text(docs, key, text), clean_ids, "id", "left_semi"
            ),
            "id",
        )
        ranked = with_running_total(
            checkpoint_with_cleanup(clean_scores.groupBy("score").count()),
            [desc("score")],
            "count",
        )
        exceeds_max_fpr = col("before") + col("count") > max_false_alarms * col("total")
        max_unflagged_score = (
            ranked.filter(exceeds_max_fpr)
            .agg(coalesce(F.max("score"), lit(1.0)))
            .first()[0]
        )
        return math.nextafter(max_unflagged_score, math.inf)

    def keep_clean(
        self, docs: DataFrame, threshold: float, text: str = "text"
    ) -> DataFrame:
        """Return rows scoring below `threshold`, preserving all columns regardless of name. Does not shuffle."""
        scorer = self._scorer(docs.sparkSession)

        @arrow_udf("double")
        def toxicity(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            batches = (
                pa.record_batch({"id": pa.nulls(len(chunk)), "text": chunk})
                for chunk in texts
            )
            return (batch["score"] for batch in scorer(batches))

        return docs.filter(toxicity(sanitize_text(text)) < threshold)

    def _scorer(self, spark: SparkSession) -> Callable[[Batches], Batches]:
        """Return a function that maps `id, text` batches to `id, score` batches."""
        features = self.features
        intercept = self.intercept
        # Safe to broadcast: there is at most one weight per bucket, regardless of corpus size.
        broadcast_model = spark.sparkContext.broadcast(
            (np.array(self.buckets, np.int32), np.array(self.weights))
        )

        def score_batches(batches: Batches) -> Batches:
            buckets, weights = broadcast_model.value
            for chunk, indices, offsets in _lookup_bucket_indices(
                features, buckets, batches
            ):
                log_odds = intercept + row_sums(weights[indices], offsets)
                yield pa.record_batch({"id": chunk["id"], "score": _sigmoid(log_odds)})

        return score_batches

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON in the directory `path`."""
        write_json(spark, f"{path}/toxicity.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by `save`."""
        params = read_json(spark, f"{path}/toxicity.json")
        return cls(**params | {"features": WordFeatureHasher(**params["features"])})


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _get_valid_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    typed_df = labels.select(
        column(key).cast("long").alias("id"),
        column(label).try_cast("double").alias("label"),
    )
    return (
        typed_df.dropna()
        .filter("label in (0, 1)")
        .groupBy("id")
        .agg(F.max("label").cast("int").alias("label"))
    )


def _sample_training_examples(
    texts: DataFrame,
    labels: DataFrame,
    key: str,
    label: str,
    max_examples: int,
    seed: int,
) -> tuple[DataFrame, int]:
    """Return the sampled `label, text` rows, partitioned and ordered deterministically by id, and the shard count."""
    valid_labels = _get_valid_labels(labels, key, label)
    n_labels = valid_labels.count()
    sampled_labels = checkpoint_with_cleanup(
        valid_labels.filter(
            uniform("id", seed, "examples") < max_examples / max(n_labels, 1)
        )
    )
    examples = (
        lookup_join(texts, sampled_labels, "id", "inner")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    n_shards = shard_count(min(max_examples, n_labels))
    partitioned_df = examples.repartitionById(
        n_shards, choice("id", n_shards, seed, "shards")
    )
    return (
        checkpoint_with_cleanup(
            partitioned_df.sortWithinPartitions(draw("id", seed, "order")).drop("id")
        ),
        n_shards,
    )


def _n_pages(n_rows: int) -> int:
    return math.ceil(n_rows / PAGE_BUCKETS)


def _sum_shard_matrices(
    shards: DataFrame,
    matrix_fn: Callable[[Batches], np.ndarray],
    dtype: type,
    width: int,
) -> DataFrame:
    """Sum the per-shard matrices and return `id, vector` pages, with matrix rows assigned to pages round-robin."""

    def emit_pages(batches: Batches) -> Batches:
        matrix = matrix_fn(batches)
        partition_id = TaskContext.get().partitionId()
        for page in range(n_pages := _n_pages(len(matrix))):
            rows = matrix[page::n_pages].ravel()
            vector = pack_rows(
                np.pad(rows, (0, PAGE_BUCKETS * width - len(rows)))[None]
            )
            yield pa.record_batch(
                {"id": [page], "block": [partition_id], "vector": vector}
            )

    return sum_vectors(
        shards.mapInArrow(emit_pages, PARTIAL_VECTOR_SCHEMA),
        dtype,
        PAGE_BUCKETS * width,
    )


def _select_candidate_buckets(
    examples: DataFrame,
    features: WordFeatureHasher,
    share: float,
    learner: FtrlOptimizer,
) -> tuple[np.ndarray, ...]:
    """Return the buckets whose initial gradient, summed over all epochs, exceeds `l1`, and their feature values."""

    def count_by_label(batches: Batches) -> np.ndarray:
        counts = np.zeros(2 * features.n_buckets, np.int32)
        for chunk in split_text_batches(batches, SLICE_BYTES):
            buckets, offsets = features.of(chunk["text"])
            np.add.at(
                counts,
                2 * buckets + np.repeat(chunk["label"].to_numpy(), np.diff(offsets)),
                np.int32(1),
            )
        return counts.reshape(-1, 2)

    def filter_buckets(batches: Batches) -> Batches:
        for batch in batches:
            pages = unpack_rows(batch["vector"], np.int32, 2 * PAGE_BUCKETS)
            for page, counts in zip(batch["id"].to_pylist(), pages):
                n_clean, n_toxic = counts.reshape(-1, 2).T
                buckets = page + np.arange(PAGE_BUCKETS) * _n_pages(features.n_buckets)
                values = np.abs(
                    np.log(
                        (n_toxic / share + PRIOR_PSEUDOCOUNT)
                        / (n_clean / (1 - share) + PRIOR_PSEUDOCOUNT)
                    )
                )
                values[buckets >> features.word_bits > 0] *= PATTERN_FEATURE_VALUE
                is_candidate = (
                    np.abs(n_toxic - share * (n_toxic + n_clean))
                    * values
                    * learner.n_epochs
                    > learner.l1
                )
                yield pa.record_batch(
                    {"bucket": buckets[is_candidate], "value": values[is_candidate]}
                )

    candidates = _sum_shard_matrices(examples, count_by_label, np.int32, 2).mapInArrow(
        filter_buckets, "bucket long, value double"
    )
    return tuple(
        values.to_numpy() for values in candidates.toArrow().sort_by("bucket").columns
    )


def _lookup_bucket_indices(
    features: WordFeatureHasher, buckets: np.ndarray, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each chunk of texts with a ragged array (indices, offsets) of its features in the sorted `buckets`."""
    bucket_mask = np.zeros(features.n_buckets, bool)
    bucket_mask[buckets] = True
    for chunk in split_text_batches(batches, SLICE_BYTES):
        matched_buckets, offsets = features.of(chunk["text"], bucket_mask)
        yield chunk, np.searchsorted(buckets, matched_buckets), offsets


def _encode_features(
    features: WordFeatureHasher, buckets: np.ndarray, batches: Batches
) -> Batches:
    for chunk, indices, offsets in _lookup_bucket_indices(features, buckets, batches):
        with_intercept = np.insert(indices, offsets[1:], len(buckets)).astype(np.int32)
        coordinates = to_binary_array(with_intercept, offsets + np.arange(len(offsets)))
        yield pa.record_batch({"label": chunk["label"], "coordinates": coordinates})


def _run_epoch(
    learner: FtrlOptimizer,
    before: np.ndarray,
    values: np.ndarray,
    offset: float,
    n_shards: int,
    batches: Batches,
) -> np.ndarray:
    """Train for one epoch on a shard's examples and return the state delta."""
    state = before.copy()
    for batch in batches:
        packed, byte_offsets = get_bytes_and_offsets(batch["coordinates"])
        for label, (start, end) in zip(
            batch["label"].to_pylist(), pairwise(byte_offsets)
        ):
            indices = packed[start:end].view(np.int32)
            state[indices] = learner.learn(
                state[indices], values[indices], offset, label, n_shards
            )
    return state - before
