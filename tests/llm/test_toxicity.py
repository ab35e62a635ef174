"""Tests for the toxicity model's features, FTRL update rule and held-out accuracy. All toxic texts are synthetic."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tablewright.llm import toxicity
from tablewright.llm.queries import document_toxicity
from tablewright.llm.toxicity import PRIOR_TOXIC_RATE, FtrlOptimizer, ToxicityModel
from tablewright.llm.word_features import WordFeatureHasher
from tests.llm.texts import (
    generate_random_text,
    inject_task_failure,
    with_conflicting_columns,
)
from tests.support.frames import auc, read_pandas_table
from tests.support.plans import get_physical_plan
from tests.support.tables import assert_same_rows

DOCS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"
SMALL_HASH_FEATURES = WordFeatureHasher(word_bits=16, pattern_bits=18)


def get_hash_buckets(*texts: str) -> list[set[int]]:
    buckets, offsets = WordFeatureHasher().of(pa.array(texts))
    return [
        set(doc_buckets.tolist()) for doc_buckets in np.split(buckets, offsets[1:-1])
    ]


@pytest.fixture(scope="module")
def model(table):
    """Fit a model on texts containing `you` and `turnip`, labelled toxic only when exactly one word separates them."""
    rng, docs, labels = random.Random(0), [], []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        gap_text = generate_random_text(
            1_000 + doc_id, 1 if is_toxic else rng.randint(4, 6)
        )
        docs.append(
            (doc_id, f"{generate_random_text(doc_id, 30)} you {gap_text} turnip")
        )
        labels.append((doc_id, int(is_toxic)))
    docs += [(None, "no id"), (400, None), *docs[:5]]
    labels += [(None, 1), (400, 0), (401, 1), (1, None), (2, 7), (0, 0)]
    conflicting_columns_df = table(DOCS, docs).selectExpr(
        "*", "1 as toxic", "2 as label", "3 as id"
    )
    return ToxicityModel.fit(
        conflicting_columns_df, table(LABELS, labels), features=SMALL_HASH_FEATURES
    )


def test_extracts_unigrams_bigrams_and_skip_grams_per_document():
    plain, noisy, overlapping, empty, single_word = get_hash_buckets(
        "a b c d", " A, b...C\nd! ", "a x c y", "?!", "é"
    )
    assert plain == noisy and len(plain) == 4 + 3 + 2 + 1
    assert len(plain & overlapping) == 3 and (len(empty), len(single_word)) == (0, 1)


def test_ftrl_update_matches_published_algorithm():
    rng = np.random.default_rng(0)
    optimizer = FtrlOptimizer(alpha=0.3, beta=0.7, l1=2.5, l2=0.2)
    state = np.zeros((6, 3))
    z = [0.0] * 6
    n = [0.0] * 6

    def compute_weight(i: int) -> float:
        return (
            0.0
            if abs(z[i]) <= 2.5
            else -(z[i] - math.copysign(2.5, z[i]))
            / ((0.7 + math.sqrt(n[i])) / 0.3 + 0.2)
        )

    for features in rng.normal(size=(60, 6)):
        label = int(features[0] > 0)
        weights = [compute_weight(i) for i in range(6)]
        state = optimizer.learn(state, features, 0.0, label, 1)
        error = 1 / (1 + math.exp(-features @ weights)) - label
        for i, gradient in enumerate(error * features):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.3 * weights[i]
            )
            n[i] += gradient**2
    assert optimizer.weights(state) == pytest.approx(
        [compute_weight(i) for i in range(6)]
    )
    assert compute_weight(0) > 1 and 0.0 in optimizer.weights(state)


def test_sparse_model_detects_skip_gram_at_end_of_long_text(spark, table, model, out):
    assert 0 < len(model.weights) < 50
    model.save(spark, out)
    long_text = generate_random_text(7, 30_000)
    rows = [
        (1, f"{long_text} You utter turnip!"),
        (2, f"{long_text} turnip you"),
        (3, None),
        (3, ""),
        (None, "you old turnip"),
    ]
    scores = ToxicityModel.load(spark, out).score(
        table(DOCS, rows).withColumn("score", lit("clash"))
    )
    predictions = scores.select("doc_id", col("score") > 0.5)
    assert_same_rows(
        predictions, [(1, True), (2, False), (3, False), (3, False), (None, True)]
    )


def test_threshold_limits_false_positive_rate_and_filter_preserves_columns(
    table, monkeypatch
):
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 10)
    weights = sorted(
        zip(
            (min(doc_buckets) for doc_buckets in get_hash_buckets("turnip", "swede")),
            (1.0, 3.0),
        )
    )
    model = ToxicityModel(WordFeatureHasher(), -2.0, *map(list, zip(*weights)))
    non_toxic_rows = list(
        enumerate(["swede", "turnip", "turnip", None, "", *["fine"] * 5])
    )
    rows = [
        *non_toxic_rows,
        (10, f"{generate_random_text(1, 30_000)} swede turnip"),
        (None, "turnip"),
        (None, "turnip"),
    ]
    docs = with_conflicting_columns(table(DOCS, rows))
    labels = table(LABELS, [*((doc_id, 0) for doc_id in range(12)), (10, 1), (None, 0)])
    # Two of the ten non-toxic documents may be false positives, but the second- and third-highest scores are tied.
    threshold = model.threshold(docs, labels, max_false_alarms=0.2)
    assert threshold == pytest.approx(1 / (1 + math.e))
    filtered_df = model.keep_clean(docs, threshold)
    assert filtered_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if "swede" not in (row[1] or "")],
    )
    assert (
        model.threshold(docs, table(LABELS, [])) > 1
        and model.keep_clean(table(DOCS, []), 0.5).isEmpty()
    )


def test_scores_default_to_prior_without_training_examples(table):
    model = ToxicityModel.fit(
        table(DOCS, []),
        table(LABELS, [(1, 1)]),
        features=SMALL_HASH_FEATURES,
        learner=FtrlOptimizer(n_epochs=1),
    )
    assert_same_rows(
        model.score(table(DOCS, [(1, "any text")])), [(1, PRIOR_TOXIC_RATE)]
    )
    assert model.score(table(DOCS, [])).isEmpty()


def test_weights_are_independent_of_page_size_and_task_retries(
    spark, small_data, monkeypatch
):
    docs, labels = (
        spark.read.parquet(f"{small_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    fit_kwargs = {
        "max_examples": 300,
        "features": WordFeatureHasher(word_bits=12, pattern_bits=8),
        "learner": FtrlOptimizer(l1=1),
    }
    baseline_model = ToxicityModel.fit(docs, labels, **fit_kwargs)
    monkeypatch.setattr(toxicity, "PAGE_BUCKETS", 50)
    assert (
        ToxicityModel.fit(inject_task_failure(docs), labels, **fit_kwargs)
        == baseline_model
        and len(baseline_model.weights) > 100
    )


def test_held_out_accuracy(spark, medium_data):
    result = document_toxicity(spark, medium_data).toPandas()
    assert sorted(result.doc_id) == sorted(
        read_pandas_table(medium_data, "documents").doc_id
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert result.score.between(0, 1).all() and list(result.predicted) == list(
        result.score >= 0.3
    )
    held_out = result[result.held_out].merge(read_pandas_table(medium_data, "labels"))
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert (
        auc(held_out.toxic, held_out.score) > 0.97
        and positive_rates[1] > 0.8
        and positive_rates[0] < 0.01
    )


def test_held_out_labels_and_metadata_columns_do_not_affect_scores(
    spark, tiny_data, tmp_path
):
    labels = read_pandas_table(tiny_data, "labels")
    docs = read_pandas_table(tiny_data, "documents")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    labels.assign(toxic=labels.toxic.mask(is_held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    docs.assign(lang="xx", source="other")[::-1].to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    baseline_rows = document_toxicity(spark, tiny_data).collect()
    assert_same_rows(document_toxicity(spark, str(tmp_path)), baseline_rows)
