"""Tests for data mixing: hand-computed and brute-force targets, and accurate, nested, deterministic sampling."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tablewright.llm.mixing import DataMixture, weights_by_source, round_robin_weights
from tablewright.llm.queries import document_mix, build_training_mix
from tests.llm.texts import with_conflicting_columns
from tests.support.frames import read_pandas_table
from tests.support.tables import assert_same_rows

DOCS_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    while unassigned := [source for source in sizes if source not in targets]:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in unassigned
        )
        capped = {
            name: 3 * sizes[name]
            for name in unassigned
            if budget_per_weight * weights[name] > 3 * sizes[name]
        }
        targets |= capped or {
            source: budget_per_weight * weights[source] for source in unassigned
        }
    return targets


def assert_near_targets(result) -> None:
    assert (
        result.taken == result["size"] * result.copies
    ).all() and result.copies.between(0, 3).all()
    for _, group in result.groupby("source", dropna=False):
        assert (
            set(group.source_size) == {group["size"].sum()}
            and group.copies.max() - group.copies.min() <= 1
        )
        assert (
            abs(group.taken.sum() - group.target.iloc[0])
            <= group["size"].max() / 2 + 1e-6
        )


def test_document_mix_meets_source_targets(spark, small_data):
    result = document_mix(spark, small_data).toPandas().set_index("doc_id").sort_index()
    docs = read_pandas_table(small_data, "documents").set_index("doc_id").sort_index()
    assert list(result["size"]) == [
        len(re.findall(r"[^\x20\x09-\x0D]+", text)) for text in docs.text
    ]
    sizes = result.groupby("source")["size"].sum().to_dict()
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    assert result.groupby("source").target.first().to_dict() == pytest.approx(
        compute_expected_targets(sizes, weights)
    )
    assert_near_targets(result)


def test_excess_budget_from_capped_sources_is_redistributed_iteratively(table):
    sizes = {"B": 10, "a": 125, "b": 400, "é": 0, None: 465}
    rows = [
        (n, "one two\tthree\nfour x five", source)
        for source, size in sizes.items()
        for n in range(size // 5)
    ]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, [*rows, (None, None, "é"), (7, "", "é")])
    )
    mix = build_training_mix(docs)
    assert dict(mix.sources().select("source", "weight").collect()) == {
        "B": 5,
        "a": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }
    targets = dict(mix.sources().select("source", "target").collect())
    assert targets == pytest.approx(
        {"B": 30, "a": 375, "b": 595 / 3, "é": 0, None: 1190 / 3}
    )
    result = mix.decisions().toPandas()
    mixed_docs = mix.documents()
    assert_near_targets(result)
    assert mixed_docs.columns == docs.columns
    expected_counts = Counter(
        {
            (row.doc_id, row.source): row.copies
            for row in result.itertuples()
            if row.copies
        }
    )
    assert (
        Counter(map(tuple, mixed_docs.select("doc_id", "source").collect()))
        == expected_counts
    )


def test_skewed_source_samples_are_near_target_deterministic_and_nested(
    spark, as_if_large
):
    columns = [
        "id as doc_id",
        "repeat('w ', int(id % 7)) as text",
        "string(id % 3 = 0) as source",
    ]
    docs = spark.range(60_000).selectExpr(*columns)
    smaller, larger = (
        DataMixture(docs, round_robin_weights([1, 2]), fraction).decisions()
        for fraction in (0.4, 0.7)
    )
    assert_same_rows(
        smaller,
        DataMixture(docs.repartition(5), round_robin_weights([1, 2]), 0.4).decisions(),
    )
    smaller, larger = (
        result.toPandas().set_index("doc_id").sort_index()
        for result in (smaller, larger)
    )
    assert_near_targets(smaller)
    assert_near_targets(larger)
    assert (smaller.copies <= larger.copies).all()


def test_handles_long_texts_duplicate_rows_and_missing_source_weights(table):
    docs = table(
        DOCS_SCHEMA,
        [(1, "word " * 400_000, "a"), (2, "x y", "b"), (2, "x y", "b"), (3, "z", None)],
    )
    result = DataMixture(docs, weights_by_source({"a": 1, "b": 1})).decisions()
    assert_same_rows(
        result.select("doc_id", "taken"), [(1, 400_000), (2, 6), (2, 6), (3, 0)]
    )


def test_empty_input_returns_no_rows(table):
    mix = build_training_mix(table(DOCS_SCHEMA, []))
    assert mix.decisions().count() == mix.documents().count() == 0
