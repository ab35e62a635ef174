"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tablewright.sources.store import get_current_version, load_table
from tests.llm.texts import (
    replace_random_words,
    generate_random_text,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_doc_ids_by_stage(spark, output_dir: str) -> list[list]:
    stage_dfs = [
        load_table(spark, f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    stage_dfs[-1] = stage_dfs[-1].where("start = 0")
    return [
        [row.doc_id for row in df.select("doc_id").orderBy("doc_id").collect()]
        for df in stage_dfs
    ]


def test_each_stage_processes_synthetic_and_edge_case_rows(spark, table, tmp_path, out):
    valid_rows = [
        (n, generate_random_text(n, 300), "en", [None, "a", "b", "c"][n % 4], None)
        for n in range(40)
    ]
    valid_rows += [
        (None, generate_random_text(50, 300), None, "a", 0),
        (41, generate_random_text(51, 30_000), "en", "c", 0),
    ]
    invalid_rows = [
        (50, None, None, None, None),
        (51, "", "en", "a", 0),
        (52, "1234 5678", "en", "a", 9),
    ]
    duplicate_rows = [
        valid_rows[3],
        (60, generate_random_text(1, 300).replace(" ", "\n "), "en", "b", 0),
    ]
    near_duplicate_rows = [
        (70, replace_random_words(generate_random_text(2, 300), 1, 1), "en", "b", 0)
    ]
    docs = with_conflicting_columns(
        table(
            DOCS_SCHEMA,
            valid_rows + invalid_rows + duplicate_rows + near_duplicate_rows,
        )
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    corpus_pipeline.run(spark, str(tmp_path), out)
    lang_filtered, exact_deduped, near_deduped, mixed, packed = (
        collect_doc_ids_by_stage(spark, out)
    )
    assert near_deduped == [None, *range(40), 41] and exact_deduped == [
        *near_deduped,
        70,
    ]
    assert Counter(lang_filtered) == Counter([*exact_deduped, 3, 60])
    assert set(mixed) < set(near_deduped) or max(Counter(mixed).values()) == 3
    assert packed == mixed
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert load_table(spark, f"{out}/{name}").dtypes == docs.dtypes

    corpus_pipeline.run(spark, str(tmp_path), out)
    assert get_current_version(spark, f"{out}/packing").endswith("v000001")


def test_deduplicates_and_mixes_sample_documents(spark, small_data, out):
    corpus_pipeline.run(spark, small_data, out)
    lang_filtered, exact_deduped, near_deduped, mixed, packed = (
        collect_doc_ids_by_stage(spark, out)
    )
    assert (
        len(lang_filtered)
        > 0.98 * spark.read.parquet(f"{small_data}/documents.parquet").count()
    )
    assert (
        set(lang_filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
        and packed == mixed
    )


def test_filters_to_requested_languages(spark, tiny_data, out, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    result = corpus_pipeline.run(spark, tiny_data, out, wanted=["de"]).toPandas()
    assert len(result) > 10 and (result.lang == "de").mean() > 0.95


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, table, tiny_data, stage):
    assert stage(spark, table(DOCS_SCHEMA, []), tiny_data).count() == 0
