"""Corpus pipeline from raw documents to packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, and all but the last preserve the document schema. See each stage's operator
for how it handles null, empty and very long texts, null and duplicate ids, and empty tables. Extra columns are passed
through regardless of their names.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.exact_dedup import drop_exact_duplicates
from tablewright.llm.language import filter_by_language
from tablewright.llm.language_model import LanguageModel
from tablewright.llm.near_dedup import drop_near_duplicates
from tablewright.llm.queries import build_training_mix, pack_training_documents
from tablewright.runtime.workspace import resolve_output_dir
from tablewright.sources.store import read_table, load_or_build_table


def known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents confidently identified as a `wanted` language (default: any language labelled in `sf_dir`)."""
    return filter_by_language(
        docs, LanguageModel.fit(read_table(spark, sf_dir, "documents")), wanted
    )


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ at most in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of words. Ids are preserved."""
    return build_training_mix(docs).documents()


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and pack the chunks into sequences of 2,048 tokens."""
    return pack_training_documents(docs)


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the chunks of the packed training sequences.

    Each stage is written as Parquet to `<output_dir>/<stage>` and read back by the next. A rerun with the same
    directory resumes after the last completed stage. `wanted` lists the languages to keep.
    """
    base_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"wanted": wanted} if stage is known_languages else {}
        docs = load_or_build_table(
            spark, f"{base_dir}/{name}", partial(stage, spark, docs, sf_dir, **options)
        )
    return docs
