"""Select the columns an operator needs from a document table, and filter that table by the operator's decisions.

Operators work on a narrow projection of the ID and text, so other column names cannot cause conflicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tablewright.functions.columns import ColumnOrName, column
from tablewright.llm.groups import checkpoint_with_cleanup
from tablewright.operators.joins import lookup_join
from tablewright.runtime.sizing import repartition_if_small


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(column(text).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select `id` and `text`, repartitioning if needed to parallelize expensive per-row work."""
    return repartition_if_small(
        docs.select(
            column(key).cast("long").alias("id"), sanitize_text(text).alias("text")
        )
    )


def text_hash(text: ColumnOrName) -> Column:
    """Hash the sanitized text, to distinguish rows with duplicate or null IDs."""
    return xxhash64(sanitize_text(text))


def dedup_sort_key(key: ColumnOrName, row_id: ColumnOrName) -> Column:
    """Build a sort key that puts the row to keep first: by ID with nulls last, breaking ties by row ID."""
    return struct(
        column(key).isNull().alias("no_id"),
        column(key).alias("id"),
        column(row_id).alias("row"),
    )


def filter_by_decisions(
    docs: DataFrame, decisions: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows of `docs`, with all columns, that are marked as kept in `decisions` `(key, text_hash, kept)`.

    Only the rejected keys are joined to the documents, so the texts are not shuffled as long as that set is small. If
    several rows have the same ID and text and only some of them are marked as kept, exactly one is returned.
    """

    def build_join_key(hash_col: Column) -> Column:
        return struct(
            column(key).cast("long").alias("id"), hash_col.alias("text_hash")
        ).alias("identity")

    keyed_decisions = decisions.select(build_join_key(col("text_hash")), "kept")
    outcomes_df = keyed_decisions.groupBy("identity").agg(
        bool_and("kept").alias("all"), bool_or("kept").alias("one_stays")
    )
    rejected_keys = checkpoint_with_cleanup(outcomes_df.filter(~col("all")).drop("all"))
    keyed_docs = docs.select(
        build_join_key(text_hash(text)), struct(*map(column, docs.columns)).alias("doc")
    )
    kept_df = lookup_join(
        keyed_docs, rejected_keys, "identity", "left_anti", keys_from=keyed_decisions
    ).select("doc")
    duplicate_keys = rejected_keys.filter("one_stays")
    if not duplicate_keys.isEmpty():
        duplicates_df = lookup_join(
            keyed_docs,
            duplicate_keys,
            "identity",
            "left_semi",
            keys_from=keyed_decisions,
        )
        kept_df = kept_df.union(
            duplicates_df.groupBy("identity")
            .agg(min_by("doc", to_json("doc")))
            .drop("identity")
        )
    return kept_df.select("doc.*")
