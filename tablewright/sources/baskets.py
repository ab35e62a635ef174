"""Export training files with one count column per dimension member, for dimensions of any cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, concat_ws

from tablewright.functions.columns import column, constant
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import with_position
from tablewright.operators.reshaping import densify_counts
from tablewright.runtime.sizing import collect_model_table
from tablewright.runtime.workspace import settle
from tablewright.sources.delimited import append_csv_lines, to_csv_line
from tablewright.sources.store import new_version


def export_member_counts(
    parents: DataFrame, counts: DataFrame, key: str, folder: str
) -> str:
    """Export parent rows joined to their `count_by_member` counts as CSV, with `<dimension>_<member>` columns.

    Missing counts are 0, and parents with no counts are dropped. Writes a new version of `folder` and returns its path.
    """
    member_name = concat_ws("_", "dimension", "member_id").alias("member")
    members = with_position(
        counts.select("dimension", "member_id").distinct(), ["dimension", "member_id"]
    )
    members = settle(members.select(member_name, "position"))
    count_cols = (
        collect_model_table(members, "column names")
        .sort_by("position")["member"]
        .to_pylist()
    )
    indexed_counts = lookup_join(
        counts.select(column(key), member_name, "n_lines"), members, "member", "inner"
    )
    parent_csv = to_csv_line(
        array(*(column(name).cast("string") for name in parents.columns))
    ).alias("facts")
    lines = parents.select(column(key), parent_csv).join(
        densify_counts(indexed_counts, key, len(count_cols)), key
    )
    header = to_csv_line(constant([*parents.columns, *count_cols], "array<string>"))
    with new_version(parents.sparkSession, folder) as path:
        append_csv_lines(lines.select(concat("facts", "cells")), header, path)
    return path
