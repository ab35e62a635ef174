"""Reshaping utilities: wide/long conversion, unions, and global aggregate columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    repeat,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from tablewright.functions.columns import column, finite_or_null, quoted
from tablewright.runtime.workspace import settle


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    cast: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop, cast and rename columns by exact name in a single projection. Failed casts produce null."""
    rename, cast = rename or {}, cast or {}

    def build_select_expr(name: str) -> str:
        value = (
            f"try_cast({quoted(name)} as {cast[name]})"
            if name in cast
            else quoted(name)
        )
        return f"{value} as {quoted(rename.get(name, name))}"

    return df.selectExpr(
        *(
            build_select_expr(name)
            for name in (df.columns if keep is None else keep)
            if name not in drop
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _melt(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str],
    data_type: str,
    value_name: str,
) -> DataFrame:
    cast_exprs = [f"cast({quoted(name)} as {data_type})" for name in columns]
    array_expr = f"cast(array({', '.join(cast_exprs)}) as array<{data_type}>)"
    exploded_df = df.selectExpr(
        *map(quoted, id_columns), f"posexplode({array_expr}) as (_column, _cell)"
    )
    source_name = lit(list(columns)).cast("array<string>")[col("_column")]
    return exploded_df.select(
        *map(column, id_columns),
        source_name.alias("column_name"),
        col("_cell").alias(value_name),
    )


def melt_numbers(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to `(*id_columns, column_name, value)`. Missing and non-finite values become null."""
    return _melt(df, columns, id_columns, "double", "value").withColumn(
        "value", finite_or_null("value")
    )


def melt_levels(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns to `(*id_columns, column_name, level)`, casting values to string."""
    return _melt(df, columns, id_columns, "string", "level")


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates as constant columns, evaluating the input only once."""
    df = settle(df)
    summary_df = df.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    values = summary_df.first()
    return df.withColumns(
        {
            field.name: lit(values[field.name]).cast(field.dataType)
            for field in summary_df.schema
        }
    )


def with_non_empty_array(df: DataFrame, name: str, array_col: Column) -> DataFrame:
    """Add an array column and drop the rows where it is null or empty.

    A plain filter would be pushed below the projection and evaluate an expensive array expression twice; a generator
    evaluates it once.
    """
    return df.withColumn(
        name, explode(F.filter(array(array_col), lambda arr: size(arr) > 0))
    )


def fill_grid(
    counts_df: DataFrame,
    by: Sequence[str],
    grid: Mapping[str, Column],
    measures: Sequence[str],
) -> DataFrame:
    """Expand each group to one row per cell of a fixed grid, filling missing measures with 0.

    `grid` maps each grid column to an array of its values. `counts_df` must have at most one row per group and cell.
    """
    cell_key = struct(*grid)
    grouped_df = counts_df.groupBy(*by).agg(
        map_from_entries(collect_list(struct(cell_key, struct(*measures)))).alias(
            "_filled"
        )
    )
    for name, values in grid.items():
        grouped_df = grouped_df.withColumn(name, explode(values))
    cell_measures = try_element_at("_filled", cell_key)
    return grouped_df.select(
        *by,
        *grid,
        *(coalesce(cell_measures[name], lit(0)).alias(name) for name in measures),
    )


def count_by_member(
    lines_df: DataFrame, key: str, dimensions: Mapping[str, str]
) -> DataFrame:
    """Count line items per parent key and dimension member, returning `(key, dimension, member_id, n_lines)`."""
    members = map_from_arrays(
        lit(list(dimensions)), array(*map(column, dimensions.values()))
    )
    return (
        lines_df.select(column(key), explode(members).alias("dimension", "member_id"))
        .dropna(subset="member_id")
        .groupBy(column(key), "dimension", "member_id")
        .agg(count("*").alias("n_lines"))
    )


def densify_counts(counts_df: DataFrame, key: str, n_positions: int) -> DataFrame:
    """Convert sparse `(key, position, n_lines)` rows to dense `(key, cells)` rows.

    `cells` is a string with a comma-prefixed count for each position from 1 to `n_positions`. Zeros are filled in only
    after the shuffle.
    """
    entries = col("entries")

    def fill_zeros(previous_entry: Column, position: Column) -> Column:
        return repeat(
            lit(",0"),
            (position - coalesce(previous_entry.position, lit(0)) - 1).cast("int"),
        )

    def format_entry(entry: Column, index: Column) -> Column:
        return concat(
            fill_zeros(get(entries, index - 1), entry.position), lit(","), entry.n_lines
        )

    sorted_entries = sort_array(collect_list(struct("position", "n_lines"))).alias(
        "entries"
    )
    trailing_zeros = fill_zeros(element_at(entries, -1), lit(n_positions + 1))
    cells = concat(array_join(transform(entries, format_entry), ""), trailing_zeros)
    return (
        counts_df.groupBy(column(key))
        .agg(sorted_entries)
        .select(column(key), cells.alias("cells"))
    )
