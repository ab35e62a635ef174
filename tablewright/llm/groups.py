"""Scalable group and graph operations for skewed data, where one group may hold a large fraction of all rows."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
)

from tablewright.runtime.sizing import get_num_partitions
from tablewright.runtime.workspace import resolve_output_dir, settle

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Using several salts per task spreads a hot key evenly across tasks.
SALTS_PER_TASK = 4

_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. The setting is session-wide, so it is ref-counted across threads."""
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(
            spark, spark.conf.get(SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(
                    SHUFFLE_CLEANUP_CONF, _previous_cleanup_settings.pop(spark)
                )


def checkpoint_with_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and let Spark delete its upstream shuffle files immediately."""
    with _shuffle_cleanup(df.sparkSession):
        return settle(df.select("*"))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame under the shared directory and read it back, enabling column pruning and size statistics."""
    output_dir = resolve_output_dir(df.sparkSession, None, name)
    df.write.parquet(output_dir, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def with_group_aggregates(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    salt_col: str,
    having: Column | None = None,
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function but without moving a whole group to one task.

    Values are partially aggregated before the shuffle, and the results are joined back using a salt derived from
    `salt_col`. Groups that do not satisfy `having` are dropped. `df` is read twice, and its keys must not be null.
    """
    salted_df = df.withColumn(
        "_salt",
        pmod(
            F.hash(salt_col), lit(SALTS_PER_TASK * get_num_partitions(df.sparkSession))
        ),
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups_df = salted_df.groupBy(key).agg(
        *agg_exprs, collect_set("_salt").alias("_salt")
    )
    if having is not None:
        groups_df = groups_df.filter(having)
    return salted_df.join(
        groups_df.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `(node, root)` for an edge list of two integer columns, where `root` is the component's smallest node.

    Roots have no row of their own. Large-star and small-star steps (Kiveris et al., 2014) alternate until the graph
    is a star forest, which takes a logarithmic number of iterations even for chains.
    """
    src_col, dst_col = edge_list.columns
    oriented_edges = edge_list.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    # Materialize because a checkpoint would inherit the upstream joins' size estimate, which every step squares.
    edges = materialize(oriented_edges.filter("node != root").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(checkpoint_with_cleanup(_large_star(edges))), "links"
        )
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) as (centre, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(count("*").alias("n"), F.min("neighbour").alias("least"))
    )
    return degrees.filter("n > 1 and least < centre").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges), "centre", {"least": F.min("neighbour")}, "neighbour"
    )
    return neighbours_df.filter("neighbour > centre").selectExpr(
        "neighbour as node", "least(centre, least) as root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    neighbours_df = with_group_aggregates(
        edges, "node", {"least": F.min("root")}, "root"
    )
    return neighbours_df.selectExpr(
        "if(root = least, node, root) as node", "least as root"
    ).distinct()
