"""Subtree sums for a tree of any size and shape, using time-forward processing (Chiang et al., 1995).

Spark sorts each partition in reverse level order, spilling to disk if needed. A single pass then visits children before
their parents, and each node forwards its totals to its parent through a priority queue with the same ordering.

The input tree is already split into connected shards of bounded size. `tier` never decreases toward the root, and each
shard lies within one tier and one depth band. Tiers are processed in ascending order, so a shard root's totals are
ready before its parent shard needs them. Shard roots need an extra pass only when a tier spans several bands.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, desc, expr, lit, struct

from tablewright.llm.groups import checkpoint_with_cleanup
from tablewright.llm.spilling_queue import SpillingQueue
from tablewright.operators.reshaping import union_by_name
from tablewright.runtime.arrays import Batches
from tablewright.runtime.workspace import get_shared_dir

QUEUE_CAPACITY = 250_000


@dataclass(frozen=True)
class SubtreeTotals:
    """Replace each node's integer `amounts` columns with their subtree sums, and add an `n_children` count.

    `node` is a struct of integers whose first field is the depth. Each row also has `parent`, `tier`, `parent_tier`,
    `shard` (the shard's root node) and `stem`, a key shared with the parent when both lie beyond the first band.
    """

    amounts: Sequence[str]
    queue_capacity: int = QUEUE_CAPACITY

    def of(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes with their subtree totals. The input is scanned once per tier, so it should be persisted."""
        nodes = nodes.withColumn("n_children", lit(0).cast("long"))
        results = []
        tiers = nodes.groupBy("tier").agg(
            bool_or(expr("node = shard and parent_tier = tier"))
        )
        for tier, spans_bands in sorted(tiers.collect()):
            tier_df = nodes.filter(col("tier") == tier)
            if results:
                tier_df = self._received(
                    tier_df, union_by_name(results).filter(col("parent_tier") == tier)
                )
            if spans_bands:
                tier_df = checkpoint_with_cleanup(tier_df)
                tier_df = self._received(
                    tier_df, self._across_shards(self._within_shards(tier_df))
                )
            results.append(self._within_shards(tier_df))
        return union_by_name(results or [nodes])

    def _within_shards(self, nodes: DataFrame) -> DataFrame:
        return checkpoint_with_cleanup(
            self._sweep(
                nodes.withColumn("receiver", expr("if(node = shard, null, parent)")),
                "shard",
            )
        )

    def _across_shards(self, shard_totals: DataFrame) -> DataFrame:
        """Compute full totals for shard roots whose parent is in the same tier, in a pass over only those roots."""
        parent_shards = shard_totals.select(
            col("node").alias("parent"), col("shard").alias("receiver")
        )
        return self._sweep(
            shard_totals.filter("node = shard").join(parent_shards, "parent"), "stem"
        )

    def _received(self, nodes: DataFrame, children: DataFrame) -> DataFrame:
        """Add the totals of children in other shards to their parents, pre-aggregating them before the shuffle."""
        aggs = {name: F.sum(name) for name in self.amounts} | {"n_children": count("*")}
        child_totals = children.groupBy(col("parent").alias("node")).agg(
            struct(*(total.alias(name) for name, total in aggs.items())).alias(
                "arrived"
            )
        )
        updated_cols = {
            name: col(name) + coalesce(col("arrived")[name], lit(0)) for name in aggs
        }
        return (
            nodes.join(child_totals, "node", "left")
            .withColumns(updated_cols)
            .drop("arrived")
        )

    def _sweep(self, nodes: DataFrame, partition_col: str) -> DataFrame:
        sorted_df = nodes.repartition(partition_col).sortWithinPartitions(desc("node"))
        queue_factory = partial(
            SpillingQueue, get_shared_dir(nodes.sparkSession), self.queue_capacity
        )
        return sorted_df.mapInArrow(
            partial(_propagate_totals, list(self.amounts), queue_factory), nodes.schema
        ).drop("receiver")


def _traversal_keys(nodes: pa.StructArray) -> list[list[int]]:
    """Return sort keys that ascend in reverse level order."""
    return np.column_stack(
        [~field.fill_null(0).to_numpy() for field in nodes.flatten()]
    ).tolist()


def _propagate_totals(
    amounts: list[str], new_queue: partial[SpillingQueue], batches: Batches
) -> Batches:
    """Add incoming totals to each node and forward the sum. Messages to nodes outside this partition are dropped."""
    columns = ["n_children", *amounts]
    with new_queue() as queue:
        for batch in filter(len, batches):
            totals = np.column_stack(
                [batch[name].to_numpy() for name in columns]
            ).tolist()
            receiver_mask = batch["receiver"].is_valid().to_pylist()
            rows = zip(
                _traversal_keys(batch["node"]),
                _traversal_keys(batch["receiver"]),
                receiver_mask,
                totals,
            )
            for node_key, receiver_key, has_receiver, node_totals in rows:
                for message in queue.pop_below((*node_key, math.inf)):
                    if list(message[: len(node_key)]) == node_key:
                        node_totals[:] = map(
                            sum, zip(node_totals, (1, *message[len(node_key) :]))
                        )
                if has_receiver:
                    queue.push((*receiver_key, *node_totals[1:]))
            for name, values in zip(columns, np.array(totals, np.int64).T):
                batch = batch.set_column(
                    batch.schema.get_field_index(name),
                    batch.schema.field(name),
                    pa.array(values),
                )
            yield batch
