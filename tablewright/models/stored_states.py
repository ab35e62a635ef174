"""Training passes that keep the weights in the cluster instead of collecting them to the driver.

Each pass reads the networks' states from a checkpointed table and writes the next one, so the driver collects only the
losses and, at the end, the best weights. The computation and results are identical to those of `training_passes`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tablewright.models.shards import (
    UPDATE_SCHEMA,
    Objective,
    Shard,
    MetricSums,
    TrainingRound,
    serialize_update,
    average,
    partition_by_task,
    initial_state,
    tree_reduce_updates,
    run_rounds,
    unpack_shard,
)
from tablewright.runtime.arrays import Batches
from tablewright.runtime.ragged import iter_rows, to_list_array, pack_rows, unpack_rows
from tablewright.runtime.reuse import broadcast, release_shuffles
from tablewright.runtime.sizing import create_local_df
from tablewright.runtime.workspace import settle

STATE_SCHEMA = "network long, state array<binary>"


class StoredStates(NamedTuple):
    """A table of `STATE_SCHEMA` rows, and each network's metric sums from the pass that produced it."""

    table: DataFrame
    tallies: dict[int, list[MetricSums]]

    @classmethod
    def of(
        cls, spark: SparkSession, states: Sequence[Sequence[np.ndarray]]
    ) -> StoredStates:
        """Create the table of states to resume from, one per network. An empty state means the initial state."""
        rows = [
            (index, [row.tobytes() for row in state])
            for index, state in enumerate(states)
        ]
        return cls(create_local_df(spark, rows, STATE_SCHEMA), {})

    def weights(self, network: int, row: int) -> np.ndarray:
        """Collect one row of a network's state."""
        (packed,) = (
            self.table.filter(col("network") == network)
            .select(col("state")[row])
            .toArrow()[0]
        )
        return np.frombuffer(packed.as_buffer(), np.float32).copy()


def _build_round(
    objective: Objective, state: pa.ListScalar, epochs: range
) -> TrainingRound:
    """Build a training round from a serialized state, using the initial state if it is empty."""
    if not len(state):
        return TrainingRound(initial_state(objective.network), epochs)
    return TrainingRound(unpack_rows(state.values, np.float32, -1), epochs)


def _after_each_shard(blocks: DataFrame, states: DataFrame) -> DataFrame:
    """Append all states after each shard's blocks. Tasks read the states directly, so neither side is shuffled."""
    with_null_row = states.union(
        create_local_df(states.sparkSession, [(None, None)], STATE_SCHEMA)
    ).coalesce(1)
    return blocks.join(
        with_null_row.hint("shuffle_replicate_nl"), isnull("block") != isnull("network")
    )


@contextmanager
def stored_passes(
    blocks: DataFrame,
    n_shards: int,
    n_parts: int,
    objectives: Sequence[Objective],
    state_bytes: int,
) -> Iterator[Callable[[StoredStates, Mapping[int, range]], StoredStates]]:
    """Yield a function that evaluates stored states and trains the given networks, keyed by index, for their epochs."""
    spark, persisted = blocks.sparkSession, []

    def iter_rounds(
        batches: Batches, epochs: Mapping[int, range]
    ) -> Iterator[tuple[int, Objective, TrainingRound, Shard]]:
        for shard_id, rows in groupby(
            iter_rows(batches), lambda row: row["shard"].as_py()
        ):
            shard_blocks, shard = [], None
            for row in rows:
                if row["block"].is_valid:
                    shard_blocks.append(row["block"].as_py())
                elif shard_blocks:
                    index = row["network"].as_py()
                    shard = shard or unpack_shard(shard_blocks, shard_id)
                    yield index, objectives[index], _build_round(
                        objectives[index], row["state"], epochs[index]
                    ), shard

    def train_shard(batches: Batches, epochs: Mapping[int, range]) -> Batches:
        return (
            pa.record_batch(serialize_update(*result))
            for result in run_rounds(iter_rounds(batches, epochs), n_parts)
        )

    def apply_updates(
        state: pa.Table, updates: pa.Table, epochs: Mapping[int, range]
    ) -> pa.Table:
        index = state["network"][0].as_py()
        result = average(
            updates,
            objectives[index],
            _build_round(objectives[index], state["state"][0], epochs[index]),
        )
        packed = {
            "state": to_list_array(pack_rows(result.state)),
            "tallies": [np.ravel(result.tallies)],
        }
        return pa.table({"network": [index], **packed})

    def run_pass(previous: StoredStates, epochs: Mapping[int, range]) -> StoredStates:
        def train(batches: Batches) -> Batches:
            return cloudpickle.loads(tasks_broadcast.value)[0](batches, epochs)

        def update_state(state: pa.Table, updates: pa.Table) -> pa.Table:
            return cloudpickle.loads(tasks_broadcast.value)[1](state, updates, epochs)

        states = previous.table.filter(col("network").isin(list(epochs))).select(
            "network", "state"
        )
        updates = tree_reduce_updates(
            _after_each_shard(partitioned, states).mapInArrow(train, UPDATE_SCHEMA),
            n_shards,
            state_bytes,
        )
        cogrouped = states.groupBy("network").cogroup(updates.groupBy("network"))
        averaged = cogrouped.applyInArrow(
            update_state, f"{STATE_SCHEMA}, tallies array<double>"
        )
        next_states = settle(averaged)
        release_shuffles(averaged)
        # Persist to get actual size statistics. An estimated size would be squared on every pass until planning stalls.
        persisted.append(next_states.persist())
        metrics = {
            index: [
                MetricSums(*sums)
                for sums in np.reshape(flat, (-1, len(MetricSums._fields), n_parts))
            ]
            for index, flat in next_states.select("network", "tallies").collect()
        }
        while len(persisted) > 1:
            persisted.pop(0).unpersist()
        return StoredStates(next_states, metrics)

    with (
        broadcast(
            spark, cloudpickle.dumps((train_shard, apply_updates))
        ) as tasks_broadcast,
        partition_by_task(blocks, n_shards, objectives) as partitioned,
    ):
        try:
            yield run_pass
        finally:
            for table in persisted:
                table.unpersist()
