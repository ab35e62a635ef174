"""Shuffled, encoded shards of training rows, and the single Spark job that trains networks on them.

This is local SGD with weight averaging (Zinkevich et al., 2010; McMahan et al., 2017): every task starts from the same
weights and runs gradient descent on its own shard, and the results are averaged by row count. For category and word
embeddings, a task updates and returns only those that occur in its shard.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import replace
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from tablewright.functions.columns import integer_divide
from tablewright.models.indicator_layers import IndicatorBatch
from tablewright.models.inputs import WordBags, FeatureSpace, Inputs
from tablewright.models.layers import Examples, Layers, descend
from tablewright.models.network import Network
from tablewright.runtime.ragged import iter_rows
from tablewright.runtime.reuse import broadcast, cached
from tablewright.runtime.workspace import settle

# Maximum number of copies of one network that a task or the driver receives. For large networks, fewer copies are
# held at a time to stay within the byte limit.
FAN_IN = 16
MAX_RECEIVED_BYTES = 128 << 20
UPDATE_SCHEMA = "network long, shard long, tallies array<double>, dense binary, ids binary, table binary"
MIN_PROBABILITY = 1e-10
# Limits on the rounds trained in one vectorized step, so that their combined weights fit in the CPU cache.
MAX_TOGETHER, MAX_WEIGHTS_TOGETHER = 8, 32_768
# Approximate limit on the training rows a task buffers for rounds that are waiting to be trained together.
MAX_BUFFERED_ROWS = 2_000_000


class Objective(NamedTuple):
    """Fixed training configuration: the network without weights, its training parts and its class weights.

    With `indicators`, categories are one-hot encoded and the network is trained together with others of the same shape.
    Otherwise it is trained alone, using the `arithmetic` class. `full_scale` is the scale with all features selected.
    """

    network: Network
    train_parts: Sequence[int]
    class_weights: np.ndarray | None
    indicators: IndicatorBatch | None = None
    arithmetic: type[Layers] = Layers
    full_scale: np.ndarray | None = None

    @property
    def read_columns(self) -> np.ndarray:
        """Boolean mask of the columns that the network uses from the one-hot encoded input."""
        network = self.network
        return np.concatenate([network.scale != 0, [True], network.id_mask])[
            : self.indicators.width
        ]

    def with_all_features(self) -> Objective:
        """Return the objective with all features selected, so its examples can be reused for any feature subset."""
        scale = self.network.scale if self.full_scale is None else self.full_scale
        return self._replace(
            network=replace(
                self.network, scale=scale, id_mask=np.ones_like(self.network.id_mask)
            )
        )


class TrainingRound(NamedTuple):
    """One network's work in a pass: evaluate the weights from its previous epochs, then train for `epochs`.

    The rows of `state` are the weights after each epoch of the previous pass, then the optimiser's two moving averages.
    """

    state: np.ndarray
    epochs: range

    @property
    def n_bytes(self) -> int:
        """Size in bytes of the input or output state, whichever is larger."""
        return self.state[0].nbytes * max(len(self.state), len(self.epochs) + 2)


class MetricSums(NamedTuple):
    """Metrics summed over rows, each with one entry per part of the data."""

    n_rows: np.ndarray
    weight: np.ndarray
    weighted_loss: np.ndarray
    n_right: np.ndarray


class RoundResult(NamedTuple):
    """Metric sums for each epoch's weights in the input state, and the averaged state after training."""

    tallies: list[MetricSums]
    state: np.ndarray


class Update(NamedTuple):
    """Metrics and state deltas weighted by training row count, summed over shards. `table` has one row per id."""

    tallies: np.ndarray
    dense: np.ndarray
    ids: np.ndarray
    table: np.ndarray


class Shard(NamedTuple):
    number: int
    inputs: Inputs
    labels: np.ndarray
    parts: np.ndarray


def encode_block(batch: pa.RecordBatch, space: FeatureSpace) -> bytes:
    """Encode a batch of `part, label, numbers, texts` rows as serialized NumPy arrays."""
    values, ids, bags = space.encode(batch["numbers"], batch["texts"])
    block = io.BytesIO()
    bag_arrays = (
        {"bag_ids": bags.ids, "bag_sizes": np.diff(bags.bounds)} if bags else {}
    )
    np.savez(
        block,
        values=values,
        ids=ids,
        labels=batch["label"],
        parts=batch["part"],
        **bag_arrays,
    )
    return block.getvalue()


def pack_shards(rows: DataFrame, space: FeatureSpace, n_shards: int) -> DataFrame:
    """Repartition rows into shards and checkpoint them as encoded blocks.

    Shard assignment and row order follow the random `draw` column, so they don't depend on the input's layout. A null
    block marks the end of each shard.
    """

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch({"block": [encode_block(batch, space)]})
            for batch in batches
        )
        yield pa.record_batch({"block": pa.nulls(1, pa.binary())})

    return settle(
        rows.repartition(n_shards, "draw")
        .sortWithinPartitions("draw")
        .mapInArrow(to_blocks, "block binary")
    )


def unpack_shard(blocks: Sequence[bytes], shard_id: int) -> Shard:
    """Deserialize encoded blocks and concatenate them into a shard."""
    loaded = [np.load(io.BytesIO(block)) for block in blocks]
    arrays = {
        name: np.concatenate([block[name] for block in loaded]) for name in loaded[0]
    }
    bags = (
        WordBags.of_sizes(arrays["bag_ids"], arrays["bag_sizes"])
        if "bag_ids" in arrays
        else None
    )
    return Shard(
        shard_id,
        Inputs(arrays["values"], arrays["ids"], bags),
        arrays["labels"],
        arrays["parts"],
    )


def _build_examples(objective: Objective, shard: Shard) -> Examples:
    network = objective.network
    if network.classes:
        targets = np.eye(len(network.classes))[shard.labels.astype(int)]
        weights = targets @ objective.class_weights
    else:
        targets = (shard.labels[:, None] - network.label_center) / network.label_scale
        weights = np.ones(len(targets))
    inputs = network.standardize(shard.inputs, np.float32)
    return Examples(inputs, targets.astype(np.float32), weights.astype(np.float32))


def _evaluate_outputs(
    network: Network,
    outputs: np.ndarray,
    examples: Examples,
    shard: Shard,
    n_parts: int,
) -> MetricSums:
    if network.classes:
        losses = -np.log(
            np.maximum((outputs * examples.targets).sum(axis=1), MIN_PROBABILITY)
        )
        is_correct = outputs.argmax(axis=1) == shard.labels
    else:
        losses = (outputs[:, 0] - shard.labels) ** 2
        is_correct = losses == 0
    return _sum_metrics_by_part(losses, is_correct, examples, shard, n_parts)


def _evaluate_raw_outputs(
    network: Network, raw: np.ndarray, examples: Examples, shard: Shard, n_parts: int
) -> MetricSums:
    """Like `_evaluate_outputs`, for logits with one row per output. Computes only the true class's probability."""
    if not network.classes:
        return _evaluate_outputs(
            network, network.finished(raw.T), examples, shard, n_parts
        )
    logits = raw - raw.max(axis=0)
    labels = shard.labels.astype(np.intp)
    losses = np.log(np.exp(logits).sum(axis=0, dtype=float)) - logits.take(
        labels * len(labels) + np.arange(len(labels))
    )
    # Number the classes in reverse so that the maximum breaks ties in favour of the first class.
    reverse_index = np.arange(len(raw), 0, -1, np.min_scalar_type(len(raw)))[:, None]
    is_correct = (~(logits < 0) * reverse_index).max(axis=0) == len(raw) - labels
    return _sum_metrics_by_part(
        np.minimum(losses, -math.log(MIN_PROBABILITY)),
        is_correct,
        examples,
        shard,
        n_parts,
    )


def _sum_metrics_by_part(
    losses: np.ndarray,
    is_correct: np.ndarray,
    examples: Examples,
    shard: Shard,
    n_parts: int,
) -> MetricSums:
    per_row = MetricSums(
        np.ones(len(losses)), examples.weights, examples.weights * losses, is_correct
    )
    return MetricSums(
        *(np.bincount(shard.parts, values, n_parts) for values in per_row)
    )


def _reindex_ids(inputs: Inputs) -> tuple[Inputs, np.ndarray]:
    """Return the inputs with their ids renumbered consecutively from 0, and the original id for each new one."""
    is_used = (
        np.bincount(
            np.concatenate(
                [[0], inputs.ids.ravel(), inputs.bags.ids if inputs.bags else [0]]
            )
        )
        > 0
    )
    local_ids = np.cumsum(is_used) - 1
    bags = inputs.bags and inputs.bags._replace(ids=local_ids.take(inputs.bags.ids))
    return Inputs(inputs.values, local_ids.take(inputs.ids), bags), np.flatnonzero(
        is_used
    )


def _split_state(network: Network, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return views of a state's dense weights, indexed by row, and its embedding table, indexed by id, row and unit."""
    layers = Layers(state[0], network.sizes, network.n_places)
    dense, table = np.split(state, [len(layers.dense)], axis=1)
    return dense, table.reshape(len(state), *layers.table.shape).swapaxes(0, 1)


def initial_state(network: Network) -> np.ndarray:
    """Return the state for a network's first `TrainingRound`."""
    weights = network.initial_weights()
    return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])


class _PendingRound(NamedTuple):
    """A round on one shard that is evaluated but not yet trained. `state` holds only the embedding rows for `ids`.

    With indicators, `train` holds packed rows.
    """

    network: int
    shard: int
    objective: Objective
    epochs: range
    tallies: np.ndarray
    ids: np.ndarray
    state: np.ndarray
    train: Examples | np.ndarray
    n_rows: int

    @property
    def kind(self) -> tuple:
        """Grouping key that rounds must share to be trained together."""
        return (
            self.objective.indicators,
            repr(self.objective.network.params),
            self.epochs,
        )

    @property
    def max_together(self) -> int:
        """Maximum number of rounds of this kind that can be trained together."""
        return min(MAX_TOGETHER, MAX_WEIGHTS_TOGETHER // self.state.shape[1])


def _get_packed_examples(
    objective: Objective, shard: Shard, cache: dict
) -> tuple[Examples, np.ndarray, np.ndarray]:
    """Return a shard's examples, all packed rows and the packed training rows. The most recent result is cached."""
    full = objective.with_all_features()
    scaling = (
        full.network.center,
        full.network.scale,
        full.network.label_center,
        full.network.label_scale,
    )
    key = shard.number, *(
        tuple(np.ravel(value))
        for value in (*scaling, full.train_parts, full.class_weights)
    )
    if key not in cache:
        cache.clear()
        examples = _build_examples(full, shard)
        rows = objective.indicators.packed(examples)
        cache[key] = (
            examples,
            rows,
            rows.compress(np.isin(shard.parts, objective.train_parts), 0),
        )
    return cache[key]


def _evaluate_round(
    index: int,
    objective: Objective,
    turn: TrainingRound,
    shard: Shard,
    n_parts: int,
    cache: dict,
) -> _PendingRound:
    network = objective.network
    indicators = objective.indicators
    dense, table = _split_state(network, turn.state)
    ids, local_state = np.arange(len(table)), turn.state
    if indicators:
        examples, rows, train = _get_packed_examples(objective, shard, cache)
        epoch_outputs = indicators.raw_outputs(
            local_state[:-2], network.params, rows, objective.read_columns
        )
        evaluate, n_rows = _evaluate_raw_outputs, len(train)
    else:
        examples = _build_examples(objective, shard)
        inputs, ids = (
            _reindex_ids(examples.inputs)
            if network.has_table
            else (examples.inputs, ids)
        )
        local_state = np.hstack(
            [dense, table[ids].swapaxes(0, 1).reshape(len(dense), -1)]
        )
        train = examples._replace(inputs=inputs).take(
            np.flatnonzero(np.isin(shard.parts, objective.train_parts))
        )
        epoch_outputs = (
            network.outputs(inputs, weights) for weights in local_state[:-2]
        )
        evaluate, n_rows = _evaluate_outputs, len(train.targets)
    metrics = np.ravel(
        [
            evaluate(network, outputs, examples, shard, n_parts)
            for outputs in epoch_outputs
        ]
    )
    return _PendingRound(
        index,
        shard.number,
        objective,
        turn.epochs,
        metrics,
        ids,
        local_state[-3:],
        train,
        n_rows,
    )


def _group_by_shared_batches(
    rounds: Iterable[tuple[int, Objective, TrainingRound, Shard]], n_parts: int
) -> Iterator[list[_PendingRound]]:
    """Evaluate rounds and group consecutive ones that share mini-batches. Without indicators, groups have size one."""
    group, cache = [], {}
    for pending in (_evaluate_round(*args, n_parts, cache) for args in rounds):
        if group and (
            pending.train is not group[0].train
            or pending.kind != group[0].kind
            or len(group) >= pending.max_together
        ):
            yield group
            group = []
        group.append(pending)
    if group:
        yield group


def _train_groups(
    groups: Sequence[Sequence[_PendingRound]],
) -> Iterator[tuple[int, int, Update]]:
    """Train groups of the same kind and size together. Without indicators, only one group is passed at a time."""
    rounds = [pending for group in groups for pending in group]
    train_sets = [group[0].train for group in groups]
    objective = rounds[0].objective
    epochs = rounds[0].epochs
    start_states = np.stack([pending.state for pending in rounds])
    network = objective.network
    params = objective.network.params
    states = start_states.copy()
    deltas = np.zeros((len(rounds), len(epochs) + 2, start_states.shape[2]), np.float32)
    n_rows = np.array([pending.n_rows for pending in rounds], np.float32)
    for row, epoch in enumerate(epochs if n_rows.all() else ()):
        rngs = [
            np.random.default_rng([params.seed, epoch, group[0].shard])
            for group in groups
        ]
        if objective.indicators:
            masks = np.array(
                [
                    [pending.objective.read_columns for pending in group]
                    for group in groups
                ]
            )
            objective.indicators.descend(
                states.reshape(*masks.shape[:2], 3, -1),
                params,
                train_sets,
                masks,
                epoch,
                rngs,
            )
        else:
            descend(
                states[0],
                network.sizes,
                params,
                train_sets[0],
                range(epoch, epoch + 1),
                rngs[0],
                objective.arithmetic,
            )
        deltas[:, row : row + 3] = (states - start_states) * n_rows[:, None, None]
    for pending, delta in zip(rounds, deltas):
        dense, table = _split_state(network, delta)
        yield pending.network, pending.shard, Update(
            pending.tallies, dense, pending.ids, table
        )


def run_rounds(
    rounds: Iterable[tuple[int, Objective, TrainingRound, Shard]], n_parts: int
) -> Iterator[tuple[int, int, Update]]:
    """Evaluate and train networks on shards. Yields `(network index, shard number, update)` in no particular order."""
    buffered: dict[tuple, list[list[_PendingRound]]] = {}
    for group in _group_by_shared_batches(rounds, n_parts):
        first, key = group[0], (group[0].kind, len(group))
        if not (first.objective.indicators and first.epochs and first.n_rows):
            yield from _train_groups([group])
            continue
        buffered.setdefault(key, []).append(group)
        is_full = (len(buffered[key]) + 1) * len(group) > first.max_together
        if (
            is_full
            or sum(
                queued[0].n_rows for groups in buffered.values() for queued in groups
            )
            > MAX_BUFFERED_ROWS
        ):
            yield from _train_groups(buffered.pop(key))
    for groups in buffered.values():
        yield from _train_groups(groups)


def run_round(
    objective: Objective, turn: TrainingRound, shard: Shard, n_parts: int
) -> Update:
    """Evaluate and train one network on one shard."""
    return next(run_rounds([(0, objective, turn, shard)], n_parts))[-1]


def serialize_update(network: int, shard: int, update: Update) -> dict[str, list]:
    """Serialize an update as the columns of a single `UPDATE_SCHEMA` row."""
    packed = {
        name: [getattr(update, name).tobytes()] for name in ("dense", "ids", "table")
    }
    return {
        "network": [network],
        "shard": [shard],
        "tallies": [update.tallies],
        **packed,
    }


def _deserialize_updates(updates: pa.Table | pa.RecordBatch) -> list[Update]:
    dense, ids, tables = (
        [np.frombuffer(value.as_buffer(), dtype) for value in updates[name]]
        for name, dtype in (
            ("dense", np.float32),
            ("ids", np.int64),
            ("table", np.float32),
        )
    )
    return list(map(Update, updates["tallies"].to_pylist(), dense, ids, tables))


def _sum_updates(updates: Sequence[Update]) -> Update:
    """Sum one network's updates. They must be in shard order for the floating-point result to be deterministic."""
    metrics, dense, ids, tables = zip(*updates)
    all_ids = np.unique(np.concatenate(ids))
    table = np.zeros((len(all_ids), tables[0].size // max(1, len(ids[0]))), np.float32)
    for update_ids, rows in zip(ids, tables):
        table[np.searchsorted(all_ids, update_ids)] += rows.reshape(
            len(update_ids), table.shape[1]
        )
    return Update(np.sum(metrics, axis=0), sum(dense), all_ids, table)


def _copies_by_level(n_shards: int, bytes_per_shard: int) -> list[int]:
    n_copies = [n_shards]
    while n_copies[-1] > max(1, min(FAN_IN, MAX_RECEIVED_BYTES // bytes_per_shard)):
        n_copies.append(math.ceil(n_copies[-1] / FAN_IN))
    return n_copies


def estimate_collected_bytes(n_shards: int, bytes_per_shard: int) -> int:
    """Estimate the size of the updates that remain after `tree_reduce_updates`."""
    return _copies_by_level(n_shards, bytes_per_shard)[-1] * bytes_per_shard


def tree_reduce_updates(
    updates: DataFrame, n_shards: int, bytes_per_shard: int
) -> DataFrame:
    """Sum the updates of adjacent shards in a streaming tree reduction, until the result fits in one process."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
        for key, group in groupby(
            rows, lambda row: (row["network"][0].as_py(), row["merged"][0].as_py())
        ):
            total = reduce(
                lambda *pair: _sum_updates(pair),
                (update for row in group for update in _deserialize_updates(row)),
            )
            yield pa.record_batch(serialize_update(*key, total))

    for _ in _copies_by_level(n_shards, bytes_per_shard)[1:]:
        partitioned = updates.withColumn(
            "merged", integer_divide(col("shard"), FAN_IN)
        ).repartition("network", "merged")
        updates = partitioned.sortWithinPartitions("network", "shard").mapInArrow(
            merge, UPDATE_SCHEMA
        )
    return updates


def average(
    updates: pa.Table, objective: Objective, turn: TrainingRound
) -> RoundResult:
    """Average the updates from all shards into the result of a training round."""
    summed = _sum_updates(_deserialize_updates(updates.sort_by("shard")))
    metrics = [
        MetricSums(*sums)
        for sums in summed.tallies.reshape(
            len(turn.state) - 2, len(MetricSums._fields), -1
        )
    ]
    n_train_rows = np.float32(metrics[0].n_rows[objective.train_parts].sum())
    state = turn.state[[-3] * len(turn.epochs) + [-2, -1]]
    dense, table = _split_state(objective.network, state)
    dense += summed.dense.reshape(dense.shape) / n_train_rows
    table[summed.ids] += (
        summed.table.reshape(len(summed.ids), *table.shape[1:]) / n_train_rows
    )
    return RoundResult(metrics, state)


def partition_by_task(
    blocks: DataFrame, n_shards: int, objectives: Sequence[Objective]
) -> AbstractContextManager[DataFrame]:
    """Add a `shard` column. Shards that can be trained together share a partition instead of queueing for a core."""
    with_shard = blocks.withColumn("shard", spark_partition_id())
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    if n_shards <= n_cores or not all(objective.indicators for objective in objectives):
        return nullcontext(with_shard)
    n_tasks = n_cores * math.ceil(n_shards / n_cores / MAX_TOGETHER)
    partitioned = with_shard.withColumn(
        "place", monotonically_increasing_id()
    ).repartitionById(n_tasks, "shard")
    return cached(partitioned.sortWithinPartitions("place"))


@contextmanager
def training_passes(
    blocks: DataFrame, n_shards: int, n_parts: int, objectives: Sequence[Objective]
) -> Iterator[Callable[[Mapping[int, TrainingRound]], dict[int, RoundResult]]]:
    """Yield a function that runs one round for each given network, keyed by index, in a single pass over the shards.

    Tasks are stateless between passes, so a failed task can safely be retried.
    """
    spark = blocks.sparkSession

    def train_shard(
        batches: Iterator[pa.RecordBatch], rounds: Mapping[int, tuple]
    ) -> Iterator[pa.RecordBatch]:
        non_null_rows = (row for row in iter_rows(batches) if row["block"].is_valid)
        by_shard = groupby(non_null_rows, lambda row: row["shard"].as_py())
        shards = (
            unpack_shard([row["block"].as_py() for row in rows], shard_id)
            for shard_id, rows in by_shard
        )
        shard_rounds = (
            (index, objectives[index], TrainingRound(*fields), shard)
            for shard in shards
            for index, fields in rounds.items()
        )
        return (
            pa.record_batch(serialize_update(*result))
            for result in run_rounds(shard_rounds, n_parts)
        )

    def run_pass(rounds: Mapping[int, TrainingRound]) -> dict[int, RoundResult]:
        with broadcast(
            spark, {index: tuple(round_) for index, round_ in rounds.items()}
        ) as rounds_broadcast:

            def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                return cloudpickle.loads(task_broadcast.value)(
                    batches, rounds_broadcast.value
                )

            bytes_per_shard = sum(round_.n_bytes for round_ in rounds.values())
            updates = tree_reduce_updates(
                partitioned.mapInArrow(run_task, UPDATE_SCHEMA),
                n_shards,
                bytes_per_shard,
            ).toArrow()
        network_ids = updates["network"].to_numpy()
        return {
            index: average(
                updates.filter(network_ids == index), objectives[index], rounds[index]
            )
            for index in rounds
        }

    # Broadcast the task code and vocabularies once, so each pass only has to broadcast the weights.
    with (
        broadcast(spark, cloudpickle.dumps(train_shard)) as task_broadcast,
        partition_by_task(blocks, n_shards, objectives) as partitioned,
    ):
        yield run_pass
