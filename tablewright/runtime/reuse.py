"""Caching, broadcast and concurrency helpers for jobs that make multiple passes over the same data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime.workspace import settle

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_PARALLEL_JOBS = 8
CHECKPOINT_INTERVAL = 4


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class IterativeState:
    """Context manager for the state of an iterative job, where each state is derived from the previous one.

    States are cached and periodically checkpointed, so only the last few steps are recomputed after an executor loss.
    """

    def __init__(self, first: DataFrame):
        self._held, self._n_steps = [first.persist()], 0

    @property
    def current(self) -> DataFrame:
        """The latest state."""
        return self._held[-1]

    def advance(self, next_state: DataFrame) -> None:
        """Advance to `next_state`. It is evaluated lazily, so the previous state stays cached for one more step."""
        self._n_steps += 1
        self._held.append(
            (
                next_state
                if self._n_steps % CHECKPOINT_INTERVAL
                else settle(next_state)
            ).persist()
        )
        self._release(keep=2)

    def _release(self, keep: int) -> None:
        while len(self._held) > keep:
            self._held.pop(0).unpersist()

    def __enter__(self) -> IterativeState:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(keep=0)


@contextmanager
def broadcast(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast a value of known, bounded size for the duration of a `with` block."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def run_as_completed(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLEL_JOBS,
) -> Iterator[tuple[int, Result]]:
    """Run one independent Spark action per item concurrently, in the caller's job group.

    A single fit leaves most of the cluster idle between its short stages. Yields `(index, result)` in completion order.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        future_to_index = {
            pool.submit(inheritable_thread_target(spark)(action), item): index
            for index, item in enumerate(items)
        }
        for future in as_completed(future_to_index):
            yield future_to_index[future], future.result()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLEL_JOBS,
) -> list[Result]:
    """Return the results of `run_as_completed` in the order of `items`."""
    results = dict(run_as_completed(spark, action, items, parallelism))
    return [results[index] for index in range(len(results))]


def together(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    return run_concurrently(spark, lambda action: action(), actions)


def release_shuffles(df: DataFrame) -> None:
    """Delete a materialized DataFrame's shuffle files without waiting for garbage collection.

    Shuffle files upstream of a cached DataFrame are retained. Spark recomputes the others if it needs them.
    """
    df.rdd.cleanShuffleDependencies(blocking=True)


@contextmanager
def transient(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` like `cached`, and also delete its upstream shuffle files on exit."""
    with cached(df):
        yield df
        # The cached relation has its own plan, which is only reachable through a new query.
        lineage = df.select("*").rdd
    lineage.cleanShuffleDependencies(blocking=True)
