"""Tests for the shared directory, size limits, caching and concurrent jobs."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest

from tablewright.errors import InputError, LimitError
from tablewright.runtime.reuse import cached, run_concurrently
from tablewright.runtime.sizing import (
    MAX_SHARD_ROWS,
    collect_bounded,
    shard_count,
    repartition_if_small,
)
from tablewright.runtime.workspace import resolve_output_dir, get_shared_dir


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    first, second = (resolve_output_dir(spark, None, "job") for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert resolve_output_dir(spark, "chosen/", "job") == "chosen"


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(LimitError):
        collect_bounded(spark.range(6), 5, "rows")


def test_large_inputs_skip_repartition_and_respect_max_shard_rows(spark):
    large_df = spark.range(10**12)
    assert repartition_if_small(large_df) is large_df
    assert shard_count(10**12) * MAX_SHARD_ROWS >= 10**12


def test_cached_unpersists_on_exit(spark):
    with cached(spark.range(3)) as df:
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
