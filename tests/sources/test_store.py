"""Tests for the versioned output store."""

from __future__ import annotations

import threading

import pytest

from tablewright.errors import InputError
from tablewright.runtime.reuse import run_concurrently
from tablewright.sources import store
from tablewright.sources.files import write_json
from tests.support.tables import assert_same_rows


def test_rerun_replaces_table(spark, out):
    store.save_table(spark.range(5), out)
    store.save_table(spark.range(2), out)
    assert store.load_table(spark, out).count() == 2


def test_interrupted_write_preserves_previous_version(spark, out):
    store.save_table(spark.range(5), out)
    with pytest.raises(KeyboardInterrupt), store.new_version(spark, out) as path:
        store.write_parquet(spark.range(1), path)
        raise KeyboardInterrupt
    assert store.load_table(spark, out).count() == 5
    assert (
        store.save_table(spark.range(3), out).count()
        == store.load_table(spark, out).count()
        == 3
    )


@pytest.mark.parametrize("rows", [[], [("007", [1, None], 1.5), (None, [], None)]])
def test_partitioned_table_round_trips(spark, table, out, rows):
    original = table("part string, items array<int>, x double", rows)
    store.save_table(original, out, partition_by=["part"])
    loaded = store.load_table(spark, out)
    assert loaded.dtypes == original.dtypes
    assert_same_rows(loaded, rows)


def test_completed_stage_is_not_rebuilt(spark, out):
    store.load_or_build_table(spark, out, lambda: spark.range(4))
    assert (
        store.load_or_build_table(
            spark, out, lambda: pytest.fail("built twice")
        ).count()
        == 4
    )


def test_loading_missing_table_raises(spark, out):
    with pytest.raises(InputError):
        store.load_table(spark, out)


def test_subsequent_reads_and_writes_skip_directory_listing(spark, out, monkeypatch):
    store.save_report(spark, out, 0)
    monkeypatch.setattr(
        store, "list_names", lambda *_: pytest.fail("the versions were listed")
    )
    for batch in range(1, 4):
        store.save_report(spark, out, batch)
        assert store.load_report(spark, out) == batch


def test_newer_versions_from_another_writer_are_visible(spark, out):
    store.save_report(spark, out, "first")
    # The trailing slash makes the store track this path separately, simulating writes from another process.
    store.save_report(spark, f"{out}/", "second")
    store.save_report(spark, f"{out}/", "third")
    assert store.load_report(spark, out) == "third"
    store.save_report(spark, out, "fourth")
    assert store.get_current_version(spark, out).endswith("v000004")


def test_concurrent_writers_get_distinct_versions(spark, out):
    barrier = threading.Barrier(6, timeout=60)

    def write_version(value: int) -> str:
        barrier.wait()
        with store.new_version(spark, out) as path:
            barrier.wait()
            write_json(spark, f"{path}/{store.REPORT_FILE}", value)
        return path

    paths = run_concurrently(spark, write_version, range(6))
    assert len(set(paths)) == 6 and store.load_report(spark, out) == paths.index(
        max(paths)
    )
