"""Tests for the model registry."""

from __future__ import annotations

import datetime
import itertools
import sys
import threading

import pytest

from tablewright.errors import InputError
from tablewright.runtime.reuse import run_concurrently
from tablewright.service import registry as registry_module
from tablewright.service.registry import ModelRegistry, invalid_requests
from tablewright.sources.schemas import REGISTRY_REQUESTS_SCHEMA
from tests.support.requests import make_request_row
from tests.support.tables import assert_same_rows


def test_stale_and_duplicate_requests_do_not_change_entries(spark, table, out):
    newer = [
        make_request_row(1, 5, "save", "kept"),
        make_request_row(2, 5, "delete", "gone"),
        make_request_row(3, 5, "save", "kept", new_name="Kept"),
    ]
    older = [
        make_request_row(4, 1, "save", "kept"),
        make_request_row(5, 1, "save", "gone"),
        make_request_row(6, 1, "delete", "Kept"),
    ]
    same_timestamp = [
        make_request_row(7, 9, "delete", "back"),
        make_request_row(8, 9, "save", "back"),
    ]
    registry = ModelRegistry(spark, out)
    assert registry.entries().isEmpty()
    for batch in (newer, older + same_timestamp, newer):
        registry.apply(table(REGISTRY_REQUESTS_SCHEMA, batch))
    assert_same_rows(
        registry.entries().select("model_name", "request_id"),
        [("kept", 1), ("Kept", 3), ("back", 8)],
    )
    assert (
        "kept" in registry
        and "gone" not in registry
        and registry.label_of("Kept") == "label_3"
    )


def test_invalid_requests_are_rejected_with_reason(spark, table, out):
    rows = [
        make_request_row(1, 1, "rename", "m"),
        make_request_row(2, 1, "save", "m", model_type=None),
        make_request_row(3, 1, "save", "m", data_source=None),
    ]
    requests = table(
        REGISTRY_REQUESTS_SCHEMA,
        [*rows, make_request_row(4, 1, "delete", "other", model_type=None)],
    )
    reasons = [
        (1, "unknown_kind"),
        (2, "unknown_model_type"),
        (3, "missing_data_source"),
    ]
    assert_same_rows(invalid_requests(requests).select("request_id", "reason"), reasons)
    ModelRegistry(spark, out).apply(requests)
    assert ModelRegistry(spark, out).entries().isEmpty()


def test_late_requests_affect_as_of_lookups_but_not_commit_snapshots(spark, table, out):
    registry = ModelRegistry(spark, out)
    registry.apply(
        table(
            REGISTRY_REQUESTS_SCHEMA,
            [make_request_row(1, 2, "save", "m"), make_request_row(2, 6, "save", "m")],
        )
    )
    registry.apply(
        table(
            REGISTRY_REQUESTS_SCHEMA,
            [
                make_request_row(3, 4, "delete", "m"),
                make_request_row(4, 6, "save", "m"),
            ],
        )
    )
    lookups = [
        ("m", minute, minute and datetime.datetime(2019, 1, 1, 0, minute))
        for minute in (None, 1, 2, 3, 5, 6)
    ]
    result = registry.as_of(
        table("model_name string, minute int, sent_at timestamp_ntz", lookups),
        "sent_at",
    )
    expected = [(None, None), (1, None), (2, 1), (3, 1), (5, None), (6, 4)]
    assert_same_rows(result.select("minute", "entry.request_id"), expected)
    assert [registry.entries(commit).first().request_id for commit in (1, 2)] == [2, 4]


def test_register_and_delete(spark, out):
    registry = ModelRegistry(spark, out)
    fields = {
        "model_type": "classify",
        "list_of_features": "[]",
        "data_source": "test",
        "unique_id_column": "id",
    }
    registry.register("m", target_column="first", accuracy=0.5, **fields)
    registry.register("m", target_column="second", **fields)
    assert (registry.label_of("m"), registry["m"].accuracy) == ("second", None)
    registry.delete("m")
    with pytest.raises(InputError, match="no model"):
        registry.label_of("m")
    with pytest.raises(InputError):
        registry.register("m", **fields)


BASE_ENTRY = {
    "model_type": "predict",
    "list_of_features": "[]",
    "data_source": "test",
    "unique_id_column": "id",
}


@pytest.fixture
def in_step(monkeypatch):
    """Force a commit conflict by blocking the first `n_sessions` claims until all sessions have read the same state."""

    def install_barrier(n_sessions: int) -> None:
        barrier = threading.Barrier(n_sessions, timeout=120)
        calls = itertools.count()
        claim = registry_module.claim

        def claim_after_barrier(*args) -> bool:
            if next(calls) < n_sessions:
                barrier.wait()
            return claim(*args)

        monkeypatch.setattr(registry_module, "claim", claim_after_barrier)

    return install_barrier


def test_conflicting_commits_apply_exactly_once_with_consistent_snapshots(
    spark, table, out, in_step
):
    batches = [
        [
            make_request_row(n, 1, "save", f"own {n}"),
            make_request_row(10 + n, n, "save", "shared"),
        ]
        for n in range(4)
    ]
    batches[1].append(make_request_row(20, 9, "delete", "own 2"))
    in_step(4)
    run_concurrently(
        spark,
        lambda batch: ModelRegistry(spark, out).apply(
            table(REGISTRY_REQUESTS_SCHEMA, batch)
        ),
        batches,
    )
    registry = ModelRegistry(spark, out)
    entries = [("own 0", 0), ("own 1", 1), ("own 3", 3), ("shared", 13)]
    assert_same_rows(registry.entries().select("model_name", "request_id"), entries)
    history = registry.history().toPandas()
    assert (
        sorted(history.request_id) == [0, 1, 2, 3, 10, 11, 12, 13, 20]
        and registry.n_commits() == 4
    )
    for commit in range(1, 5):
        committed_requests = history[
            (history.commit <= commit) & (history.model_name == "shared")
        ]
        assert (
            registry.find("shared", commit).request_id
            == committed_requests.request_id.max()
        )


def test_only_one_concurrent_session_acquires_available_name(spark, out, in_step):
    in_step(2)
    registry = ModelRegistry(spark, out)
    names = run_concurrently(
        spark,
        lambda fallback: registry.register(
            "m", fallback, target_column=fallback, **BASE_ENTRY
        ),
        ["a", "b"],
    )
    assert names in (["m", "b"], ["a", "m"]) and [
        registry.label_of(name) for name in names
    ] == ["a", "b"]


def test_crash_before_commit_leaves_registry_unchanged_and_writable(
    spark, out, monkeypatch
):
    registry = ModelRegistry(spark, out)
    assert registry.history().isEmpty()
    registry.register("m", target_column="first", **BASE_ENTRY)
    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(registry_module, "claim", lambda *_: sys.exit())
        registry.delete("m")
    registry.register("other", target_column="second", **BASE_ENTRY)
    assert registry.label_of("m") == "first"
    assert_same_rows(
        registry.history().select("model_name", "commit"), [("m", 1), ("other", 2)]
    )
