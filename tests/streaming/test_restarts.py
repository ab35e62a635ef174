"""Restart tests: each streaming query is stopped, replays its last micro-batch, and resumes on new files."""

from __future__ import annotations

import datetime
import math
import shutil
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tablewright.service.registry import ModelRegistry
from tablewright.sources import schemas
from tablewright.sources.store import read_parquet
from tablewright.streaming.claims import monthly_totals, start_claim_ingestion
from tablewright.streaming.queries import await_all, read_parquet_stream
from tablewright.streaming.registry import start_registry_updates
from tablewright.streaming.scores import (
    write_bucketed_trades,
    read_monitored_bands,
    start_band_monitor,
)
from tests.support.plans import get_physical_plan
from tests.support.requests import make_request_row
from tests.support.tables import assert_same_rows


@pytest.fixture
def deliver(spark, table, tmp_path, out):
    """Run a streaming job once per batch of rows, simulating a crash before the first batch is committed."""

    def run_batches(start_queries, schema: str, *batches: list) -> None:
        input_dir = str(tmp_path / "arrivals")
        for rows in batches:
            table(schema, rows).coalesce(1).write.mode("append").parquet(input_dir)
            await_all(
                start_queries(
                    read_parquet_stream(spark, input_dir, schema, files_per_batch=1)
                )
            )
            if rows is batches[0]:
                for commits_dir in Path(out).glob("checkpoints/*/commits"):
                    shutil.rmtree(commits_dir)

    return run_batches


def claim(claim_id: int, **fields) -> list:
    return [
        (fields | {"claim_id": claim_id}).get(name)
        for name in StructType.fromDDL(schemas.CLAIMS_SCHEMA).names
    ]


def test_late_claims_are_ingested_and_counted_exactly_once(spark, deliver, out):
    first = [
        claim(1, loss_year_mo=201801, estimate_total=5.0, started_flag=1),
        claim(2, estimate_total=math.nan),
    ]
    late = [
        claim(3, loss_year_mo=201201, estimate_total=0.0),
        claim(4, loss_year_mo=201801, estimate_total=-1.0),
    ]
    deliver(
        lambda claims: start_claim_ingestion(claims, out),
        schemas.CLAIMS_SCHEMA,
        first,
        late,
    )
    totals = [
        ("201801", 2, 2, 1, 4.0, 5.0),
        ("201201", 1, 0, 0, 0.0, 0.0),
        ("unknown", 1, 0, 0, None, None),
    ]
    assert_same_rows(monthly_totals(spark, out), totals)
    assert_same_rows(
        read_parquet(spark, f"{out}/claims")
        .filter("loss_month = '201801'")
        .select("claim_id"),
        [(1,), (4,)],
    )


def test_redelivered_scores_are_deduplicated(spark, table, deliver, out):
    claims = table(
        schemas.CLAIMS_SCHEMA,
        [claim(1, display_name="Fire"), claim(2, display_name="Fire")],
    )
    one_hot_a = [1.0] + [0.0] * 9
    correct = (1, "test", "a", one_hot_a)
    incorrect = (2, "valid", "b", one_hot_a)
    unmatched = (3, "test", "a", [0.1] * 10)
    invalid = (4, "test", "a", [1.0])
    deliver(
        lambda scores: start_band_monitor(scores, claims, out),
        schemas.BIN_SCORES_SCHEMA,
        [correct, correct, invalid],
        [correct, incorrect, unmatched],
    )
    assert_same_rows(
        read_monitored_bands(spark, out),
        [("Fire", 9, 2, 1, 50.0), ("unknown", 1, 1, 1, 100.0)],
    )


def test_bucketed_join_does_not_shuffle_claims(table, as_if_large):
    trades = write_bucketed_trades(
        table(schemas.CLAIMS_SCHEMA, [claim(1, display_name="Fire")])
    )
    joined = table("claim_id long", [(1,)]).join(trades, "claim_id", "left")
    assert get_physical_plan(joined).count(") Exchange") == 1 and joined.collect() == [
        (1, "Fire")
    ]


def test_late_save_does_not_override_newer_delete(spark, deliver, out):
    first = [
        make_request_row(1, 5, "delete", "gone"),
        make_request_row(2, 5, "save", "kept"),
        make_request_row(3, 5, "oops", "kept"),
    ]
    late = [
        make_request_row(4, 1, "save", "gone"),
        make_request_row(5, 1, "save", "kept"),
        make_request_row(6, 1, "save", "new"),
    ]
    deliver(
        lambda requests: start_registry_updates(requests, out),
        schemas.REGISTRY_REQUESTS_SCHEMA,
        first,
        late,
    )
    assert_same_rows(
        ModelRegistry(spark, f"{out}/registry")
        .entries()
        .select("model_name", "request_id"),
        [("kept", 2), ("new", 6)],
    )
    assert_same_rows(
        read_parquet(spark, f"{out}/invalid_requests").select("request_id", "reason"),
        [(3, "unknown_kind")],
    )
