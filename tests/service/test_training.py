"""Tests for training a model from a CSV file, registering it, and scoring by model name."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tablewright.cli import main
from tablewright.models.search import NETWORK_SETTINGS
from tablewright.sources.delimited import export_csv, read_csv
from tablewright.sources.store import get_current_version, load_table, read_parquet


@pytest.fixture(scope="module")
def source(planted):
    return planted.select(
        "id", "x1", "x2", (col("id") % 3).alias("code:string"), "zone", "y"
    )


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return str(tmp_path_factory.mktemp("home"))


@pytest.fixture
def brief_training(monkeypatch):
    for name, value in {"max_epochs": 5, "hidden": [8], "dropout": [0.0]}.items():
        monkeypatch.setitem(NETWORK_SETTINGS, name, value)


def test_cli_trains_classifier_and_runs_jobs(spark, planted, tiny_data, out, capsys):
    path = export_csv(
        planted.select("id", "x1", (col("x1") > 0).alias("is_high")), f"{out}/input"
    )
    main(
        [
            "train",
            path,
            "--name",
            "m",
            "--key",
            "id",
            "--label",
            "is_high",
            "--model-type",
            "classify",
            "--trials",
            "1",
            "--home",
            out,
            "--test-csv",
            path,
        ]
    )
    report = json.loads(capsys.readouterr().out)
    assert (
        report["test"]["accuracy"] > 0.95
        and report["test_sets"]["full"][path]["n"] == 3_000
    )
    main(["run", "claims.profiles.claims_null_profile", tiny_data, "--output", out])
    assert (
        json.loads(capsys.readouterr().out)
        == {"rows": 21}
        == {"rows": load_table(spark, f"{out}/result").count()}
    )
    with pytest.raises(SystemExit):
        main(["run", "no.such_job", tiny_data, "--output", out])
