"""Tests for the side outputs of data jobs, and for jobs with random or approximate results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col
from tablewright.plans.claims import profiles, reports
from tablewright.plans.claims.tables import read_claims
from tablewright.plans.houses import preparation as house_preparation
from tablewright.plans.orders import features
from tablewright.plans.series.vectors import embedding_principal_components
from tablewright.sources.delimited import read_csv
from tablewright.sources.store import get_current_version, load_report, load_table
from tests.support.frames import read_pandas_table
from tests.support.plans import get_physical_plan


def test_approximate_profiles_are_within_error_bounds(spark, rough_data):
    claims = read_pandas_table(rough_data, "claims")
    percentiles = profiles.claims_approx_percentiles(spark, rough_data).collect()
    assert len(percentiles) == 5 * len(profiles.PERCENTS)
    for name, percent, n, value in percentiles:
        values = claims[name].dropna()
        assert n == len(values) and (values == value).any()
        assert (
            (values < value).sum() - 1 - 0.001 * n
            <= percent / 100 * n
            <= (values <= value).sum() + 1 + 0.001 * n
        )
    for name, n, estimate, _ in profiles.claims_approx_cardinality(
        spark, rough_data
    ).collect():
        assert n == claims[name].count() and estimate == pytest.approx(
            claims[name].nunique(), rel=0.02
        )


def test_profiles_prune_unused_columns(spark, tiny_data):
    assert (
        "ReadSchema: struct<started_flag:int,estimate_total:double>"
        in get_physical_plan(profiles.claim_amount_ranges(spark, tiny_data))
    )


def test_report_files(spark, tiny_data, out):
    merged = reports.claim_outputs_merge(spark, tiny_data, f"{out}/flags")
    assert (
        load_report(spark, f"{out}/flags/row_counts")["merged"]
        == merged.count()
        == read_csv(spark, f"{out}/flags/merged").count()
    )
    conflicts = load_table(spark, f"{out}/flags/quarantine")
    assert not conflicts.isEmpty() and conflicts.join(merged, "claim_id").isEmpty()

    report = reports.claim_confidence_report(spark, tiny_data, f"{out}/bins")
    exported_df = read_csv(spark, f"{out}/bins/report")
    assert set(read_claims(spark, tiny_data).columns) < set(exported_df.columns)
    assert (
        exported_df.where("max_probability between band_lower and band_upper").count()
        == report.count()
    )
    assert (
        load_table(spark, f"{out}/bins/quarantine").join(report, "claim_id").isEmpty()
    )


def test_holdout_and_training_sets_are_disjoint(spark, small_data, out):
    result = house_preparation.houses_holdout_without_copies(
        spark, small_data, out
    ).toPandas()
    houses = read_pandas_table(small_data, "houses")
    assert len(result) == len(houses) and result.copy_group.nunique() == len(
        houses.drop(columns="house_id").drop_duplicates()
    )
    assert abs(result.split_name.eq("test").mean() - 0.043) < 5 * math.sqrt(
        0.043 / len(houses)
    )
    splits_df = load_table(spark, f"{out}/sets").drop("house_id")
    train, test = (
        splits_df.where(col("split_name") == name).drop("split_name")
        for name in ("train", "test")
    )
    assert train.intersect(test).isEmpty()


def test_principal_components_are_centered_and_uncorrelated(spark, rough_data):
    result = embedding_principal_components(spark, rough_data).toPandas()
    covariance = np.cov(np.stack(result.projection), rowvar=False)
    variances = covariance.diagonal().tolist()
    assert len(variances) == 25 and variances == sorted(variances, reverse=True)
    assert abs(covariance).sum() == pytest.approx(
        sum(variances)
    ) and result.projection.mean() == pytest.approx(0, abs=1e-9)
