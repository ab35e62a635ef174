"""Synthetic tables with labels generated from a known function of the features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

NUMERIC_COLS = ["x1", "x2", "x3", "noise", "constant"]
ZONE_EFFECTS = {"north": 2.0, "North": 0.0, "so.uth_1": -2.0}
CLASS_LABELS = ["common", "rare", "some"]


def make_synthetic_table(spark: SparkSession, n_rows: int = 3_000) -> DataFrame:
    """Generate a table with a regression target `y` and a class label `kind`.

    `y` is 100 + 3 * x1 - 2 * x2 + x3**2 plus a zone effect and a small error term. `kind` bins a noisy x1 at its
    80th and 95th percentiles. `noise` contains nulls and NaNs.
    """
    rng = np.random.default_rng(7)
    x1, x2, x3, noise, error, label_noise = rng.normal(size=(6, n_rows))
    zones = rng.choice(list(ZONE_EFFECTS), n_rows)
    percentile_rank = (x1 + 0.6 * label_noise).argsort().argsort() / n_rows
    columns = {
        "id": np.arange(n_rows),
        "x1": x1,
        "x2": x2,
        "x3": x3,
        "noise": pa.array(np.where(noise > 2, np.nan, noise), mask=noise < -2),
        "constant": np.ones(n_rows),
        "zone": zones,
        "y": 100
        + 3 * x1
        - 2 * x2
        + x3**2
        + [ZONE_EFFECTS[zone] for zone in zones]
        + 0.1 * error,
        "kind": np.select(
            [percentile_rank < 0.8, percentile_rank < 0.95], ["common", "some"], "rare"
        ),
        "split_name": np.array(["train", "train", "train", "valid", "test"])[
            np.arange(n_rows) % 5
        ],
    }
    return spark.createDataFrame(pa.table(columns))
