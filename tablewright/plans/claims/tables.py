"""Table readers, column groups and train/test periods shared by all claims jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.classes import bin_letters
from tablewright.functions.columns import is_finite
from tablewright.functions.dates import month_of_year
from tablewright.models.inputs import Features
from tablewright.operators.splitting import SPLIT, temporal_split
from tablewright.operators.tokens import with_content_words
from tablewright.runtime.sizing import repartition_if_small
from tablewright.sources.store import read_table

KEY_COL = "claim_id"
MONTH_COL = "loss_year_mo"
AMOUNT_COL = "estimate_total"
DESCRIPTION_COL = "loss_description"
COUNT_COLS = ["note_count", "photo_count", "job_count", "claim_count"]
NUMERIC_COLS = [*COUNT_COLS, "loss_mo"]
FLAG_TARGET_COLS = ["estimate_nonzero", "started_flag"]

# Categorical columns for the binary classifiers, the amount models and the widest encoding, respectively.
FLAG_CATEGORICAL_COLS = ["state_code", "division_name", "display_name", "comm_or_res"]
AMOUNT_CATEGORICAL_COLS = [
    "display_name",
    "division_name",
    "comm_or_res",
    "policy_holder_type",
]
WIDE_CATEGORICAL_COLS = [
    "city",
    "state_code",
    "zip",
    "division_name",
    "display_name",
    "comm_or_res",
]

# Models are trained on claims before this month and tested on claims from this month onwards.
FIRST_TEST_MONTH = 201701
# Edges of the twelve amount bins used by claims adjusters.
AMOUNT_BIN_EDGES = [
    -1,
    5_000,
    10_000,
    15_000,
    20_000,
    25_000,
    30_000,
    40_000,
    50_000,
    100_000,
    150_000,
    200_000,
    1_700_000_000,
]
DECILE_LABELS = bin_letters(10)
# Sequence models use the last 14 words of a description and ignore words that occur fewer than 7 times.
SEQUENCE_LENGTH = 14
MIN_WORD_COUNT = 7


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw claims export, which has one row per `claim_id`."""
    return read_table(spark, data_dir, "claims")


def is_test_period() -> Column:
    """Return whether a claim falls in the test period, or null if its month is missing."""
    return col(MONTH_COL) >= FIRST_TEST_MONTH


def has_positive_amount() -> Column:
    """Return whether a claim has a finite, positive estimate."""
    return is_finite(AMOUNT_COL) & (col(AMOUNT_COL) > 0)


def with_description_words(claims: DataFrame, data_dir: str) -> DataFrame:
    """Replace the description with tokenised `words`, removing stop words and dropping claims with no words left."""
    lexicon = read_table(claims.sparkSession, data_dir, "lexicon")
    return with_content_words(
        repartition_if_small(claims), KEY_COL, DESCRIPTION_COL, lexicon
    ).drop(DESCRIPTION_COL)


def with_period_split(claims: DataFrame, train_fraction: float, seed: int) -> DataFrame:
    """Drop undated claims and add the month of the year, `is_test` and the corresponding temporal `split_name`."""
    split = temporal_split(is_test_period(), KEY_COL, train_fraction, seed)
    derived_cols = {
        "loss_mo": month_of_year(MONTH_COL),
        "is_test": is_test_period(),
        SPLIT: split,
    }
    return claims.filter(col(MONTH_COL).isNotNull()).withColumns(derived_cols)


def build_tabular_features(categorical_cols: Sequence[str]) -> Features:
    """Define the network's input features: the four skewed counts, the month of the year and `categorical_cols`."""
    return Features(NUMERIC_COLS, categorical_cols, skewed=COUNT_COLS)
