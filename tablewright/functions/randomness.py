"""Deterministic pseudo-random values computed by hashing a row's key with a seed.

Unlike `rand` and `sample`, the results are stable across repartitioning and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from tablewright.functions.columns import ColumnOrName, column

DEFAULT_SEED = 42


def draw(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Hash each key to a 64-bit integer. Different salts produce independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), column(key))


def uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a uniformly distributed number in [0, 1) for each key."""
    return shiftrightunsigned(draw(key, seed, salt), 11) / float(1 << 53)


def choice(key: ColumnOrName, n_options: int, seed: int, salt: str) -> Column:
    """Return a uniformly distributed integer in [0, `n_options`) for each key."""
    return pmod(draw(key, seed, salt), lit(n_options)).cast("int")
