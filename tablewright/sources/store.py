"""Read input tables and write versioned outputs that a rerun replaces atomically.

Every output is a directory of numbered versions: `v000001`, `v000002` and so on. A version is complete once its marker
file exists, and readers use the latest complete version. A rerun therefore supersedes the previous output, a failed
job leaves it readable, and the library never has to delete anything. Each writer locks its version number, so
concurrent writes are safe.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.errors import InputError
from tablewright.functions.columns import quoted
from tablewright.sources.files import claim, exists, list_names, read_json, write_json

VERSION_PATTERN = re.compile(r"v(\d{6,})")
COMPLETE_MARKER = "_COMPLETE"
SCHEMA_FILE = "_schema.json"
REPORT_FILE = "report.json"

# Cache the last version this process completed per output, so long-running streams avoid a listing in every batch.
_last_written_versions: dict[str, int] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _get_version_path(folder: str, version: int) -> str:
    return f"{folder}/v{version:06d}"


def _get_lock_path(folder: str, version: int) -> str:
    return _get_version_path(f"{folder}/_claims", version)


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    """List versions in descending order, going back at least as far as the latest complete one."""
    last_written = _last_written_versions.get(folder)
    if last_written and exists(
        spark, f"{_get_version_path(folder, last_written)}/{COMPLETE_MARKER}"
    ):
        next_version = next(
            v
            for v in count(last_written + 1)
            if not exists(spark, _get_lock_path(folder, v))
        )
        return list(reversed(range(last_written, next_version)))
    matches = (VERSION_PATTERN.fullmatch(name) for name in list_names(spark, folder))
    return sorted((int(match[1]) for match in matches if match), reverse=True)


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Reserve a new version and yield its path. Mark it complete if the block exits without an error."""
    candidates = count(max(_list_versions(spark, folder), default=0) + 1)
    version = next(
        version
        for version in candidates
        if claim(spark, _get_lock_path(folder, version), {})
    )
    path = _get_version_path(folder, version)
    yield path
    write_json(spark, f"{path}/{COMPLETE_MARKER}", {})
    _last_written_versions[folder] = version


def find_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or None if there is none."""
    paths = (
        _get_version_path(folder, version) for version in _list_versions(spark, folder)
    )
    return next(
        (path for path in paths if exists(spark, f"{path}/{COMPLETE_MARKER}")), None
    )


def get_current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete version. Raise `InputError` if there is none."""
    path = find_latest_version(spark, folder)
    if path is None:
        raise InputError(f"nothing has been written to {folder}")
    return path


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` and its schema to a new path, then read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    write_json(df.sparkSession, f"{path}/{SCHEMA_FILE}", df.schema.jsonValue())
    return read_parquet(df.sparkSession, path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `write_parquet`, preserving types and column order even if it is empty or partitioned."""
    schema = StructType.fromJson(read_json(spark, f"{path}/{SCHEMA_FILE}"))
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*map(quoted, schema.names))
    )


def save_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Save `df` as a new version of `folder` and read it back, which also truncates its lineage."""
    with new_version(df.sparkSession, folder) as path:
        return write_parquet(df, path, partition_by)


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the current version of a table written by `save_table`."""
    return read_parquet(spark, get_current_version(spark, folder))


def load_or_build_table(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load an intermediate table if an earlier run completed it; otherwise build and save it."""
    path = find_latest_version(spark, folder)
    return read_parquet(spark, path) if path else save_table(build(), folder)


def save_report(spark: SparkSession, folder: str, report: Any) -> None:
    """Save a small JSON report of metrics or settings as a new version of `folder`."""
    with new_version(spark, folder) as path:
        write_json(spark, f"{path}/{REPORT_FILE}", report)


def load_report(spark: SparkSession, folder: str) -> Any:
    """Load the current version of a report written by `save_report`."""
    return read_json(spark, f"{get_current_version(spark, folder)}/{REPORT_FILE}")
