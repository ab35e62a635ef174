"""Directory listings and small metadata files on any file system Spark supports."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

LOCK_FILE = "claim.json"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the sorted names in `folder`, excluding hidden ones that Spark skips. Return [] if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. Raise `OSError` if the destination exists or the rename fails."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file. Fail without overwriting if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a file written by `write_bytes`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a one-line JSON file, which Spark's JSON reader can also read."""
    write_bytes(spark, path, json.dumps(value).encode() + b"\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a file written by `write_json`."""
    return json.loads(read_bytes(spark, path))


def claim(spark: SparkSession, path: str, details: dict) -> bool:
    """Try to atomically create a lock at `path` containing `details`. Return whether this writer acquired it.

    A staging directory is renamed to `path`. If that exists, the rename either fails or moves the directory inside it,
    preserving the first writer's file. This requires atomic directory renames, as on HDFS and POSIX file systems.
    """
    writer_id = uuid.uuid4().hex
    staging_dir = f"{path.rpartition('/')[0]}/_{writer_id}"
    write_json(spark, f"{staging_dir}/{LOCK_FILE}", details | {"writer": writer_id})
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.rename(_resolve_hadoop_path(spark, staging_dir)[1], hadoop_path)
    return read_lock_owner(spark, path)["writer"] == writer_id


def read_lock_owner(spark: SparkSession, path: str) -> dict:
    """Return the details of the writer that acquired the lock with `claim`."""
    return read_json(spark, f"{path}/{LOCK_FILE}")
