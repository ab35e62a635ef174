"""The directory shared by all executors, used for checkpoints and default job output."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import InputError

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise InputError(
                    f"set {SHARED_DIR_CONF_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tablewright-")
            )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def settle(df: DataFrame) -> DataFrame:
    """Materialise `df` as a reliable checkpoint, so later passes see the same rows and survive executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
