"""The model registry: a persisted table with one entry per model name."""

from __future__ import annotations

import datetime
import time
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, split_part, struct, when
from pyspark.sql.types import StructType

from tablewright.errors import InputError
from tablewright.functions.columns import ColumnOrName, column
from tablewright.operators.joins import join_as_of
from tablewright.operators.reshaping import union_by_name
from tablewright.runtime.sizing import create_local_df
from tablewright.sources.files import LOCK_FILE, claim, exists, read_lock_owner

PREDICT, CLASSIFY = MODEL_TYPES = ("predict", "classify")
REQUIRED_FIELDS = [
    "list_of_features",
    "target_column",
    "data_source",
    "unique_id_column",
]

ENTRY_SCHEMA = (
    "model_name string, request_id bigint, model_type string, list_of_features string, target_column string, "
    "rmse double, percent_error double, accuracy double, prec double, data_source string, unique_id_column string"
)
# Keep the latest change per name, including tombstones, so that an older request that arrives late has no effect.
STORED_SCHEMA = (
    f"{ENTRY_SCHEMA}, model_path string, requested_at timestamp_ntz, is_deleted boolean"
)
STORED_COLUMNS = STORED_SCHEMA.split()[::2]
MAX_REQUEST_ID = 2**63 - 1


def request_validation_error() -> Column:
    """Return the validation error for a save or delete request, or null if it is valid."""
    kind = col("request_kind")
    error = when(kind == "delete", None).when(~kind.eqNullSafe("save"), "unknown_kind")
    error = error.when(
        ~coalesce(col("model_type").isin(*MODEL_TYPES), lit(False)),
        "unknown_model_type",
    )
    for name in REQUIRED_FIELDS:
        error = error.when(col(name).isNull(), f"missing_{name}")
    return error


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that `ModelRegistry.apply` ignores, with a `reason` column. Also supports streams."""
    return requests.withColumn("reason", request_validation_error()).dropna(
        subset="reason"
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per model name. Partial aggregation keeps hot keys from becoming a bottleneck."""
    latest = max_by(
        struct(*STORED_COLUMNS[1:]), struct("requested_at", "request_id")
    ).alias("change")
    return changes.groupBy("model_name").agg(latest).select("model_name", "change.*")


@dataclass(frozen=True)
class ModelRegistry:
    """A file-backed registry that uses optimistic concurrency to support any number of readers and writers.

    A writer saves its `changes` and the merged snapshot to unique paths, then claims the next version in `commits`.
    Nothing is visible before that, so a failed writer cannot corrupt the registry. On a conflict, the writer adds the
    winning commit's changes to its table list and tries the next version. This is safe as merging is order-independent.
    """

    spark: SparkSession
    folder: str

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/commits/v{version:06d}"

    def n_commits(self) -> int:
        """Return the number of commits. Versions are contiguous, so a binary search avoids a directory listing."""

        def is_unused(version: int) -> bool:
            return not exists(self.spark, self._commit_path(version))

        return bisect_left(
            range(1, next(filter(is_unused, (1 << bits for bits in count())))),
            True,
            key=is_unused,
        )

    def _read(self, *tables: str) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMA).parquet(
            *(f"{self.folder}/{table}" for table in tables)
        )

    def _stored(self, commit: int | None = None) -> DataFrame:
        """Return the latest change per model name as of `commit`, which defaults to the latest commit."""
        commit = self.n_commits() if commit is None else commit
        if not commit:
            return create_local_df(self.spark, [], STORED_SCHEMA)
        tables = read_lock_owner(self.spark, self._commit_path(commit))["tables"]
        return (
            _get_latest_changes(self._read(*tables))
            if len(tables) > 1
            else self._read(*tables)
        )

    def _commit(self, changes: DataFrame, only_after: int | None = None) -> bool:
        """Commit changes and return whether that succeeded. With `only_after`, abort if a later commit exists."""
        txn = uuid.uuid4().hex
        union_by_name([self._stored(0), changes]).select(STORED_COLUMNS).write.parquet(
            f"{self.folder}/changes/{txn}"
        )
        base_version = self.n_commits() if only_after is None else only_after
        snapshot = _get_latest_changes(
            self._stored(base_version).union(self._read(f"changes/{txn}"))
        )
        snapshot.write.parquet(f"{self.folder}/states/{txn}")
        version = base_version + 1
        tables = [f"states/{txn}"]
        while not claim(
            self.spark,
            self._commit_path(version),
            {"commit": version, "changes": txn, "tables": tables},
        ):
            if only_after is not None:
                return False
            tables.append(
                f"changes/{read_lock_owner(self.spark, self._commit_path(version))['changes']}"
            )
            version += 1
        return True

    def _change(self, **values: Any) -> DataFrame:
        now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
        values |= {"requested_at": now, "request_id": time.time_ns()}
        return create_local_df(
            self.spark, [[values.get(name) for name in STORED_COLUMNS]], STORED_SCHEMA
        )

    def apply(self, requests: DataFrame) -> None:
        """Commit a log of saves, renames and deletes, resolved in `requested_at`, `request_id` order.

        This is idempotent, and the resulting entries do not depend on batching or arrival order.
        """
        is_delete = col("request_kind") == "delete"
        target_name = when(is_delete, col("model_name")).otherwise(
            coalesce("new_name", "model_name")
        )
        changes = {
            "model_name": target_name,
            "is_deleted": is_delete,
            "requested_at": col("requested_at").cast("timestamp_ntz"),
        }
        self._commit(
            requests.filter(request_validation_error().isNull()).withColumns(changes)
        )

    def register(
        self, model_name: str, new_name: str | None = None, **fields: Any
    ) -> str:
        """Upsert an entry and return its name. If `model_name` already exists, `new_name` is used when given.

        The check is atomic with the commit: if two sessions with a `new_name` race for an unused name, only one wins.
        """
        if fields.get("model_type") not in MODEL_TYPES or any(
            fields.get(name) is None for name in REQUIRED_FIELDS
        ):
            raise InputError(
                f"an entry needs a model_type of {MODEL_TYPES} and {REQUIRED_FIELDS}"
            )
        while True:
            read_version = self.n_commits() if new_name else None
            name = (
                new_name
                if new_name and self.find(model_name, read_version)
                else model_name
            )
            if self._commit(
                self._change(model_name=name, is_deleted=False, **fields),
                only_after=read_version,
            ):
                return name

    def delete(self, model_name: str) -> None:
        """Soft-delete an entry if it exists. The model's files are not removed."""
        self._commit(self._change(model_name=model_name, is_deleted=True))

    def entries(self, commit: int | None = None) -> DataFrame:
        """Return the current entries, or those as of `commit`, with the columns of `ENTRY_SCHEMA`."""
        return (
            self._stored(commit)
            .filter(~col("is_deleted"))
            .select(*StructType.fromDDL(ENTRY_SCHEMA).names)
        )

    def history(self) -> DataFrame:
        """Return every committed save and delete, including superseded ones, with its `commit` number."""
        if not self.n_commits():
            return create_local_df(self.spark, [], f"{STORED_SCHEMA}, commit int")
        commits = self.spark.read.json(
            f"{self.folder}/commits/v*/{LOCK_FILE}", "changes string, commit int"
        )
        txn = split_part("_metadata.file_path", lit("/"), lit(-2))
        return (
            self._read("changes/*")
            .withColumn("changes", txn)
            .join(commits, "changes")
            .drop("changes")
        )

    def as_of(
        self,
        rows: DataFrame,
        at: ColumnOrName,
        before_request: ColumnOrName | None = None,
    ) -> DataFrame:
        """Add the registry `entry` for each row's `model_name` as of the time `at`, or null if there was none.

        Changes made exactly at `at` are included. With `before_request`, they are included only if their id is smaller.
        """
        requested_at = column(at).cast("timestamp_ntz")
        request_id = (
            lit(MAX_REQUEST_ID)
            if before_request is None
            else column(before_request).cast("long")
        )
        cutoff = struct(
            requested_at.alias("requested_at"), request_id.alias("request_id")
        )
        time_keys = when(requested_at.isNotNull(), cutoff), struct(
            "requested_at", "request_id"
        )
        joined = join_as_of(
            rows, self.history().drop("commit"), "model_name", *time_keys, name="entry"
        )
        return joined.withColumn(
            "entry",
            when(~col("entry.is_deleted"), col("entry").dropFields("is_deleted")),
        )

    def find(self, model_name: str, commit: int | None = None) -> Row | None:
        """Look up an entry and its `model_path` by exact name, optionally as of `commit`. Return None if not found."""
        return (
            self._stored(commit)
            .filter(~col("is_deleted") & (col("model_name") == model_name))
            .first()
        )

    def __contains__(self, model_name: str) -> bool:
        return self.find(model_name) is not None

    def __getitem__(self, model_name: str) -> Row:
        entry = self.find(model_name)
        if entry is None:
            raise InputError(f"no model is registered as {model_name!r}")
        return entry

    def label_of(self, model_name: str) -> str:
        """Return the target column of a registered model."""
        return self[model_name].target_column
