"""Helpers for building model registry requests in tests."""

from __future__ import annotations

import datetime

from pyspark.sql.types import StructType

from tablewright.sources.schemas import REGISTRY_REQUESTS_SCHEMA


def make_request_row(
    request_id: int, minute: int, kind: str, name: str, **overrides
) -> list:
    """Build a registry request row from valid defaults, applying any field `overrides`."""
    fields = {
        "request_id": request_id,
        "requested_at": datetime.datetime(2019, 1, 1, 0, minute),
        "request_kind": kind,
        "model_name": name,
        "model_type": "predict",
        "list_of_features": "[]",
        "target_column": f"label_{request_id}",
        "data_source": "test",
        "unique_id_column": "id",
    }
    return [
        (fields | overrides).get(col_name)
        for col_name in StructType.fromDDL(REGISTRY_REQUESTS_SCHEMA).names
    ]
