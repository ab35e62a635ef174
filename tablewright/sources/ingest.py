"""Validate a single CSV file of any size and ingest it into a typed, keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, get, size
from pyspark.sql.types import StructType

from tablewright.errors import InputError
from tablewright.operators.validation import (
    CATEGORICAL_SUFFIX,
    check_key,
    check_column_order,
)
from tablewright.sources.delimited import apply_schema, fields_to_columns, infer_schema
from tablewright.sources.split_csv import SplitFiles
from tablewright.sources.store import new_version, write_parquet


def ingest_csv(
    spark: SparkSession,
    path: str,
    key: str,
    folder: str,
    schema: StructType | None = None,
) -> tuple[DataFrame, str]:
    """Ingest a file as a new version of the table in `folder`. Return the table and the detected encoding.

    The file is read once, in parallel, by `SplitFiles`. Without a `schema`, types are inferred from all rows. Only
    empty fields are null. The file is rejected, and the previous version stays current, on a decoding or parsing
    error, a header mismatch, a wrong field count, a type mismatch, or a null or duplicate key.
    """
    parsed = SplitFiles(spark, [path])
    files = parsed.files.take(2)
    if len(files) != 1 or files[0].fault or not files[0].header:
        raise InputError(
            f"{path} is not one readable CSV file: {files and files[0].fault or 'no single header'}"
        )
    encoding = files[0].encoding
    header = [name or "" for name in files[0].header]
    if len({name.lower() for name in header} - {""}) < len(header):
        raise InputError(f"the header of {path} has an empty or a repeated name")
    raw_df = fields_to_columns(parsed.records, header)
    schema = schema or infer_schema(raw_df)
    check_column_order(
        [name.removesuffix(CATEGORICAL_SUFFIX) for name in header], schema.names
    )
    _validate_records(parsed.records, schema)
    with new_version(spark, folder) as version_path:
        df = write_parquet(apply_schema(raw_df, schema), version_path)
        check_key(df, key)
    return df, encoding


def _validate_records(records: DataFrame, schema: StructType) -> None:
    error_conditions = {"another number of fields": size("fields") != len(schema)}
    for index, field in enumerate(schema):
        value = get("fields", index)
        error_conditions[f"an unreadable {field.name}"] = (
            value.isNotNull() & value.try_cast(field.dataType).isNull()
        )
    counts = records.agg(*map(count_if, error_conditions.values())).first()
    if errors := [
        f"{n} records have {reason}" for reason, n in zip(error_conditions, counts) if n
    ]:
        raise InputError("; ".join(errors))
