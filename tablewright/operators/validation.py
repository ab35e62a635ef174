"""Input validation for training and scoring, and feature role inference."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StructType,
    UserDefinedType,
)

from tablewright.errors import InputError
from tablewright.functions.columns import column, missing_to_null

NUMERIC = "numeric"
CATEGORICAL = "categorical"
BOOLEAN = "boolean"

# This suffix marks a numeric column as categorical. It is not treated as part of the column name.
CATEGORICAL_SUFFIX = ":string"
# Label cardinality limits: the first applies to automatic training, the second to all classifiers.
MAX_AUTOMATIC_CLASSES = 20
MAX_CLASSES = 100


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise `InputError` if any of the named columns is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise InputError(f"missing columns: {', '.join(missing)}")


def build_key_report(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return a one-row primary key report: `n_rows, n_keys, n_null_keys, n_repeated_keys, is_usable`."""
    counts_df = df.groupBy(*map(column, key_columns)).agg(count("*").alias("_n"))
    has_null = array_contains(
        array(*(column(name).isNull() for name in key_columns)), True
    )
    report_df = counts_df.agg(
        coalesce(F.sum("_n"), lit(0)).alias("n_rows"),
        count_if(~has_null).alias("n_keys"),
        coalesce(F.sum(when(has_null, col("_n"))), lit(0)).alias("n_null_keys"),
        count_if(~has_null & (col("_n") > 1)).alias("n_repeated_keys"),
    )
    return report_df.withColumn("is_usable", col("n_rows") == col("n_keys"))


def check_key(df: DataFrame, key: str) -> None:
    """Raise `InputError` if the key column is missing or contains nulls or duplicates."""
    require_columns(df, key)
    report = build_key_report(df, key).first()
    if not report.is_usable:
        raise InputError(
            f"{key} is not a usable key: null in {report.n_null_keys} rows, {report.n_repeated_keys} values repeated"
        )


def check_column_order(
    actual: Sequence[str], expected: Sequence[str], ignore: Collection[str] = ()
) -> None:
    """Raise `InputError` if the column names or their order differ from the training schema."""
    actual, expected = (
        [name for name in names if name not in ignore] for names in (actual, expected)
    )
    if actual == expected:
        return
    missing = [name for name in expected if name not in actual]
    extra = [name for name in actual if name not in expected]
    if missing or extra:
        raise InputError(
            f"columns differ from training: missing {missing}, extra {extra}"
        )
    misplaced = [
        name for name, expected_name in zip(actual, expected) if name != expected_name
    ]
    raise InputError(f"columns differ from training: misplaced {misplaced}")


def check_classes(df: DataFrame, label: str, max_classes: int = MAX_CLASSES) -> list:
    """Return the sorted distinct labels, raising `InputError` if there are none or more than `max_classes`."""
    rows = (
        df.select(missing_to_null(df.schema[label]).alias("label"))
        .dropna()
        .distinct()
        .take(max_classes + 1)
    )
    if not 1 <= len(rows) <= max_classes:
        raise InputError(f"{label} must have 1 to {max_classes} classes")
    return sorted(row[0] for row in rows)


def infer_feature_role(data_type: DataType) -> str:
    """Return the feature role for a data type. Array, map, struct, binary and user-defined types raise `InputError`."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    if isinstance(data_type, BooleanType):
        return BOOLEAN
    if isinstance(
        data_type, (ArrayType, MapType, StructType, BinaryType, UserDefinedType)
    ):
        raise InputError(
            f"a column of type {data_type.simpleString()} cannot be a feature"
        )
    return CATEGORICAL


def split_by_role(
    df: DataFrame, features: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split feature names into numeric (including boolean) and categorical lists."""
    categorical = [
        name
        for name in features
        if infer_feature_role(df.schema[name].dataType) == CATEGORICAL
    ]
    return [name for name in features if name not in categorical], categorical
