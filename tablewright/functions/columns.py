"""Helpers for column references, literals and missing values."""

from __future__ import annotations

import json
import math
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, from_json, lit, when
from pyspark.sql.types import DoubleType, FloatType, StructField

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots, colons and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return the column with this exact name. Column expressions are returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def constant(value: Any, data_type: str) -> Column:
    """Convert a list or dict of any size to a single array or map literal."""
    return from_json(lit(json.dumps(value)), data_type)


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is neither NaN nor infinite. Returns null for null input."""
    # Spark sorts NaN above infinity, and plain comparisons allow predicate pushdown to the file scan.
    number = column(value)
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast a value to double, replacing NaN and infinite values with null."""
    number = column(value).cast("double")
    return when(is_finite(number), number)


def is_floating(field: StructField) -> bool:
    """Check whether the field has a floating-point type and can therefore hold NaN."""
    return isinstance(field.dataType, (FloatType, DoubleType))


def missing_to_null(field: StructField) -> Column:
    """Replace NaN and infinite values with null. Non-floating-point fields are returned unchanged."""
    return (
        when(is_finite(field.name), column(field.name))
        if is_floating(field)
        else column(field.name)
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))
