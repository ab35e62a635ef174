"""Strict parsing of strings into typed values, and rule-based value recoding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    regexp_extract,
    try_element_at,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, IntegralType

from tablewright.functions.columns import ColumnOrName, column, finite_or_null

# A plain cast would also accept padded strings, `1d`, `NaN` or `yes`.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Strictly parse a string as `data_type`. Malformed input returns null instead of raising an error."""
    text = column(text)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, (FloatType, DoubleType)):
        return when(
            text.rlike(DECIMAL_PATTERN),
            finite_or_null(text.try_cast("double")).cast(data_type),
        )
    if isinstance(data_type, BooleanType):
        return when(text.rlike(BOOLEAN_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def nonzero_flag(value: ColumnOrName) -> Column:
    """Return 0 for zero and 1 for any other number, including negatives."""
    return (column(value) != 0).cast("int")


def map_values(value: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up a value in a small mapping, returning null for unmapped values."""
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), column(value)
    )


def recode(
    value: ColumnOrName,
    equal_to: Mapping[Any, Any] | None = None,
    containing: Mapping[str, str] | None = None,
) -> Column:
    """Recode a value using the first matching rule. Exact matches take precedence over substring matches."""
    value = column(value)
    rules = [(value == old, new) for old, new in (equal_to or {}).items()]
    rules += [
        (value.contains(substring), new)
        for substring, new in (containing or {}).items()
    ]
    result = value
    for condition, new in reversed(rules):
        result = when(condition, new).otherwise(result)
    return result


def extract_yearly_rank(text: ColumnOrName, years: Iterable[int]) -> Column:
    """Extract the rank after the first `#` (3 for `2014 #3`) if the text contains one of `years`, otherwise 0."""
    text = column(text)
    rank = regexp_extract(text, r"\A[^#]*# *([0-9]{1,9}) *\z", 1).try_cast("int")
    return coalesce(when(text.rlike("|".join(map(str, years))), rank), lit(0))
