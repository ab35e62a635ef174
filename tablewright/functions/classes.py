"""Column expressions for binning, class probabilities and decision thresholds."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    floor,
    get,
    lit,
    nullif,
    when,
)

from tablewright.errors import InputError
from tablewright.functions.columns import ColumnOrName, column

N_CONFIDENCE_BANDS = 10


def bin_letters(n_bins: int) -> list[str]:
    """Return letter labels for ordered bins: a, b, c and so on."""
    if not 1 <= n_bins <= len(string.ascii_lowercase):
        raise InputError(f"bins are named a to z, so there cannot be {n_bins}")
    return list(string.ascii_lowercase[:n_bins])


def bin_index(value: ColumnOrName, inner_edges: Sequence[float]) -> Column:
    """Return the zero-based index of a value's right-closed bin, i.e. the number of edges strictly below it."""
    value = column(value)
    index = when(value.isNull(), None)
    for position, edge in enumerate(inner_edges):
        index = index.when(value <= edge, position)
    return index.otherwise(len(inner_edges))


def bin_letter(value: ColumnOrName, inner_edges: Sequence[float]) -> Column:
    """Return the letter of a value's right-closed bin. The first and last bins are unbounded."""
    return get(lit(bin_letters(len(inner_edges) + 1)), bin_index(value, inner_edges))


def bin_label(
    value: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str] | None = None,
    include_lowest: bool = False,
) -> Column:
    """Return the label of a value's right-closed bin between consecutive edges, or null if it is out of range."""
    value = column(value)
    above_lowest = value >= edges[0] if include_lowest else value > edges[0]
    label_array = lit(list(labels or bin_letters(len(edges) - 1)))
    return when(
        above_lowest & (value <= edges[-1]),
        get(label_array, bin_index(value, edges[1:-1])),
    )


def class_index(label: ColumnOrName, classes: Sequence) -> Column:
    """Return the zero-based index of a label in `classes`, or null if it is not found."""
    return (
        nullif(array_position(lit(list(classes)), column(label)), lit(0)).cast("int")
        - 1
    )


def argmax_class(probabilities: ColumnOrName, classes: Sequence) -> Column:
    """Return the class with the highest probability, taking the first on ties."""
    probabilities = column(probabilities)
    return get(
        lit(list(classes)),
        array_position(probabilities, array_max(probabilities)).cast("int") - 1,
    )


def apply_threshold(
    probability: ColumnOrName, threshold: float = 0.5, inclusive: bool = False
) -> Column:
    """Return 1 if the probability exceeds the threshold (or equals it when `inclusive`), otherwise 0."""
    probability = column(probability)
    return (probability >= threshold if inclusive else probability > threshold).cast(
        "int"
    )


def confidence_band(probability: ColumnOrName) -> Column:
    """Bucket a probability into equal-width bands 0 to 9. A probability of 1.0 falls in the top band."""
    band = floor(column(probability) * N_CONFIDENCE_BANDS).cast("int")
    return when(band >= N_CONFIDENCE_BANDS, N_CONFIDENCE_BANDS - 1).otherwise(band)
