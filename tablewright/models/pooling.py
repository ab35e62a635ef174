"""Ensembling of several models' class probabilities with a logarithmic opinion pool."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, avg, col, explode, greatest, lit, log

from tablewright.functions.columns import column, constant
from tablewright.models import OUTPUTS_COLUMN

# Grid search candidates for each model's exponent.
EXPONENTS = (0.0, 0.25, 0.5, 0.75, 1.0, 1.25)
MIN_PROBABILITY = 1e-10


@dataclass(frozen=True)
class OpinionPool:
    """Scores each class by the normalised product of the models' probabilities, each raised to its model's exponent."""

    exponents: dict[str, float]

    @classmethod
    def fit(
        cls, rows: DataFrame, label: Column, model_cols: Sequence[str]
    ) -> OpinionPool:
        """Grid search exponents to minimise cross-entropy on the class index `label`, in one pass over held-out rows."""
        grid = constant(
            list(itertools.product(EXPONENTS, repeat=len(model_cols))),
            "array<array<double>>",
        )
        candidates_df = rows.withColumn("_exponents", explode(grid))
        pooled_df = _with_pooled_probabilities(
            candidates_df, model_cols, col("_exponents"), OUTPUTS_COLUMN
        )
        losses_df = pooled_df.groupBy("_exponents").agg(
            F.round(avg(-log(col(OUTPUTS_COLUMN)[label])), 9).alias("loss")
        )
        best_row = losses_df.orderBy("loss", "_exponents").first()
        return cls(
            dict(
                zip(
                    model_cols,
                    best_row[0] if best_row else itertools.repeat(1 / len(model_cols)),
                )
            )
        )

    def transform(self, df: DataFrame, output_col: str = OUTPUTS_COLUMN) -> DataFrame:
        """Add a column with the pooled class probabilities."""
        return _with_pooled_probabilities(
            df, list(self.exponents), lit(list(self.exponents.values())), output_col
        )


def _with_pooled_probabilities(
    df: DataFrame, model_cols: Sequence[str], exponents: Column, output_col: str
) -> DataFrame:
    def weighted_product(_: Column, class_index: Column) -> Column:
        clipped = [
            greatest(column(model_col)[class_index], lit(MIN_PROBABILITY))
            for model_col in model_cols
        ]
        return reduce(
            mul,
            (
                probability ** exponents[model_index]
                for model_index, probability in enumerate(clipped)
            ),
        )

    unnormalized_df = df.withColumn(
        output_col, F.transform(column(model_cols[0]), weighted_product)
    )
    with_total_df = unnormalized_df.withColumn(
        "_total", aggregate(column(output_col), lit(0.0), lambda acc, x: acc + x)
    )
    return with_total_df.withColumn(
        output_col, F.transform(column(output_col), lambda x: x / col("_total"))
    ).drop("_total")
