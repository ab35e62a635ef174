"""Synthetic text generators and edge-case DataFrame helpers for the corpus tests."""

from __future__ import annotations

import random

from pyspark import TaskContext
from pyspark.sql import DataFrame

DOCS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLS = [
    "id",
    "row",
    "size",
    "kept",
    "doc",
    "group",
    "identity",
    "text_hash",
    "copies",
    "_salt",
    "a.b",
    "col",
]


def words(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    """Return a list of `n_words` random words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]


def generate_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Return `n_words` random words separated by spaces."""
    return " ".join(words(seed, n_words, alphabet))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with new tokens."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def with_conflicting_columns(df):
    """Add a constant column for each name in `CONFLICTING_COLS`."""
    return df.selectExpr("*", *(f"'other' as `{name}`" for name in CONFLICTING_COLS))


def inject_task_failure(docs: DataFrame) -> DataFrame:
    """Repartition `docs` and make one task fail on its first attempt, after it has emitted its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise RuntimeError("this task is lost on purpose")

    return docs.repartition(5).mapInArrow(fail_first_attempt, docs.schema)
