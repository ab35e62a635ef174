"""Fuzzy matching of free-text values against a table of targets, without scoring all pairs or missing any match.

Two values can score above the cutoff only if they share a token or their sorted tokens have a long common
subsequence. Shared tokens are found with an equi-join. A character index would prune very few subsequence candidates,
so strings of compatible lengths are instead compared in tiles of bounded size. Within a tile, each pair costs a few
bitwise operations per character and is not materialized as a row unless it is a candidate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    split,
    xxhash64,
)

from tablewright.errors import InputError
from tablewright.functions.columns import ColumnOrName, column, integer_divide
from tablewright.functions.fuzzy import token_set, token_sets_score
from tablewright.operators.cleaning import FUZZY_CUTOFF
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import top_k
from tablewright.operators.reshaping import project
from tablewright.runtime.arrays import Batches
from tablewright.runtime.ragged import iter_rows
from tablewright.runtime.sizing import get_num_partitions
from tablewright.runtime.workspace import settle

# Approximate maximum number of strings on each side of a tile. All strings on a side have the same length.
TEXTS_PER_SIDE = 512


def match_targets(
    df: DataFrame,
    value: ColumnOrName,
    key: str,
    targets: DataFrame,
    cutoff: int = FUZZY_CUTOFF,
    limit: int = 500,
) -> DataFrame:
    """Return each target's top `limit` spellings above the cutoff as `target, spelling, n, score, position, is_best`.

    `targets` must have `target` and `weight` columns. A spelling is a distinct `value`, and `n` is its row count. Each
    target's spellings are ranked by descending score, then by their minimum key. `is_best` flags each spelling's
    highest-scoring match, with ties broken by highest target weight and then by target in code point order.
    """
    values = df.select(
        column(value).alias("spelling"), column(key).alias("key")
    ).dropna(subset="spelling")
    spellings = settle(
        values.groupBy("spelling").agg(
            count("*").alias("n"), F.min("key").alias("first_key")
        )
    )
    targets = settle(
        targets.dropna(subset="target")
        .groupBy("target")
        .agg(F.max("weight").alias("weight"))
    )
    spellings, targets = (
        side.withColumn(f"{name}_text", array_join(token_set(name), " "))
        for side, name in ((spellings, "spelling"), (targets, "target"))
    )
    candidates = find_candidate_pairs(
        spellings.select("spelling_text"), targets.select("target_text"), cutoff
    )
    score = token_sets_score(split("spelling_text", " "), split("target_text", " "))
    scored = settle(candidates.withColumn("score", score).filter(col("score") > cutoff))

    matches = lookup_join(
        lookup_join(scored, spellings, "spelling_text", "inner"),
        targets,
        "target_text",
        "inner",
        scored,
    )
    top_matches = top_k(
        matches, [desc("score"), "first_key", "spelling"], limit, by=["target"]
    )
    spelling_window = Window.partitionBy("spelling").orderBy(
        desc("score"), desc("weight"), "target"
    )
    is_best = row_number().over(spelling_window) == 1
    return top_matches.select(
        "target", "spelling", "n", "score", "position", is_best.alias("is_best")
    )


def with_best_target(
    df: DataFrame, value: ColumnOrName, matches: DataFrame, name: str
) -> DataFrame:
    """Add column `name` with each row's best target from the stored `matches`, or `Other` if it is unmatched."""
    best_matches = (
        matches.filter("is_best")
        .select("spelling", "target")
        .toDF("_spelling", "_target")
    )
    joined = lookup_join(
        df.withColumn("_spelling", column(value)), best_matches, "_spelling"
    )
    return project(
        joined.withColumn(name, coalesce("_target", lit("Other"))),
        [*df.drop(name).columns, name],
    )


def find_candidate_pairs(
    spellings: DataFrame, targets: DataFrame, cutoff: int
) -> DataFrame:
    """Return the (spelling, target) pairs that could score above the cutoff.

    Both inputs must be single-column DataFrames of sorted, space-separated tokens.
    """
    if not 0 <= cutoff <= 100:
        raise InputError("the cutoff must be from 0 to 100")
    output_cols = [*spellings.columns, *targets.columns]
    n_partitions = get_num_partitions(spellings.sparkSession)
    spellings, targets = (
        settle(
            side.toDF(name)
            .filter(col(name) != "")
            .repartition(n_partitions, name)
            .distinct()
        )
        for side, name in ((spellings, "a"), (targets, "b"))
    )
    a_tokens, b_tokens = (
        side.withColumn("token", explode(split(side[0], " ")))
        for side in (spellings, targets)
    )
    shared_token_pairs = lookup_join(
        a_tokens, settle(b_tokens), "token", "inner"
    ).select("a", "b")

    total_length = col("a_length") + col("b_length")
    min_lcs = integer_divide(total_length.cast("long") * (2 * cutoff + 1) + 399, 400)
    a_chunks = _chunk_by_length(spellings)
    b_chunks = _chunk_by_length(targets)
    max_target_length = targets.agg(F.max(length("b"))).first()[0] or 1
    length_limit = least(
        integer_divide(col("a_length") * 400, 2 * cutoff + 1), lit(max_target_length)
    )
    tiles = a_chunks.withColumn(
        "b_length", explode(sequence(lit(1), length_limit))
    ).join(b_chunks, "b_length")
    tiles = tiles.filter(min_lcs <= least("a_length", "b_length")).select(
        "a", "b", min_lcs.alias("common")
    )
    lcs_pairs = tiles.repartition(n_partitions).mapInArrow(
        _find_similar_pairs, "a string, b string"
    )
    return (
        lcs_pairs.union(shared_token_pairs)
        .repartition(n_partitions, "a", "b")
        .distinct()
        .toDF(*output_cols)
    )


def _chunk_by_length(texts: DataFrame) -> DataFrame:
    """Group equal-length strings into arrays of bounded size, returning each array with its string length."""
    (text_col,) = texts.columns
    length_col = f"{text_col}_length"
    with_length = texts.withColumn(length_col, length(text_col).cast("long"))
    n_chunks = with_length.groupBy(length_col).agg(
        ceil(count("*") / TEXTS_PER_SIDE).alias("n_lists")
    )
    grouped = with_length.join(broadcast(n_chunks), length_col).groupBy(
        length_col, pmod(xxhash64(text_col), "n_lists")
    )
    return grouped.agg(collect_list(text_col).alias(text_col)).select(
        length_col, text_col
    )


def _find_similar_pairs(tiles: Batches) -> Batches:
    """Yield the pairs in each tile whose longest common subsequence has at least `common` characters."""
    for tile in iter_rows(tiles):
        a, b = tile["a"].values, tile["b"].values
        a_idx, b_idx = np.nonzero(
            _lcs_lengths(_to_code_points(a), _to_code_points(b))
            >= tile["common"].as_py()
        )
        yield pa.record_batch({"a": a.take(a_idx), "b": b.take(b_idx)})


def _to_code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    ).reshape(len(texts), -1)


def _lcs_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the longest common subsequence (LCS) length for every pair of rows from `a` and `b`.

    Uses the bit-vector algorithm of Crochemore et al. (2001).
    """
    full_mask = (1 << b.shape[1]) - 1
    alphabet = np.union1d(a, b)
    match_masks = np.zeros((len(alphabet), len(b)), np.min_scalar_type(full_mask))
    for position, char_indices in enumerate(alphabet.searchsorted(b.T)):
        match_masks[char_indices, np.arange(len(b))] |= 1 << position
    unmatched = np.full((len(a), len(b)), full_mask, match_masks.dtype)
    for char_indices in alphabet.searchsorted(a.T):
        matched = unmatched & match_masks.take(char_indices, 0)
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return b.shape[1] - np.bitwise_count(unmatched)
