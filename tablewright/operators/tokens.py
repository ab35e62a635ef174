"""Lookup-based token processing: stop words, contractions, lemmatization, vocabulary ids and pretrained embeddings.

A lexicon is a table of `term, is_stop, expansion, base_form, embedding` with one row per term.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from tablewright.functions.columns import column, constant
from tablewright.functions.text import (
    tokenize_ascii,
    lower_ascii,
    extract_matches,
    pad_tokens,
    shorten_stretches,
)
from tablewright.operators.joins import join_skewed
from tablewright.operators.ranking import with_position
from tablewright.operators.reshaping import with_non_empty_array
from tablewright.runtime.sizing import can_broadcast

WORDS = "words"
# Lookup tables up to this size are inlined in the query plan to avoid a shuffle.
MAX_INLINE_TERMS = 500

RewriteFn = Callable[[Column, Column], Column]


def rewrite_words(
    df: DataFrame, key: str, lookup_df: DataFrame, rewrite: RewriteFn
) -> DataFrame:
    """Replace each element of `words` with `rewrite(word, value)`, preserving order and dropping null results.

    `lookup_df` has two columns, a unique term and its non-null value; `value` is null for unmatched words. Documents
    are shuffled only if the lookup table is too large to broadcast, in which case the words are exploded, joined to it
    and regrouped by the unique `key`.
    """
    lookup_df = lookup_df.toDF("_word", "_value")
    entries = dict(lookup_df.take(MAX_INLINE_TERMS + 1))
    if len(entries) <= MAX_INLINE_TERMS:
        lookup_map = constant(
            entries, f"map<string,{lookup_df.schema['_value'].dataType.simpleString()}>"
        )
        # Spark map lookups are linear scans, so run a hash-based membership test first.
        rewritten = transform(
            WORDS,
            lambda word: rewrite(
                word, when(word.isin(list(entries)), lookup_map[word])
            ),
        )
    elif can_broadcast(lookup_df):
        rewritten = zip_with(WORDS, _broadcast_lookup(lookup_df), rewrite)
    else:
        return _rewrite_by_join(df, key, lookup_df, rewrite)
    return df.withColumn(WORDS, array_compact(rewritten))


def _broadcast_lookup(lookup_df: DataFrame) -> Column:
    """Map `words` to their values in the broadcast table, using a vectorized hash lookup per Arrow batch."""
    broadcast_table = lookup_df.sparkSession.sparkContext.broadcast(
        [values.combine_chunks() for values in lookup_df.toArrow().columns]
    )

    @arrow_udf(ArrayType(lookup_df.schema["_value"].dataType))
    def look_up_words(batch: pa.Array) -> pa.Array:
        terms, values = broadcast_table.value
        words = batch.flatten()
        lengths = pc.list_value_length(batch).fill_null(0)
        # Hashing the batch's few distinct words is far cheaper than hashing the whole table for every batch.
        in_batch = pc.is_in(terms, words.unique())
        matches = values.filter(in_batch).take(
            pc.index_in(words, terms.filter(in_batch))
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)).astype(np.int32),
            matches,
            mask=batch.is_null(),
        )

    return look_up_words(WORDS)


def _rewrite_by_join(
    df: DataFrame, key: str, lookup_df: DataFrame, rewrite: RewriteFn
) -> DataFrame:
    passthrough_columns = [name for name in df.columns if name not in (key, WORDS)]
    payload = struct(
        col(WORDS).isNotNull().alias("_has_words"), *map(column, passthrough_columns)
    )
    words_df = df.select(
        column(key),
        payload.alias("_rest"),
        posexplode_outer(WORDS).alias("_place", "_word"),
    )
    # Attach the passthrough columns to each row's first word only, which avoids joining back to the input.
    words_df = words_df.withColumn(
        "_rest", when(coalesce("_place", lit(0)) == 0, col("_rest"))
    )
    item = struct("_place", rewrite(col("_word"), col("_value")).alias("item"))
    sorted_items = sort_array(
        collect_list(when(col("_place").isNotNull() & item["item"].isNotNull(), item))
    )["item"]
    regrouped_df = (
        join_skewed(words_df, lookup_df, "_word", "left")
        .groupBy(column(key))
        .agg(first("_rest", ignorenulls=True).alias("_rest"), sorted_items.alias(WORDS))
    )
    output_cols = {key: column(key), WORDS: when(col("_rest._has_words"), col(WORDS))}
    return regrouped_df.select(
        *(output_cols.get(name, col("_rest")[name]).alias(name) for name in df.columns)
    )


def _select_lexicon_entries(lexicon: DataFrame, value: str) -> DataFrame:
    return lexicon.filter(col(value).isNotNull()).select("term", value)


def _value_or_word(word: Column, value: Column) -> Column:
    return coalesce(value, word)


def remove_stop_words(df: DataFrame, key: str, lexicon: DataFrame) -> DataFrame:
    """Drop the lexicon's stop words from `words`."""
    stop_words_df = lexicon.filter("is_stop").select("term", "is_stop")
    return rewrite_words(
        df, key, stop_words_df, lambda word, is_stop: when(is_stop.isNull(), word)
    )


def with_content_words(
    df: DataFrame, key: str, text: str, lexicon: DataFrame
) -> DataFrame:
    """Tokenize `text` into `words` of ASCII letters, remove stop words, and drop rows with no tokens left."""
    words_df = remove_stop_words(
        df.withColumn(WORDS, tokenize_ascii(text)), key, lexicon
    )
    return with_non_empty_array(words_df, WORDS, col(WORDS))


def with_normalized_words(
    df: DataFrame, key: str, text: str, lexicon: DataFrame
) -> DataFrame:
    """Tokenize and normalize `text` into `words`, dropping rows with no tokens left.

    Steps, in order: lowercase, expand contractions (before apostrophes are stripped), remove digits, split on
    non-letters, remove stop words, shorten runs of repeated letters, and lemmatize.
    """
    contractions_df = _select_lexicon_entries(lexicon, "expansion").filter(
        col("term").rlike(r"\A[a-z']+\z")
    )
    segments_df = df.withColumn(
        WORDS, extract_matches(lower_ascii(text), "[a-z']+|[^a-z']+")
    )
    expanded_df = rewrite_words(segments_df, key, contractions_df, _value_or_word)
    without_digits = regexp_replace(array_join(WORDS, ""), "[0-9]+", "")
    words_df = remove_stop_words(
        expanded_df.withColumn(WORDS, extract_matches(without_digits, "[a-z]+")),
        key,
        lexicon,
    )
    shortened_df = words_df.withColumn(WORDS, transform(WORDS, shorten_stretches))
    lemmatized_df = rewrite_words(
        shortened_df, key, _select_lexicon_entries(lexicon, "base_form"), _value_or_word
    )
    return with_non_empty_array(lemmatized_df, WORDS, col(WORDS))


def count_words(documents_df: DataFrame) -> DataFrame:
    """Count occurrences of each distinct term in `words`, returning `term, n_occurrences`."""
    return (
        documents_df.select(explode(WORDS).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_occurrences"))
    )


def fit_vocabulary(documents_df: DataFrame, min_count: int) -> DataFrame:
    """Build a vocabulary of the V words seen at least `min_count` times, as `term, token_id, n_occurrences`.

    Ids are 0-based in code point order, except that the first word gets id V to reserve 0 for padding.
    """
    ranked_df = with_position(
        count_words(documents_df).filter(col("n_occurrences") >= min_count),
        ["term"],
        total="size",
    )
    token_id = when(col("position") == 1, col("size")).otherwise(col("position") - 1)
    return ranked_df.select(
        "term", token_id.cast("int").alias("token_id"), "n_occurrences"
    )


def with_token_ids(
    documents_df: DataFrame, key: str, vocabulary_df: DataFrame, length: int
) -> DataFrame:
    """Replace `words` with `n_tokens` and left-padded `token_ids`, dropping rows with no in-vocabulary words."""
    encoded_df = rewrite_words(
        documents_df,
        key,
        vocabulary_df.select("term", "token_id"),
        lambda _, token_id: token_id,
    )
    return (
        with_non_empty_array(encoded_df, WORDS, col(WORDS))
        .withColumns({"n_tokens": size(WORDS), "token_ids": pad_tokens(WORDS, length)})
        .drop(WORDS)
    )


def with_word_vectors(
    documents_df: DataFrame, key: str, embeddings_df: DataFrame
) -> DataFrame:
    """Replace `words` with their embedding `vectors`, in order. Unknown words are dropped and counted in `n_unknown`."""
    counted_df = documents_df.withColumn("_n_words", size(WORDS))
    embedded_df = rewrite_words(
        counted_df,
        key,
        _select_lexicon_entries(embeddings_df, "embedding"),
        lambda _, embedding: embedding,
    )
    return (
        embedded_df.withColumn("n_unknown", col("_n_words") - size(WORDS))
        .withColumnRenamed(WORDS, "vectors")
        .drop("_n_words")
    )
