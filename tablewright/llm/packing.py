"""Pack tokenised documents into training sequences using non-negative least squares on the length histogram.

Documents are tokenised once, split into chunks and materialised. The packing plan is computed from the histogram of
chunk lengths, and each chunk is assigned a position based on its length and its index among chunks of that length.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from tablewright.functions.columns import integer_divide
from tablewright.llm.bundles import slices_with_row_ids
from tablewright.llm.documents import select_id_and_text
from tablewright.llm.groups import checkpoint_with_cleanup, materialize
from tablewright.llm.packing_plan import SLOT_SCHEMA, plan_slots
from tablewright.llm.token_ids import ID_TYPE, Encoder, WordTokenCache
from tablewright.operators.joins import lookup_join
from tablewright.runtime.arrays import Batches
from tablewright.runtime.ragged import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
)
from tablewright.runtime.sizing import create_local_df

# `lot` identifies a (partition, chunk length) group, and `nth` is the chunk's index within that group.
PIECE_SCHEMA = "id long, doc_row long, start long, length long, doc_tokens long, token_ids binary, lot long, nth long"
SLICE_BYTES = 2 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    depth: int = 3,
    max_gap: int = 16,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per chunk.

    The output columns are `(key, start, length, token_ids, doc_tokens, sequence_id, offset, doc_row, placed_by)`.

    Each document is encoded as its token ids followed by `end_id`; `token_ids` holds a chunk's ids as little-endian
    32-bit integers. Long documents first fill whole windows. Least squares combines up to `depth` of the remaining
    chunks per window, and the residuals are packed greedily. Chunks that would leave more than `max_gap` tokens unused
    are concatenated and split at window boundaries. Sequences are numbered from 0, and the chunks in each are
    contiguous from offset 0.

    A null or empty text is encoded as just `end_id`. Every row is packed, including those with null or duplicate ids,
    which `doc_row` distinguishes. Empty input returns no rows. Tokens are written to a new subdirectory of the shared
    directory. Other columns are ignored, regardless of their names.
    """
    spark = docs.sparkSession
    # Each Python worker deserialises a broadcast once, so all its tasks share the same word cache.
    tokenizer = spark.sparkContext.broadcast(
        (Path(tokenizer_path).read_text(encoding="utf-8"), {})
    )

    def tokenize_batches(batches: Batches) -> Batches:
        tokenizer_json, worker_cache = tokenizer.value
        return _tokenize_and_chunk(
            batches,
            Encoder(tokenizer_json, worker_cache.setdefault("words", WordTokenCache())),
            end_id,
            window,
        )

    chunks = materialize(
        select_id_and_text(docs, key, text).mapInArrow(tokenize_batches, PIECE_SCHEMA),
        "tokens",
    )
    tokenizer.destroy()

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    group_counts = checkpoint_with_cleanup(
        chunks.groupBy("lot", "length").count().withColumn("earlier", preceding_count)
    )
    histogram = dict(group_counts.groupBy("length").agg(F.sum("count")).collect())
    slots = create_local_df(
        spark, plan_slots(histogram, window, depth, max_gap), SLOT_SCHEMA
    )

    with_slots = lookup_join(
        chunks, group_counts.select("lot", "earlier"), "lot", "inner"
    ).join(broadcast(slots), "length")
    index_in_slot = col("earlier") + col("nth") - col("first")
    offset_in_slot = integer_divide(index_in_slot, col("abreast")) * col(
        "stride"
    ) + index_in_slot % col("abreast") * col("length")
    positioned_chunks = with_slots.filter(
        (index_in_slot >= 0) & (index_in_slot < col("n_pieces"))
    ).withColumn("at", col("position") + offset_in_slot)
    return _split_at_sequence_boundaries(positioned_chunks, window).withColumnRenamed(
        "id", key
    )


def assemble_sequences(
    chunks: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into `(sequence_id, n_tokens, piece_lengths, token_ids)` rows.

    Sequences are padded to `window` unless their length is a power of two. `chunks` is the output of `pack_documents`,
    in which only ids can be null. A null or empty text contributes just its end token. Other columns are ignored, and
    empty input returns no rows.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "token_ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    )
    token_ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
        * ID_TYPE.itemsize
    )
    padded_ids = rpad(
        token_ids, padded_bytes, lit(np.array(pad_id, ID_TYPE).tobytes())
    ).alias("token_ids")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.length").alias("piece_lengths"),
        padded_ids,
    )


def _tokenize_and_chunk(
    batches: Batches, encoder: Encoder, end_id: int, window: int
) -> Batches:
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    running_counts = np.zeros(window + 1, np.int64)
    for first_row, docs in slices_with_row_ids(batches, SLICE_BYTES):
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(encoder.encode(docs["text"]), end_bytes, b"")
        )
        doc_tokens = np.diff(offsets) // ID_TYPE.itemsize
        n_chunks = -(-doc_tokens // window)
        doc_index = np.repeat(np.arange(len(docs)), n_chunks)
        start = concat_ranges(0, n_chunks) * window
        length = np.minimum(window, doc_tokens[doc_index] - start)
        length_counts = np.bincount(length, minlength=window + 1)
        index_in_group = np.empty_like(length)
        index_in_group[np.argsort(length, kind="stable")] = concat_ranges(
            running_counts, length_counts
        )
        running_counts += length_counts
        yield pa.record_batch(
            {
                "id": docs["id"].take(doc_index),
                "doc_row": first_row + doc_index,
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_index],
                "token_ids": to_binary_array(
                    data, lengths_to_offsets(length) * ID_TYPE.itemsize
                ),
                "lot": TaskContext.get().partitionId() * (window + 1) + length,
                "nth": index_in_group,
            }
        )


def _split_at_sequence_boundaries(chunks: DataFrame, window: int) -> DataFrame:
    """Convert global token positions to sequence ids and offsets, splitting any chunk that crosses a boundary."""
    chunk_start = col("at")
    chunk_end = col("at") + col("length")
    sequence_ids = explode(
        sequence(
            integer_divide(chunk_start, window), integer_divide(chunk_end - 1, window)
        )
    )
    sequence_start = col("sequence_id") * window
    n_skipped = greatest(sequence_start - chunk_start, lit(0))
    length = least(chunk_end, sequence_start + window) - chunk_start - n_skipped
    token_ids = substring(
        "token_ids",
        n_skipped.cast("int") * ID_TYPE.itemsize + 1,
        length.cast("int") * ID_TYPE.itemsize,
    )
    return chunks.withColumn("sequence_id", sequence_ids).select(
        "id",
        (col("start") + n_skipped).alias("start"),
        length.alias("length"),
        token_ids.alias("token_ids"),
        "doc_tokens",
        "sequence_id",
        (chunk_start + n_skipped - sequence_start).alias("offset"),
        "doc_row",
        "placed_by",
    )
