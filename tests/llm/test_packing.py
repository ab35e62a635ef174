"""Tests for sequence packing: each token is in exactly one chunk, and sequences are contiguous with little padding."""

from __future__ import annotations

import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm.packing import assemble_sequences, pack_documents
from tablewright.llm.packing_plan import (
    integer_partitions,
    nonnegative_least_squares,
    plan_slots,
)
from tablewright.llm.queries import (
    PACKING_TOKENIZER,
    document_packing,
    resolve_tokenizer_path,
)
from tablewright.llm.token_ids import Encoder
from tests.llm.texts import DOCS_SCHEMA, generate_random_text, with_conflicting_columns
from tests.support.frames import read_pandas_table

FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\x85",
    " ",
    "́",
    "'s",
    "'",
    "İ",
    "Σ",
    "a",
    "12",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def encode_token_bytes(tokenizer, text, suffix_ids=(1,)) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        "<u4",
    ).tobytes()


def validate_and_compute_padding_ratio(chunks, window: int) -> float:
    """Assert that sequences are numbered from 0, contiguous and fit the context window, then return the padding ratio."""
    chunks = chunks.sort_values(["sequence_id", "offset"])
    lengths = chunks.groupby("sequence_id").length
    assert (lengths.cumsum() - chunks.length == chunks.offset).all() and (
        chunks.length > 0
    ).all()
    assert lengths.sum().max() <= window and list(lengths.sum().index) == list(
        range(lengths.ngroups)
    )
    return 1 - chunks.length.sum() / window / lengths.ngroups


def test_packing_job_packs_each_token_once_with_low_padding(
    spark, small_data, tokenizer
):
    chunks = document_packing(spark, small_data).toPandas()
    docs = read_pandas_table(small_data, "documents")
    assert validate_and_compute_padding_ratio(chunks, 2048) < 0.005
    assert (chunks.placed_by == "least_squares").mean() > 0.5
    chunks_by_doc = dict(list(chunks.sort_values("start").groupby("doc_id")))
    for doc_id, text in zip(docs.doc_id, docs.text):
        token_bytes, doc_chunks = (
            encode_token_bytes(tokenizer, text),
            chunks_by_doc[doc_id],
        )
        assert [*doc_chunks.start, len(token_bytes) // 4] == [
            0,
            *doc_chunks.length.cumsum(),
        ] and set(doc_chunks.doc_tokens) == {len(token_bytes) // 4}
        assert list(doc_chunks.ids_crc32) == [
            zlib.crc32(token_bytes[4 * start : 4 * (start + length)])
            for start, length in zip(doc_chunks.start, doc_chunks.length)
        ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(table, as_if_large, name):
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, generate_random_text(1, 40_000)),
        (None, "no id"),
        *[(4, generate_random_text(2, 20))] * 30,
    ]
    packed_df = pack_documents(
        with_conflicting_columns(table(DOCS_SCHEMA, rows)),
        resolve_tokenizer_path(name),
        1,
        window=100,
        max_gap=2,
    )
    chunks = packed_df.toPandas()
    sequences = (
        assemble_sequences(packed_df, 100, pad_id=7).toPandas().set_index("sequence_id")
    )
    assert validate_and_compute_padding_ratio(chunks, 100) < 0.01
    chunk_bytes = [
        sequences.token_ids[row.sequence_id][4 * row.offset :][: 4 * row.length]
        for row in chunks.itertuples()
    ]
    reassembled_docs = (
        chunks.assign(ids=chunk_bytes)
        .sort_values("start")
        .groupby("doc_row")
        .ids.agg(b"".join)
    )
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert Counter(reassembled_docs) == Counter(
        encode_token_bytes(reference_tokenizer, text) for _, text in rows
    )


def test_pads_sequence_unless_length_is_power_of_two(table):
    rows = [(n, 0, n, b"abcd" * n) for n in (2, 3)]
    chunks = table("sequence_id long, offset long, length long, token_ids binary", rows)
    padded = [
        row.token_ids
        for row in assemble_sequences(chunks, 5, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    ]
    assert padded == [b"abcd" * 2, b"abcd" * 3 + b"\7\0\0\0" * 2]


def test_empty_input_returns_no_rows(table):
    assert (
        pack_documents(
            table(DOCS_SCHEMA, []), resolve_tokenizer_path(PACKING_TOKENIZER), 1
        ).count()
        == 0
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_token_bytes(tokenizer, text, ()) for text in texts
    ]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)), st.integers(1, 4))
def test_plan_assigns_each_chunk_a_non_overlapping_token_range(histogram, depth):
    chunk_counts = Counter()
    position_counts = Counter()
    for slot in plan_slots(histogram, 40, depth, max_gap=1):
        for i in range(slot.n_pieces):
            start = (
                slot.position
                + i // slot.abreast * slot.stride
                + i % slot.abreast * slot.length
            )
            assert (
                slot.placed_by == "cutting"
                or start // 40 == (start + slot.length - 1) // 40
            )
            chunk_counts[slot.length, slot.first + i] += 1
            position_counts.update(range(start, start + slot.length))
    assert chunk_counts == Counter(
        (length, rank) for length, count in histogram.items() for rank in range(count)
    )
    assert set(position_counts.values()) <= {1} and all(
        position % 40 == 0 or position - 1 in position_counts
        for position in position_counts
    )


def test_plan_stays_small_for_billions_of_chunks():
    histogram = {length: int(1e8 * np.exp(-length / 900)) for length in range(1, 2049)}
    slots = plan_slots(histogram, 2048, 3, 16)
    assert len(slots) < 20_000 and sum(slot.n_pieces for slot in slots) == sum(
        histogram.values()
    )


def test_nonnegative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    matrix = rng.random((12, 40))
    target = rng.standard_normal(12) + 1
    solution = nonnegative_least_squares(matrix, target)
    gradient = matrix.T @ (target - matrix @ solution)
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-6
        and abs(gradient @ solution) < 1e-6
    )
    assert list(integer_partitions(5, 3, 5)) == [
        (5,),
        (4, 1),
        (3, 2),
        (3, 1, 1),
        (2, 2, 1),
    ]


def test_word_cache_has_low_memory_overhead(tokenizer):
    encoder = Encoder(tokenizer.to_str())
    text = generate_random_text(1, 30_000)
    encoder.encode(pa.array([generate_random_text(2, 10)]))
    baseline_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(pa.array([text]))
    retained_bytes = (
        tracemalloc.get_traced_memory()[0]
        + pa.total_allocated_bytes()
        - baseline_arrow_bytes
    )
    tracemalloc.stop()
    assert retained_bytes < 50 * len(set(text.split()))
    cached_ids = np.frombuffer(encoder.encode(pa.array([text]))[0].as_py(), "<u4")
    assert cached_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
