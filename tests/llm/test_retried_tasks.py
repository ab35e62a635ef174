"""Tests that corpus operators are deterministic under task retries and repartitioning."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import sha2

from tablewright.llm.exact_dedup import exact_duplicates
from tablewright.llm.near_dedup import near_duplicates
from tablewright.llm.neighbours import VectorIndex
from tablewright.llm.passage_dedup import remove_repeated_passages
from tablewright.llm.prefix_trie import normalize_turns
from tablewright.llm.queries import (
    COUNTING_TOKENIZER,
    resolve_tokenizer_path,
    build_training_mix,
    pack_training_documents,
    summarize_trie_nodes,
)
from tablewright.llm.token_counts import count_tokens
from tablewright.llm.url_filter import filter_urls, build_rule_table
from tablewright.llm.vector_codes import compress_vectors
from tests.llm.texts import (
    replace_random_words,
    generate_random_text,
    inject_task_failure,
)
from tests.support.tables import assert_same_rows

URL_RULES = {"a/": "block", "b/": "allow"}
PAGE_EXPRS = ["doc_id as page_id", "concat('http://x.', source, '/', doc_id) as url"]
VECTOR_EXPRS = ["doc_id as vec_id", "array(length(text), ascii(text)) as embedding"]
TURN_EXPRS = ["doc_id div 3 as conv_id", "doc_id as turn", "source as role", "text"]
JOBS = {
    "copies": exact_duplicates,
    "near copies": near_duplicates,
    "passages": lambda docs: remove_repeated_passages(docs).select(
        "doc_id", sha2("kept", 256).alias("digest")
    ),
    "mix": lambda docs: build_training_mix(docs).decisions(),
    # Equal-length chunks may swap positions, so only the sequence layout is deterministic.
    "packing": lambda docs: pack_training_documents(docs).select(
        "sequence_id", "offset", "length"
    ),
    "token counts": lambda docs: count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER)
    ),
    "addresses": lambda docs: filter_urls(
        docs.selectExpr(*PAGE_EXPRS), build_rule_table(docs.sparkSession, URL_RULES)
    ),
    "neighbours": lambda docs: VectorIndex.build(
        docs.selectExpr(*VECTOR_EXPRS), k=2
    ).search(docs.selectExpr(*VECTOR_EXPRS)),
    "vector codes": lambda docs: compress_vectors(
        docs.selectExpr(*VECTOR_EXPRS), 2, 4, 2
    ).codes,
    "prefix trie": lambda docs: summarize_trie_nodes(
        normalize_turns(docs.selectExpr(*TURN_EXPRS))
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_task_retry_does_not_change_results(table, job):
    texts = [generate_random_text(seed % 30, 200) for seed in range(45)] + [
        replace_random_words(generate_random_text(seed, 200), 1, 1)
        for seed in range(15)
    ]
    docs = table(
        "doc_id long, text string, source string",
        [(n, text, "abc"[n % 3]) for n, text in enumerate(texts)],
    )
    assert_same_rows(JOBS[job](inject_task_failure(docs)), JOBS[job](docs))
