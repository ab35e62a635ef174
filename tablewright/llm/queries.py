"""Jobs that run the corpus operators on full tables with their production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    struct,
    try_sum,
)

from tablewright.llm.documents import sanitize_text
from tablewright.llm.exact_dedup import exact_duplicates
from tablewright.llm.groups import checkpoint_with_cleanup, with_group_aggregates
from tablewright.llm.language import (
    extract_document_signals,
    identify_languages,
    extract_page_signals,
)
from tablewright.llm.language_model import LanguageModel
from tablewright.llm.mixing import DataMixture, round_robin_weights
from tablewright.llm.near_dedup import near_duplicates
from tablewright.llm.neighbours import VectorIndex
from tablewright.llm.packing import pack_documents
from tablewright.llm.passage_dedup import remove_repeated_passages
from tablewright.llm.prefix_trie import PrefixTrie
from tablewright.llm.token_counts import count_tokens
from tablewright.llm.toxicity import ToxicityModel
from tablewright.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    filter_urls,
    label_pages,
    build_rule_table,
)
from tablewright.llm.vector_codes import compress_vectors
from tablewright.llm.word_passages import count_repeated_words
from tablewright.operators.joins import lookup_join
from tablewright.sources.store import read_table

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_ID_STRIDE = 20
TOXICITY_THRESHOLD = 0.3
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path under `tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_training_mix(docs: DataFrame) -> DataMixture:
    """Build a mixture with the corpus word count as its budget, split by `SOURCE_WEIGHTS`, at up to three epochs each."""
    return DataMixture(
        docs, round_robin_weights(SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk with its token ids and their checksum."""
    chunks = pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        window=2048,
    )
    placement_cols = ["doc_tokens", "sequence_id", "offset", "doc_row", "placed_by"]
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        *placement_cols,
        "token_ids",
    )


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's canonical copy and duplicate group size, comparing whitespace-normalized text."""
    return exact_duplicates(read_table(spark, sf_dir, "documents")).drop("text_hash")


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context."""
    return count_tokens(
        read_table(spark, sf_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
        4096,
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is a multiple of `QUERY_ID_STRIDE`."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return VectorIndex.build(embeddings, k=20).search(
        embeddings.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def document_packing(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_training_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document, with its source's size and target."""
    return build_training_mix(read_table(spark, sf_dir, "documents")).decisions()


def corpus_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of every page and document. Each row has either a `page_id` or a `doc_id`.

    The text model is trained on the document labels. Markup and URL are additional signals for pages, and the source
    for documents.
    """
    docs = read_table(spark, sf_dir, "documents")
    model = LanguageModel.fit(docs)
    page_languages = identify_languages(
        extract_page_signals(read_table(spark, sf_dir, "pages")), model
    )
    doc_languages = identify_languages(
        extract_document_signals(docs), model
    ).withColumnRenamed("id", "doc_id")
    combined = doc_languages.unionByName(
        page_languages.withColumnRenamed("id", "page_id"), allowMissingColumns=True
    )
    return combined.select(
        "doc_id",
        "page_id",
        "language",
        "confidence",
        "kept",
        "text_language",
        "declared",
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to a tree model trained on `label_pages` output."""
    pages = read_table(spark, sf_dir, "pages")
    rules = build_rule_table(spark, URL_RULES)
    return filter_urls(pages, rules, UrlModel.fit(label_pages(pages, rules)))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at a weighted similarity threshold of 0.8 on 5-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents")).drop("text_hash")


def document_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages of 400+ bytes, returning each document's removed size, `spans` and remaining text.

    In `kept_text`, characters split by a span boundary become U+FFFD; the digest is computed on the raw bytes. A passage
    of over 50 words may be shorter than 400 bytes, so `n_repeated_words` also reports those, per document id and
    without removing them.
    """
    docs = read_table(spark, sf_dir, "documents")
    deduplicated = remove_repeated_passages(docs, window=400)
    word_repeats = count_repeated_words(docs, min_words=51)
    word_repeats = (
        word_repeats.filter("n_repeated_words > 0")
        .groupBy("doc_id")
        .agg(F.max("n_repeated_words").alias("n"))
    )
    return lookup_join(
        deduplicated, checkpoint_with_cleanup(word_repeats), "doc_id", keys_from=docs
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        coalesce("n", lit(0)).alias("n_repeated_words"),
        "spans",
        sanitize_text("kept").alias("kept_text"),
    )


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize embeddings with eight 16-entry codebooks, returning codes, vector and label errors, and codebook digest."""
    embeddings = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    codes, quantizer, _ = compress_vectors(
        embeddings, n_parts=8, n_entries=16, n_rounds=6, scale=4096
    )
    # Wrap the label in a struct so that null labels also form a group.
    labelled = codes.withColumn("label", struct("label"))
    digest = hashlib.sha256(
        ",".join(map(str, quantizer.codebooks.ravel())).encode()
    ).hexdigest()
    return with_group_aggregates(
        labelled, "label", {"label_error": try_sum("error")}, "vec_id"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def summarize_trie_nodes(turns: DataFrame) -> DataFrame:
    """Return each trie node for `normalize_turns` output, with its totals and a digest of the conversations ending there."""
    trie = PrefixTrie.build(turns)
    with_digests = trie.nodes.join(trie.end_digests(), ["conv_id", "depth"], "left")
    return with_digests.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, from a model trained without the 25% holdout's labels."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    scores = ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    ).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
