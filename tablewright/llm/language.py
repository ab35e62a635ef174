"""Language identification by Bayesian fusion of text likelihoods with markup, URL and host signals.

    posterior  ~  P(text | language) * P(declared | language) * P(suffix | language) * P(language | host)

Each text contributes a soft vote, distributed over the languages by likelihood. A single grouped aggregation sums the
votes per declared language, TLD suffix, domain and host, so each signal's reliability is estimated from the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    explode,
    greatest,
    lit,
    log,
    regexp_extract,
    regexp_replace,
    sign,
    size,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tablewright.functions.columns import column, constant
from tablewright.llm.addresses import (
    extract_registered_domain,
    extract_host,
    extract_tld,
)
from tablewright.llm.documents import filter_by_decisions, sanitize_text
from tablewright.llm.groups import checkpoint_with_cleanup
from tablewright.llm.language_model import UNDETERMINED, LanguageModel, language_code
from tablewright.operators.joins import lookup_join_many
from tablewright.runtime.sizing import repartition_if_small

MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
# A page declares its language in the <html> lang attribute or in a Content-Language <meta> tag.
LANG_ATTRIBUTE_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)"""
CONTENT_LANGUAGE_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)"""
)
# Country-code TLDs that differ from their main language's code. Any other TLD is used as a language code directly.
TLD_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "ca": "en",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "dk": "da",
    "gr": "el",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nz": "en",
    "se": "sv",
    "ua": "uk",
    "uk": "en",
    "us": "en",
}
LANGUAGE_SIGNALS = ("declared", "suffix", "domain", "host")


def extract_page_signals(
    pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Extract `(id, text, declared, host)` from web pages, stripping tags, scripts, styles and comments."""
    df = repartition_if_small(
        pages.select(
            column(key).alias("id"),
            column(url).alias("url"),
            sanitize_text(html).alias("html"),
        )
    )
    declared = [
        language_code(regexp_extract("html", pattern, 1))
        for pattern in (LANG_ATTRIBUTE_PATTERN, CONTENT_LANGUAGE_PATTERN)
    ]
    text = regexp_replace("html", MARKUP_PATTERN, " ").alias("text")
    return df.select(
        "id",
        text,
        coalesce(*declared).alias("declared"),
        extract_host(col("url")).alias("host"),
    )


def extract_document_signals(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """Extract `(id, text, declared, host)` from plain documents, with a null `declared` and the source as `host`."""
    signal_cols = [
        lit(None).cast("string").alias("declared"),
        column(source).cast("string").alias("host"),
    ]
    return repartition_if_small(
        docs.select(
            column(key).alias("id"), sanitize_text(text).alias("text"), *signal_cols
        )
    )


def identify_languages(
    signals_df: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.65,
    smoothing: float = 10.0,
    signal_weight: float = 0.8,
) -> DataFrame:
    """Return `(id, language, confidence, kept, text_language, declared, text_hash)` for every row of `signals_df`.

    Host votes are smoothed toward the domain's distribution with `smoothing` pseudo-counts, and domain votes toward
    the corpus distribution. The language implied by a declaration or suffix has prior weight `signal_weight`, which
    observed votes can override. Each row's own vote is excluded from its groups (leave-one-out). A row is `kept` if it
    contains letters and its predicted language is in `wanted` (default: any known language) with at least
    `min_confidence`.

    Null signals carry no evidence. A text that is null, empty or has no letters is classified from the other signals
    and never kept. A text that matches no known language is `UNDETERMINED`. Texts are scored in full, ties are broken
    alphabetically, duplicate rows each vote, and IDs may be null. Empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    languages = model.languages
    scored_df = model.score(
        signals_df.select(
            "id", "text", "declared", "host", xxhash64("text").alias("text_hash")
        )
    )
    vote = transform(
        _softmax(col("log_likelihoods")), lambda prob: prob * sign("n_letters")
    )
    host_cols = {
        "suffix": extract_tld(col("host")),
        "domain": extract_registered_domain(col("host")),
    }
    votes_df = checkpoint_with_cleanup(
        scored_df.withColumns({"vote": vote, **host_cols})
    )

    vote_sums = F.array(*(F.sum(col("vote")[index]) for index in range(len(languages))))
    corpus_votes = [1 + (total or 0) for total in votes_df.agg(vote_sums).first()[0]]
    corpus_prior = F.array(*(lit(total / sum(corpus_votes)) for total in corpus_votes))
    join_keys = {
        f"{signal}_votes": when(col(signal) != "", concat(lit(f"{signal}:"), signal))
        for signal in LANGUAGE_SIGNALS
    }
    keyed_votes = votes_df.select(
        explode(array_compact(F.array(*join_keys.values()))).alias("key"), "vote"
    )
    enriched_df = lookup_join_many(
        votes_df,
        checkpoint_with_cleanup(
            keyed_votes.groupBy("key").agg(vote_sums.alias("votes"))
        ),
        join_keys,
    )

    tld_language = try_element_at(
        constant(TLD_LANGUAGES, "map<string, string>"), col("suffix")
    )
    priors = {
        "declared": _signal_prior(
            col("declared"), languages, corpus_prior, signal_weight
        ),
        "suffix": _signal_prior(
            coalesce(tld_language, "suffix"), languages, corpus_prior, signal_weight
        ),
        "domain": corpus_prior,
        "host": col("given_domain"),
    }
    for signal, prior in priors.items():
        enriched_df = enriched_df.withColumn(
            f"given_{signal}", _smooth_votes(col(f"{signal}_votes"), prior, smoothing)
        )

    def log_posterior(log_likelihood: Column, index: Column) -> Column:
        # By Bayes' rule, P(signal | language) is proportional to P(language | signal) / P(language).
        ratios = (
            col("given_declared")[index]
            * col("given_suffix")[index]
            / corpus_prior[index] ** 2
        )
        return log_likelihood + log(ratios * col("given_host")[index])

    posterior_df = enriched_df.withColumn(
        "posterior", _softmax(transform("log_likelihoods", log_posterior))
    )
    predictions_df = posterior_df.withColumns(
        {
            "language": _argmax_language("posterior", languages),
            "confidence": array_max("posterior"),
        }
    )
    allowed_languages = [
        code
        for code in languages
        if code != UNDETERMINED and (wanted is None or code in wanted)
    ]
    has_letters = col("n_letters") > 0
    is_kept = (
        has_letters
        & col("language").isin(allowed_languages)
        & (col("confidence") >= min_confidence)
    ).alias("kept")
    text_language = when(
        has_letters, _argmax_language("log_likelihoods", languages)
    ).alias("text_language")
    return predictions_df.select(
        "id", "language", "confidence", is_kept, text_language, "declared", "text_hash"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return the documents that `identify_languages` marks as kept, with all their columns."""
    decisions = identify_languages(
        extract_document_signals(docs, key, text, source), model, wanted
    )
    return filter_by_decisions(docs, decisions.withColumnRenamed("id", key), key, text)


def _transform_with_aggregate(
    values: Column, aggregate_fn: Callable, combine_fn: Callable
) -> Column:
    """Combine each array element with an aggregate of the array, bound as a lambda argument to evaluate it once."""

    def apply(array: Column) -> Column:
        return zip_with(
            array, array_repeat(aggregate_fn(array), size(array)), combine_fn
        )

    return transform(F.array(values), apply)[0]


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_weights(weights: Column) -> Column:
    return _transform_with_aggregate(
        weights, _total, lambda weight, total: weight / total
    )


def _softmax(logits: Column) -> Column:
    """Convert log weights to probabilities."""
    return _normalize_weights(
        _transform_with_aggregate(
            logits, array_max, lambda logit, max_logit: exp(logit - max_logit)
        )
    )


def _smooth_votes(votes: Column, prior: Column, smoothing: float) -> Column:
    """Return the leave-one-out vote distribution over languages, smoothed with pseudo-counts from `prior`."""
    other_votes = zip_with(
        coalesce(votes, "vote"),
        "vote",
        lambda total, own_vote: greatest(total - own_vote, lit(0.0)),
    )
    return _normalize_weights(
        zip_with(other_votes, prior, lambda count, prob: count + smoothing * prob)
    )


def _signal_prior(
    code: Column, languages: Sequence[str], corpus_prior: Column, signal_weight: float
) -> Column:
    """Return the prior over languages for a signal that indicates language `code`, before observing any votes."""
    weighted_one_hot = transform(
        lit(languages), lambda language: signal_weight * (language == code).cast("int")
    )
    blended_prior = zip_with(
        weighted_one_hot,
        corpus_prior,
        lambda weight, prob: weight + (1 - signal_weight) * prob,
    )
    return when(code.isin(languages), blended_prior).otherwise(corpus_prior)


def _argmax_language(values: str, languages: Sequence[str]) -> Column:
    return element_at(
        lit(languages), array_position(values, array_max(values)).cast("int")
    )
