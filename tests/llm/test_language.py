"""Tests for language identification: held-out accuracy and how each signal resolves ambiguous text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablewright.llm.language import (
    extract_document_signals,
    identify_languages,
    filter_by_language,
    extract_page_signals,
)
from tablewright.llm.language_model import UNDETERMINED, LanguageModel
from tablewright.llm.queries import corpus_languages
from tests.llm.texts import (
    generate_random_text,
    inject_task_failure,
    with_conflicting_columns,
)
from tests.support.frames import read_pandas_table
from tests.support.tables import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
DOCS_SCHEMA = "doc_id long, text string, source string"
# Two synthetic languages with the same structure, different alphabets and one shared word.
GERMAN = generate_random_text(1, 3000, "abcde") + " zzz" * 50
FRENCH = generate_random_text(1, 3000, "fghij") + " zzz" * 50
EITHER = "zzz"


@pytest.fixture(scope="module")
def model(table):
    return LanguageModel.fit(
        table(
            "text string, lang string", [(GERMAN, "de-AT"), (FRENCH, "FR"), ("x", None)]
        )
    )


def run_language_identification(table, model, pages):
    pages_df = with_conflicting_columns(
        table(PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)])
    )
    return (
        identify_languages(extract_page_signals(pages_df), model)
        .orderBy("id")
        .collect()
    )


def test_accuracy_on_held_out_documents(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    held_out = docs.where("doc_id % 2 = 1")
    model = LanguageModel.fit(docs.where("doc_id % 2 = 0"), rows_per_language=40)
    result = identify_languages(extract_document_signals(held_out), model).toPandas()
    labels = (
        read_pandas_table(small_data, "documents")
        .set_index("doc_id")
        .lang[result.id]
        .to_numpy()
    )
    assert (
        len(result) == held_out.count()
        and (result.language == labels).mean() > 0.97
        and result.kept.mean() > 0.97
    )


def test_posteriors_match_reference_implementation_with_conflicting_signals(
    table, model
):
    rng = random.Random(0)
    hosts = ["a.one.de", "b.one.de", "c.two.at", "d.three.fr", "e.four.com", None]
    texts = [GERMAN[:9], FRENCH[:9], EITHER, "a zzz", "g zzz", "123"]
    rows = [
        (n, rng.choice(texts), rng.choice(["de", "fr", "xx", None]), rng.choice(hosts))
        for n in range(90)
    ]
    signals_df = table("id long, text string, declared string, host string", rows)
    log_likelihoods = np.array(
        [row.log_likelihoods for row in sorted(model.score(signals_df).collect())]
    )
    likelihoods = np.exp(log_likelihoods) / np.exp(log_likelihoods).sum(
        axis=1, keepdims=True
    )
    soft_counts = likelihoods * [[text != "123"] for _, text, _, _ in rows]
    global_prior = (1 + soft_counts.sum(axis=0)) / (1 + soft_counts.sum(axis=0)).sum()
    signals = [
        (declared, host and host.split(".")[-1], host and host[2:], host)
        for _, _, declared, host in rows
    ]

    def estimate_group_prior(
        n: int, signal_idx: int, parent_prior: np.ndarray
    ) -> np.ndarray:
        peer_ids = [
            m
            for m, values in enumerate(signals)
            if m != n
            and values[signal_idx]
            and values[signal_idx] == signals[n][signal_idx]
        ]
        return (soft_counts[peer_ids].sum(axis=0) + 10 * parent_prior) / (
            soft_counts[peer_ids].sum() + 10
        )

    def get_code_prior(code: str | None) -> np.ndarray:
        return (
            0.8 * (np.array(model.languages) == code) + 0.2 * global_prior
            if code in model.languages
            else global_prior
        )

    expected = []
    for n, (declared, suffix, _, _) in enumerate(signals):
        metadata_prior = estimate_group_prior(
            n, 0, get_code_prior(declared)
        ) * estimate_group_prior(n, 1, get_code_prior({"at": "de"}.get(suffix, suffix)))
        posterior = (
            likelihoods[n]
            * metadata_prior
            / global_prior**2
            * estimate_group_prior(n, 3, estimate_group_prior(n, 2, global_prior))
        )
        expected.append(
            (
                n,
                model.languages[posterior.argmax()],
                float(posterior.max() / posterior.sum()),
            )
        )
    result = identify_languages(inject_task_failure(signals_df), model)
    assert_same_rows(result.select("id", "language", "confidence"), expected)
    assert result.where("language != text_language").count() > 3


def test_corpus_languages_covers_all_pages_and_documents(spark, small_data):
    result = corpus_languages(spark, small_data).toPandas()
    assert sorted(result.doc_id.dropna()) == sorted(
        read_pandas_table(small_data, "documents").doc_id
    )
    pages = result.dropna(subset="page_id")
    assert sorted(pages.page_id) == sorted(
        read_pandas_table(small_data, "pages").page_id
    )
    assert (
        (pages.language == pages.declared).mean()
        >= (pages.text_language == pages.declared).mean()
        > 0.9
    )


def test_markup_and_tld_determine_language_only_for_ambiguous_text(table, model):
    pages = [
        (None, EITHER),
        (None, f"<HTML class=a LANG='fr-CA'>{EITHER}"),
        (None, f'<meta content="fr" http-equiv="Content-Language">{EITHER}'),
        ("http://user@Shop.example.FR:80/", EITHER),
        ("http://shop.example.at/", EITHER),
        (
            "http://b.example.fr/",
            f"<html lang=fr><script>{FRENCH}</script><!-- {FRENCH} -->{GERMAN[:200]}",
        ),
        (None, FRENCH),
    ]
    result = run_language_identification(table, model, pages)
    assert [row.language for row in result] == [
        "de",
        "fr",
        "fr",
        "fr",
        "de",
        "de",
        "fr",
    ]
    assert [row.kept for row in result] == [False] + [True] * 6


def test_uses_host_prior_and_falls_back_to_domain_for_unseen_hosts(table, model):
    unambiguous = [("http://www.one.co.uk/", FRENCH[:99])] * 60 + [
        ("http://de.one.co.uk/", GERMAN[:99])
    ] * 25
    unambiguous += [("http://www.two.co.uk/", GERMAN[:99])] * 35
    ambiguous = [
        (f"http://{host}.co.uk/", EITHER)
        for host in ("www.one", "de.one", "new.one", "new.two")
    ]
    assert [
        row.language
        for row in run_language_identification(table, model, ambiguous + unambiguous)[
            :4
        ]
    ] == ["fr", "de", "fr", "de"]


def test_consistently_wrong_declared_language_is_downweighted(table, model):
    pages = [
        (None, f"<html lang=de>{text}") for text in [EITHER] + [FRENCH[:99]] * 40
    ] + [(None, GERMAN[:99])] * 40
    assert run_language_identification(table, model, pages)[0].language == "fr"


def test_handles_nulls_duplicates_and_unidentifiable_text(table, model, as_if_large):
    accepted = [
        (None, GERMAN, None),
        (1, FRENCH * 200, "a"),
        (2, FRENCH, "a"),
        (2, FRENCH, "a"),
    ]
    rejected = [
        (1, None, "a"),
        (4, "", None),
        (None, "12 ### 34", "a"),
        (6, "совсем другой язык и алфавит", "a"),
    ]
    docs = with_conflicting_columns(table(DOCS_SCHEMA, accepted + rejected))
    assert filter_by_language(docs, model).columns == docs.columns
    assert_same_rows(
        filter_by_language(docs, model).select("doc_id", "text", "source"), accepted
    )
    assert filter_by_language(docs, model, wanted=["de"]).count() == 1
    assert (
        identify_languages(extract_document_signals(docs), model)
        .where("id = 6")
        .first()
        .language
        == UNDETERMINED
    )
    assert [
        row.kept
        for row in run_language_identification(
            table, model, [(None, None), ("no address", "<" * 100_000)]
        )
    ] == [False] * 2


def test_empty_input_or_untrained_model_returns_no_rows(table, model):
    assert filter_by_language(table(DOCS_SCHEMA, []), model).count() == 0
    untrained = LanguageModel.fit(table("text string, lang string", []))
    assert (
        filter_by_language(table(DOCS_SCHEMA, [(1, GERMAN, "a")]), untrained).count()
        == 0
    )
