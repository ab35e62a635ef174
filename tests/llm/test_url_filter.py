"""Test URL rules against a brute-force reference and the GBT model on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from tablewright.llm.queries import URL_RULES, page_verdicts
from tablewright.llm.url_filter import (
    FEATURES,
    UrlModel,
    apply_rules,
    filter_urls,
    compute_holdout_aucs,
    build_log_odds_sql,
    label_pages,
    build_rule_table,
)
from tests.llm.texts import generate_random_text, with_conflicting_columns
from tests.support.frames import read_pandas_table
from tests.support.plans import get_physical_plan

PAGES_SCHEMA = "page_id long, url string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. Blocked URLs have digits in the host, many query parameters or a `.bad` TLD."""
    rng, rows = random.Random(seed), []
    for i in range(600):
        name, path = generate_random_text(seed * 1000 + i, 2).split()
        signal = rng.choice(["digits", "parameters", "suffix", None, None, None])
        digits = rng.randrange(10**5, 10**6) if signal == "digits" else ""
        host = f"{name}{digits}.{'bad' if signal == 'suffix' else 'org'}"
        query = "a=b&" * (5 if signal == "parameters" else rng.randrange(3))
        rows.append((f"http://{host}/{path}?{query}", bool(signal)))
    return rows


@pytest.fixture(scope="module")
def model(table):
    return UrlModel.fit(
        table(
            LABELLED_URLS_SCHEMA,
            [*generate_labelled_urls(1), (None, True), ("http://a.org", None)],
        ),
        max_rows=400,
    )


def test_page_verdicts_uses_longest_matching_rule_and_falls_back_to_model(
    spark, small_data
):
    verdicts = page_verdicts(spark, small_data)
    assert not any(
        keyword in get_physical_plan(verdicts) for keyword in ("Python", "Arrow", "UDF")
    )
    result = verdicts.toPandas().merge(
        read_pandas_table(small_data, "pages"), how="outer"
    )
    for row in result.itertuples():
        assert row.url.split("://")[1].startswith(row.host + row.path)
        parsed_rules = [(rule, *rule.split("/", 1)) for rule in URL_RULES]
        host_rules = [
            (rule, path)
            for rule, host, path in parsed_rules
            if f".{row.host}".endswith(f".{host}")
        ]
        matching_rules = [
            rule for rule, path in host_rules if row.path.startswith(f"/{path}")
        ]
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == URL_RULES.get(
            row.rule, "block" if row.block_probability > 0.5 else "allow"
        )


def test_parses_and_matches_edge_case_urls(spark, table, as_if_large):
    expected = {
        None: ("", "", None),
        "example.net/en/": ("", "", None),
        "HTTP://WWW.Example.NET/en/a?b=/c#d": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
        "http://net/": ("net", "/", "net/"),
        "http://example.net?x=/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://internet/": ("internet", "/", None),
        "a?://É.org/fr/\nb://c": ("É.org", "/fr/\nb://c", "org/fr/"),
        "://" + "a." * 100_000 + "net/": ("a." * 100_000 + "net", "/", "net/"),
    }
    pages = with_conflicting_columns(
        table(PAGES_SCHEMA, [*enumerate(expected), (None, ""), (None, "")])
    )
    result = (
        filter_urls(pages, build_rule_table(spark, URL_RULES))
        .orderBy("page_id")
        .collect()
    )
    assert [(row.host, row.path, row.rule) for row in result] == [
        ("", "", None)
    ] * 2 + list(expected.values())
    assert {row.verdict for row in result} == {"allow", "block"}


def test_breaks_ties_between_equal_length_rules(table):
    rules = [
        ("a.org/", "allow"),
        ("org/ab", "block"),
        ("b.org/", "allow"),
        ("b.org/", "block"),
        (None, "block"),
    ]
    pages = table(PAGES_SCHEMA, [(1, "http://a.org/ab"), (2, "http://b.org/")])
    result = (
        apply_rules(pages, table("rule string, verdict string", rules))
        .orderBy("id")
        .collect()
    )
    assert [row.verdict for row in result] == ["allow", "block"]


def test_model_classifies_held_out_urls(table, model):
    result = model.score(
        table(LABELLED_URLS_SCHEMA, generate_labelled_urls(2))
    ).toPandas()
    assert ((result.block_probability > 0.5) == result.blocked).mean() > 0.97


def test_model_outperforms_suffix_baseline_on_held_out_hosts(table):
    aucs = compute_holdout_aucs(
        table(LABELLED_URLS_SCHEMA, generate_labelled_urls(4)), n_trees=4
    )
    assert aucs["trees"] > 0.97 and 0.6 < aucs["suffix"] < 0.75


def test_label_pages_uses_rules_and_falls_back_to_word_count(spark, table):
    long_html = f"<p>{generate_random_text(1, 100)}</p>"
    short_html = f"<script>{generate_random_text(1, 500)}</script><p>{generate_random_text(1, 99)}</p>"
    pages = [
        ("http://a.net/", long_html),
        ("http://a.org/fr/", short_html),
        ("http://a.com/1", long_html),
        ("http://a.com/2", short_html),
    ]
    labels = label_pages(
        table("url string, html string", [*pages, (None, None)]),
        build_rule_table(spark, URL_RULES),
    )
    assert dict(labels.collect()) == {"": True} | dict(
        zip(dict(pages), [True, False, False, True])
    )


def test_score_preserves_input_columns_that_conflict_with_feature_names(table, model):
    df = table("url string, length string, suffix int, own int", [(None, "long", 1, 2)])
    assert model.score(df).drop("block_probability").collect() == df.collect()


def test_features_match_hand_computed_values(table, model):
    first, second = model.explain(
        table("url string", zip(["http://a-1.x.zz/b/c%20d/?e=1&f=2#g?h", "aabc"]))
    ).collect()
    counts = (
        first.host_depth,
        first.path_depth,
        first.host_hyphens,
        first.n_parameters,
        first.n_escapes,
    )
    assert counts == (3, 2, 1, 2, 1) and first.digit_ratio == 5 / first.length
    assert (second.entropy, first.suffix_block_rate, first.suffix_share) == (
        1.5,
        model.block_rate,
        0,
    )


def test_log_odds_sql_matches_gbt_probabilities(table, model):
    features_df = model.explain(
        table(LABELLED_URLS_SCHEMA, generate_labelled_urls(3))
    ).selectExpr(*FEATURES, "double(blocked) as label")
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        features_df
    )
    ensemble = GBTClassifier(maxIter=3, maxDepth=2).fit(assembled_df)
    probability_sql = f"1 / (1 + exp(-({build_log_odds_sql(ensemble)})))"
    for row in (
        ensemble.transform(assembled_df)
        .selectExpr("probability", probability_sql)
        .collect()
    ):
        assert row[0][1] == pytest.approx(row[1])


def test_handles_empty_input_empty_rules_and_single_class(spark, table):
    pages = table(PAGES_SCHEMA, [(1, "http://a.net/"), (2, "http://a.org/")])
    assert (
        filter_urls(table(PAGES_SCHEMA, []), build_rule_table(spark, URL_RULES)).count()
        == 0
    )
    assert {
        row.verdict for row in filter_urls(pages, build_rule_table(spark, {})).collect()
    } == {"allow"}
    assert {
        row.verdict
        for row in filter_urls(
            pages, build_rule_table(spark, {"net/": "block"})
        ).collect()
    } == {"block"}
