"""URL filtering with allow/block rules, falling back to gradient-boosted trees on lexical URL features.

All steps are DataFrame operations. The trees are trained with MLlib and scored as a single SQL expression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    when,
)

from tablewright.functions.columns import column, constant
from tablewright.functions.randomness import DEFAULT_SEED, choice, draw
from tablewright.llm.addresses import extract_host, extract_path, extract_tld
from tablewright.llm.documents import sanitize_text
from tablewright.llm.groups import checkpoint_with_cleanup
from tablewright.llm.language import MARKUP_PATTERN
from tablewright.operators.evaluation import compute_binary_metrics
from tablewright.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
FEATURES = [
    "length",
    "host_length",
    "path_length",
    "host_depth",
    "path_depth",
    "host_hyphens",
    "digit_ratio",
    "host_digit_ratio",
    "entropy",
    "n_parameters",
    "n_escapes",
    "suffix_block_rate",
    "suffix_share",
]
# Pseudo-count used to smooth each suffix's block rate toward the global rate.
SUFFIX_SMOOTHING = 20
N_FOLDS = 5
# Pages with fewer words after stripping markup are mostly boilerplate, such as menus and footers.
MIN_PAGE_WORDS = 100


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a `(rule, verdict)` DataFrame from a small mapping of rules such as `example.org/news/`.

    For large rule lists, use any table with these columns instead.
    """
    return spark.range(1, numPartitions=1).select(
        explode(constant(dict(verdicts), "map<string, string>")).alias(
            "rule", "verdict"
        )
    )


def apply_rules(
    pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url"
) -> DataFrame:
    """Return `(id, url, host, path, rule, verdict)` for every row, with null rule and verdict if no rule matches.

    A rule consists of a host and a path prefix. It matches URLs on that host or its subdomains whose path starts with
    the prefix. The longest rule takes precedence; ties go to the longer host, then to the blocking rule.
    """
    clean_url = sanitize_text(url)
    urls_df = pages.select(
        column(key).alias("id"),
        clean_url.alias("url"),
        extract_host(clean_url).alias("host"),
        extract_path(clean_url).alias("path"),
    )
    best_rule = array_max(
        F.filter("rules", lambda rule: startswith("path", rule["path"]))
    )
    matched_df = lookup_join(
        urls_df, _rules_by_host(urls_df, rules), "host"
    ).withColumn("winner", best_rule)
    return matched_df.select(
        "id", "url", "host", "path", "winner.rule", "winner.verdict"
    )


def label_pages(
    pages: DataFrame, rules: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return `(url, blocked)` labels for crawled pages.

    A matching rule determines the label. Otherwise, a page is blocked if it has fewer than `MIN_PAGE_WORDS` words.
    """
    is_thin = (
        _count(regexp_replace(sanitize_text(html), MARKUP_PATTERN, " "), r"\p{L}++")
        < MIN_PAGE_WORDS
    )
    verdicts_df = apply_rules(
        pages.select(is_thin.alias("is_thin"), column(url).alias("url")),
        rules,
        key="is_thin",
    )
    return verdicts_df.select(
        "url", coalesce(col("verdict") == BLOCK, "id").alias("blocked")
    )


def compute_holdout_aucs(
    labelled_df: DataFrame, seed: int = DEFAULT_SEED, **fit_kwargs: Any
) -> dict[str, float | None]:
    """Return the AUC of the model (`trees`) and the block rate baseline (`suffix`) on a held-out third of the hosts."""
    examples_df = _known(labelled_df)
    is_held_out = choice(extract_host(col("url")), 3, seed, "held-out hosts") == 0
    model = UrlModel.fit(
        examples_df.filter(~is_held_out).toDF("url", "blocked"), seed=seed, **fit_kwargs
    )
    unpivot_sql = "stack(2, 'trees', block_probability, 'suffix', suffix_block_rate) as (model, score)"
    scored_df = checkpoint_with_cleanup(
        model.explain(examples_df.filter(is_held_out)).selectExpr("label", unpivot_sql)
    )
    return dict(
        compute_binary_metrics(scored_df, "label", "score", ["model"])
        .select("model", "auc")
        .collect()
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel | None = None,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return `(key, host, path, rule, verdict, block_probability)` for every row, using the model if no rule matches.

    If no model is given, one is trained on the URLs labelled by the rules to generalise them to unmatched URLs. The
    model blocks URLs with a probability above 0.5. A URL that is null or lacks `://` has an empty host and path. Each
    row is classified independently on its full URL, so ids may be null or duplicated. Empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    verdicts_df = apply_rules(pages, rules, key, url)
    model = model or UrlModel.fit(
        verdicts_df.select("url", (col("verdict") == BLOCK).alias("blocked"))
    )
    verdict = coalesce(
        "verdict", when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    return model.score(verdicts_df).select(
        col("id").alias(key), "host", "path", "rule", verdict, "block_probability"
    )


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier: a SQL expression over `FEATURES` for the log odds of blocking, plus per-suffix statistics."""

    log_odds: str
    suffixes: DataFrame
    block_rate: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_rows: int = 20_000,
        n_trees: int = 12,
        max_depth: int = 4,
        learning_rate: float = 0.3,
        seed: int = DEFAULT_SEED,
    ) -> UrlModel:
        """Train on `(url, blocked)` rows, dropping those with a null label.

        Suffix statistics use all rows, while the trees use a hash sample of at most `max_rows` distinct rows. Training
        uses out-of-fold suffix block rates, with folds split by host, to avoid target leakage. If only one class is
        present, the model always predicts it. With no labels, it predicts a probability of 0.5.
        """
        examples_df = checkpoint_with_cleanup(
            _known(labelled_df).withColumn(
                "fold", choice(extract_host(col("url")), N_FOLDS, seed, "folds")
            )
        )
        by_suffix = examples_df.groupBy(
            extract_tld(extract_host(col("url"))).alias("suffix"), "fold"
        )
        counts_df = checkpoint_with_cleanup(
            by_suffix.agg(count("*").alias("n"), F.sum("label").alias("n_blocked"))
        )
        n, n_blocked = (
            total or 0
            for total in counts_df.agg(F.sum("n"), F.sum("n_blocked")).first()
        )
        global_rate = (n_blocked + 1) / (n + 2)

        def smoothed_block_rate(is_included: Column) -> Column:
            blocked_count, total_count = (
                F.sum(col(name) * is_included.cast("int"))
                for name in ("n_blocked", "n")
            )
            return (blocked_count + SUFFIX_SMOOTHING * global_rate) / (
                total_count + SUFFIX_SMOOTHING
            )

        suffix_stats_df = counts_df.groupBy("suffix").agg(
            smoothed_block_rate(lit(True)).alias("suffix_block_rate"),
            (F.sum("n") / n).alias("suffix_share"),
            array(
                *(smoothed_block_rate(col("fold") != fold) for fold in range(N_FOLDS))
            ).alias("out_of_fold"),
        )
        suffix_stats_df = checkpoint_with_cleanup(suffix_stats_df)
        if n_blocked in (0, n):
            return cls(
                f"{math.log(global_rate / (1 - global_rate))}D",
                suffix_stats_df,
                global_rate,
            )

        sample_df = (
            examples_df.distinct()
            .orderBy(draw("url", seed, "addresses"), "url", "label")
            .limit(max_rows)
        )
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        features_df = with_url_features(
            sample_df, suffix_stats_df, global_rate
        ).withColumn("suffix_block_rate", expr("out_of_fold[fold]"))
        train_df = assembler.transform(features_df)
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, stepSize=learning_rate, seed=seed
        )
        sorted_df = (
            train_df.select("features", "label", "url")
            .coalesce(1)
            .sortWithinPartitions("url", "label")
        )
        return cls(
            build_log_odds_sql(classifier.fit(checkpoint_with_cleanup(sorted_df))),
            suffix_stats_df,
            global_rate,
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add or overwrite the `FEATURES` and `block_probability` columns. `url` must be non-null."""
        features_df = with_url_features(
            df, self.suffixes.drop("out_of_fold"), self.block_rate
        )
        return features_df.withColumn(
            "block_probability", 1 / (1 + exp(-expr(self.log_odds)))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `block_probability` for each `url`, treating null as empty. All other columns are preserved."""
        passthrough = struct(*map(column, df.drop("block_probability").columns)).alias(
            "own"
        )
        return self.explain(
            df.select(passthrough, sanitize_text("url").alias("url"))
        ).select("own.*", "block_probability")


def _known(labelled_df: DataFrame) -> DataFrame:
    return labelled_df.select(
        sanitize_text("url").alias("url"), col("blocked").cast("double").alias("label")
    ).dropna()


def with_url_features(
    df: DataFrame, suffix_stats_df: DataFrame, block_rate: float
) -> DataFrame:
    """Add the `FEATURES` columns derived from `url`. Unseen suffixes default to the global block rate."""
    url = col("url")
    host, path = extract_host(url), extract_path(url)
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    lexical_features = {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": _count(host, r"[^.]+"),
        "path_depth": _count(path, r"[^/]+"),
        "host_hyphens": _count(host, "-"),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "n_parameters": _count(query, r"[^&;]+"),
        "n_escapes": _count(url, r"%\p{XDigit}{2}"),
    }
    joined_df = lookup_join(
        df.withColumn("suffix", extract_tld(host)), suffix_stats_df, "suffix"
    )
    return joined_df.fillna(
        {"suffix_block_rate": block_rate, "suffix_share": 0.0}
    ).withColumns(lexical_features)


def build_log_odds_sql(model: GBTClassificationModel) -> str:
    """Convert a fitted ensemble to a SQL sum of nested `if` expressions by parsing each tree's debug string."""

    def parse_node(lines) -> str:
        line = next(lines)
        if leaf := re.search(r"Predict: (\S+)", line):
            return f"{leaf[1]}D"
        feature, threshold = re.search(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        left = parse_node(lines)
        _ = next(lines)
        right = parse_node(lines)
        return f"if({FEATURES[int(feature)]} <= {threshold}D, {left}, {right})"

    trees = (
        parse_node(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    return " + ".join(
        f"{2 * weight}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )


def _rules_by_host(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each distinct host, including those of its parent domains."""
    domain = substring_index("rule", "/", 1)
    path = regexp_extract("rule", r"(?s)/.*", 0)
    precedence = [
        length("rule").alias("size"),
        length(domain).alias("reach"),
        "verdict",
    ]
    rule_struct = struct(*precedence, "rule", path.alias("path"))
    domain_rules_df = rules.dropna(subset=["rule", "verdict"]).select(
        domain.alias("name"), rule_struct.alias("entry")
    )
    max_domain_depth = (
        domain_rules_df.agg(F.max(size(split("name", r"\.")))).first()[0] or 1
    )
    candidate_domains = array_distinct(
        array(
            *(substring_index("host", ".", -n) for n in range(1, max_domain_depth + 1))
        )
    )
    hosts_df = (
        urls_df.select("host").distinct().withColumn("name", explode(candidate_domains))
    )
    return checkpoint_with_cleanup(
        lookup_join(hosts_df, domain_rules_df, "name", "inner")
        .groupBy("host")
        .agg(collect_list("entry").alias("rules"))
    )


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _digit_ratio(text: Column) -> Column:
    return _count(text, "[0-9]") / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy, in bits."""
    characters = array_remove(array_distinct(split(text, "")), "")
    probabilities = transform(
        characters,
        lambda character: 1 - length(replace(text, character)) / length(text),
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))
