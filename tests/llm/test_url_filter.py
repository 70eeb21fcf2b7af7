from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from reeltide.llm import queries
from reeltide.llm import sql as statements
from reeltide.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from reeltide.llm.url_model import UrlModels
from reeltide.runtime.scratch import materialize
from tests.llm.samples import (
    assert_clashing_columns_are_intact,
    documents,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, collect_rows


def urls(spark, values: list[str | None]):
    return documents(spark, enumerate(values)).toDF("page_id", "url")


def log_likelihood(url: str, examples: list[str], order: int) -> float:
    def extract_ngrams(text: str) -> list[tuple[str, str]]:
        padded = "^" * order + text + "$"
        return [
            (padded[pos - order : pos], padded[pos])
            for pos in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for context, character in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][character] += 1
    total = 0
    for context, character in extract_ngrams(url):
        probability = 1 / 256
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order, -1, -1))
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / (len(url) + 1)


def test_report_matches_reference_sql_and_classifies_every_url(spark, corpus):
    verdicts_df = queries.url_verdicts(spark, corpus)
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("ruling")
    assert_matches_sql(
        verdicts_df.select("page_id", "host", "path", "rule", rule_verdict),
        statements.URL_RULINGS,
        corpus,
    )
    assert set(collect_rows(verdicts_df.filter("rule IS NULL"), "verdict")) == {
        (ALLOW,),
        (BLOCK,),
    }


def test_scores_match_witten_bell_log_likelihood_ratio(spark, as_if_huge):
    rng = random.Random(1)
    allowed_urls, blocked_urls, query_urls = (
        ["".join(rng.choices(alphabet, k=n)) for n in range(25)]
        for alphabet in ("ab🙂", "bc", "abcd🙂")
    )
    examples_df = spark.createDataFrame(
        [(url, True) for url in allowed_urls] + [(url, False) for url in blocked_urls],
        ["url", "accepted"],
    )
    scores_df = UrlModels.fit(examples_df, 3).scores(
        urls(spark, query_urls).toDF("url_key", "url"), materialize
    )
    expected = [
        log_likelihood(url, allowed_urls, 3) - log_likelihood(url, blocked_urls, 3)
        for url in query_urls
    ]
    assert [score for _, score in collect_rows(scores_df)] == pytest.approx(expected)


def test_urls_without_matching_rule_are_classified_by_model(spark):
    rng = random.Random(2)

    def generate_paths(words: str) -> list[str]:
        return ["-".join(rng.choices(words.split(), k=4)) for _ in range(60)]

    benign_words = "history science essay garden"
    spam_words = "casino jackpot bonus spins"
    allowlisted_urls = [
        f"https://library.example/{path}" for path in generate_paths(benign_words)
    ]
    examples_df = spark.createDataFrame(
        [(f"https://x.example/{path}", False) for path in generate_paths(spam_words)],
        ["url", "accepted"],
    )
    unmatched_urls = [
        f"https://other.test/{path}"
        for path in generate_paths(benign_words) + generate_paths(spam_words)
    ]
    verdicts_df = classify_urls(
        urls(spark, unmatched_urls + allowlisted_urls),
        [Rule(ALLOW, "library.example")],
        examples=examples_df,
    )
    actual = collect_rows(
        verdicts_df.filter("rule IS NULL"), "page_id", "verdict", "allow_probability"
    )
    assert [verdict for _, verdict, _ in actual] == [ALLOW] * 60 + [BLOCK] * 60
    assert all(abs(probability - 0.5) > 0.4 for *_, probability in actual)


@pytest.mark.parametrize("n_accepted", [0, 1, 3, 40])
def test_small_or_imbalanced_training_set_does_not_invert_predictions(
    spark, n_accepted
):
    rule_matched_urls = [f"http://s{n}.org/library/{n}" for n in range(n_accepted)] + [
        "http://a.com/de/casino"
    ]
    verdicts_df = classify_urls(
        urls(spark, ["http://a.net/de/casino", *rule_matched_urls]), queries.URL_RULES
    )
    assert collect_rows(verdicts_df.filter("rule IS NULL"), "verdict") == [(BLOCK,)]
    assert all(
        (score > 0) == (probability > 0.5)
        for score, probability in collect_rows(
            verdicts_df, "score", "allow_probability"
        )
    )


def test_edge_case_rows(spark):
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.org/es/", "", "", None),
        ("http://EXAMPLE.org", "example.org", "", None),
        ("http://É.Example.ORG/es/x?a=/b", "É.example.org", "/es/x", "example.org/es/"),
        ("http://É.Example.ORG/es/x?a=/b", "É.example.org", "/es/x", "example.org/es/"),
        ("http://myexample.org/es/#://", "myexample.org", "/es/", "org/"),
        ("x://com/fr/" + "long/" * 20_000, "com", "/fr/" + "long/" * 20_000, "com/fr/"),
        ("http://a.com?/de/", "a.com", "", None),
    ]
    input_df = with_clashing_columns(urls(spark, [case[0] for case in cases]), "host")
    verdicts_df = classify_urls(
        input_df, [*queries.URL_RULES, Rule(BLOCK, "com", "/fr/")]
    )
    assert [
        row[1:]
        for row in collect_rows(verdicts_df, "page_id", "url", "host", "path", "rule")
    ] == cases
    assert collect_rows(
        verdicts_df.filter("rule = 'com/fr/' OR verdict IS NULL"), "verdict"
    ) == [(BLOCK,)]
    assert_clashing_columns_are_intact(verdicts_df.toArrow().to_pylist())


def test_empty_table(spark):
    assert collect_rows(classify_urls(urls(spark, []), queries.URL_RULES)) == []
