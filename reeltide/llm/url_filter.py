"""Allow or block URLs using explicit rules, falling back to a language model classifier when no rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    get,
    lit,
    md5,
    pmod,
    regexp_extract,
    struct,
    to_json,
    translate,
    unhex,
    when,
    xxhash64,
)

from reeltide.functions.columns import ColumnLike, nested_literal, top_level
from reeltide.llm.corpus import empty_if_null
from reeltide.llm.logistic import SparseMatrix, fit_logistic, probability
from reeltide.llm.url_model import ORDER, UrlModels
from reeltide.operators.joins import lookup_join
from reeltide.runtime.scratch import materialize, working_tables

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "score", "allow_probability")
# Labelled URLs are split into this many folds, one of which is held out for score calibration.
_CALIBRATION_FOLDS = 5
# Calibration requires at least this many URLs per class in both the training and holdout sets.
_MIN_URLS_PER_CLASS = 5


class Rule(NamedTuple):
    """Applies to ``host`` and all its subdomains, for every path that starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: ColumnLike) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        regexp_extract(empty_if_null(url), _HOST_AND_PATH, 1),
        _UPPER_CASE,
        _UPPER_CASE.lower(),
    )


def extract_path(url: ColumnLike) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no host."""
    return regexp_extract(empty_if_null(url), _HOST_AND_PATH, 2)


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a struct, or null if none matches. Block rules win ties."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    rules_array = nested_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = (host == rule["host"]) | host.endswith(
            concat(lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    return get(F.filter(rules_array, matches_url), 0)


def _is_calibration_holdout(labelled_df: DataFrame) -> Column:
    """Return a predicate that selects the holdout set. It is always false if either class is too small to split."""
    in_fold = pmod(xxhash64("url"), _CALIBRATION_FOLDS) == 0
    valid_groups_df = (
        labelled_df.groupBy("accepted", in_fold)
        .count()
        .filter(col("count") >= _MIN_URLS_PER_CLASS)
    )
    return in_fold & lit(valid_groups_df.count() == 4)


def _fit_platt_scaling(holdout_df: DataFrame) -> Column:
    """Fit Platt scaling and return the acceptance probability as a logistic function of ``score``.

    The fit uses a histogram of scores rounded to two decimals. Scores are mean log ratios, so the histogram is small.
    A non-positive slope would override the models' ranking, so in that case the raw score is used as the log odds.
    """
    histogram_df = holdout_df.groupBy(F.round("score", 2)).agg(
        count_if("accepted"), count_if(~col("accepted"))
    )
    scores, accepted, rejected = (
        np.array(sorted(histogram_df.collect()), float).reshape(-1, 3).T
    )
    features = SparseMatrix(
        np.arange(len(scores)), np.zeros(len(scores), int), scores, 1
    )
    (slope,), intercept = fit_logistic(features, accepted, rejected, penalty=0.01)
    return probability(
        float(slope) * col("score") + intercept if slope > 0 else col("score")
    )


def classify_urls(
    df: DataFrame,
    rules: Sequence[Rule],
    url_col: str = "url",
    examples: DataFrame | None = None,
    min_probability: float = 0.5,
    order: int = ORDER,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (if any) and ``verdict``, overwriting columns with these names.

    The language models are trained on every distinct URL that matches a rule, plus optional ``examples`` of ``url,
    accepted``. ``score`` is their per-character log-likelihood ratio, and ``allow_probability`` is the calibrated
    probability, which increases monotonically with it. A URL with no matching rule is allowed if that probability is
    at least ``min_probability``. If a class is rare or absent, calibration is skipped and a score of 0 maps to 0.5.
    With no training data at all, every URL scores 0.

    Null URLs are treated as empty, and long URLs are not truncated. Duplicate URLs are classified only once. Examples
    containing nulls are ignored. Empty input gives empty output.
    """
    passthrough = struct(
        *(top_level(name) for name in df.columns if name.lower() not in _OUTPUT_COLUMNS)
    )
    url_key = unhex(md5("url"))
    matched_rule = col("ruling")
    keyed_df = df.select(
        passthrough.alias("row"), empty_if_null(top_level(url_col)).alias("url")
    ).withColumn("url_key", url_key)
    rule_matches_df = (
        keyed_df.select("url_key", "url")
        .distinct()
        .withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumn("ruling", longest_matching_rule(col("host"), col("path"), rules))
    )
    with working_tables(df.sparkSession, "url-filter") as materializer:
        urls_df = materializer(rule_matches_df, "urls")
        all_urls_df = urls_df.select(
            "url", (matched_rule["verdict"] == ALLOW).alias("accepted")
        )
        if examples is not None:
            all_urls_df = all_urls_df.union(examples.select("url", "accepted").dropna())
            all_urls_df = all_urls_df.groupBy("url").agg(
                bool_and("accepted").alias("accepted")
            )
        all_urls_df = all_urls_df.withColumn("url_key", url_key)
        labelled_df = all_urls_df.dropna()
        is_holdout = _is_calibration_holdout(labelled_df)

        scores_df = materializer(
            UrlModels.fit(labelled_df.filter(~is_holdout), order).scores(
                all_urls_df, materializer
            ),
            "scores",
        )
        allow_prob = _fit_platt_scaling(
            labelled_df.filter(is_holdout).join(scores_df, "url_key")
        )
        verdicts_df = urls_df.join(scores_df, "url_key").withColumns(
            {
                "rule": concat(matched_rule["host"], matched_rule["path"]),
                "verdict": coalesce(
                    matched_rule["verdict"],
                    when(allow_prob >= min_probability, ALLOW).otherwise(BLOCK),
                ),
                "allow_probability": allow_prob,
            }
        )
        verdicts_df = materialize(
            verdicts_df.select("url_key", *_OUTPUT_COLUMNS), "url-verdicts"
        )
    classified_df = lookup_join(
        keyed_df.drop("url"),
        verdicts_df,
        ["url_key"],
        "inner",
        spread_by=to_json("row"),
    )
    return classified_df.select("row.*", *_OUTPUT_COLUMNS)
