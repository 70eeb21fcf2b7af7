from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltide.llm import queries
from reeltide.llm import sql as statements
from reeltide.llm.quality_rules import QualityRules, with_quality_metrics
from reeltide.llm.suffix_array import (
    maximal_repeats,
    suffix_array,
    merge_overlapping_repeats,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_are_intact,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, get_final_plan, collect_rows

SYMBOLS = st.lists(st.integers(0, 2), max_size=80)


def test_report_matches_reference_sql(spark, corpus):
    base_metrics_df = queries.quality_verdicts(spark, corpus).drop(
        "kept", "covered_fraction", "longest_repeat"
    )
    assert_matches_sql(base_metrics_df, statements.BASE_QUALITY_MEASURES, corpus)


@given(SYMBOLS)
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    suffix_starts, lcp = suffix_array(np.array(symbols, int))
    suffixes = [symbols[start:] for start in suffix_starts]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip([[], *suffixes], suffixes, strict=False)
    ]


@given(SYMBOLS, st.integers(1, 6))
@settings(deadline=None)
def test_spans_cover_exactly_the_repeated_windows(symbols, length):
    windows = [
        tuple(symbols[start : start + length])
        for start in range(len(symbols) - length + 1)
    ]
    counts = Counter(windows)
    expected = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(length)
    }
    spans = zip(
        *merge_overlapping_repeats(*maximal_repeats(np.array(symbols, int), length)),
        strict=True,
    )
    assert [
        pos for start, size in spans for pos in range(start, start + size)
    ] == sorted(expected)


def test_quality_verdicts_match_brute_force(spark):
    def count_covered_words(words: list[str], length: int) -> int:
        windows = [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        repeat_starts = (
            start for start, window in enumerate(windows) if windows.count(window) > 1
        )
        return len(
            {start + offset for start in repeat_starts for offset in range(length)}
        )

    def brute_force_verdict(words: list[str]) -> tuple[int, bool]:
        longest_repeat = max(
            (
                length
                for length in range(3, len(words))
                if count_covered_words(words, length)
            ),
            default=0,
        )
        within_limits = (
            2 * count_covered_words(words, 3) <= len(words)
            and 10 * count_covered_words(words, 4) <= 3 * len(words)
            and longest_repeat <= 4
        )
        return longest_repeat, len(words) >= 10 and within_limits

    rng = random.Random(2)
    rules = QualityRules(min_words=10, min_repeat=4, max_repeat=4)
    texts = [
        generate_words(rng, rng.randint(0, 45), rng.randint(1, 7)) for _ in range(300)
    ]
    metrics_df = with_quality_metrics(
        documents(spark, enumerate(map(" ".join, texts))), rules=rules
    )
    assert [
        row[1:] for row in collect_rows(metrics_df, "doc_id", "longest_repeat", "kept")
    ] == list(map(brute_force_verdict, texts))


def test_enforces_covered_fraction_and_longest_repeat_thresholds(spark):
    rng = random.Random(1)

    def make_text_with_repeat(length: int, n_words: int) -> str:
        repeat = generate_words(rng, length)
        return " ".join(repeat + generate_words(rng, n_words - 2 * length) + repeat)

    cases = [
        (0, 49),
        (0, 50),
        (15, 100),
        (16, 100),
        (25, 100),
        (26, 100),
        (250, 300_000),
        (251, 3000),
    ]
    metrics_df = with_quality_metrics(
        documents(spark, enumerate(make_text_with_repeat(*case) for case in cases))
    )
    assert collect_rows(
        metrics_df, "doc_id", "longest_repeat", "base_failed", "kept"
    ) == [
        (0, 0, True, False),
        (1, 0, False, True),
        (2, 15, False, True),
        (3, 16, False, False),
        (4, 25, False, False),
        (5, 26, True, False),
        (6, 250, False, True),
        (7, 251, False, False),
    ]
    expected_spans = [{"start": 0, "length": 15}, {"start": 85, "length": 15}]
    assert collect_rows(
        metrics_df.filter("doc_id = 2"), "covered_fraction", "repeated_spans"
    ) == [(0.3, expected_spans)]


def test_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <b> c\n \n \na <b> c",
        "a <b> c\n \n \na <b> c",
        "ha " * 100_000,
    ]
    metrics_df = with_quality_metrics(
        with_clashing_columns(documents(spark, enumerate(texts)), "kept")
    )
    metrics = collect_rows(
        metrics_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert [row[1:] for row in metrics] == [
        *[(0, 0, 0, 0, 0)] * 3,
        (1, 3, 0, 0, 0),
        (3, 22, 0, 0, 0),
        (2, 9, 0, 0, 0),
        *[(6, 10, 4, 1, 6)] * 2,
        (100_000, 200_000, 0, 0, 100_000),
    ]
    assert_clashing_columns_are_intact(metrics_df.toArrow().to_pylist())
    assert collect_rows(metrics_df.filter("kept")) == []
    assert get_final_plan(metrics_df.filter("kept")).count("ArrowEvalPython") == 1


def test_empty_table(spark):
    assert collect_rows(with_quality_metrics(documents(spark, []))) == []
