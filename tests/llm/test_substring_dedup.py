from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltide.llm import queries
from reeltide.llm import sql as statements
from reeltide.llm.lempel_ziv import split_into_blocks, factorise
from reeltide.llm.substring_dedup import find_long_factors, remove_repeated_passages
from reeltide.llm.words import Words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_are_intact,
    documents,
    generate_words,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, collect_rows


def brute_force_substring_dedup(texts: list[list[str]], window: int) -> list[str]:
    seen, deduplicated = set(), []
    for words in texts:
        windows = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(windows)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated.append(
            " ".join(word for pos, word in enumerate(words) if pos not in removed)
        )
        seen.update(windows)
    return deduplicated


def test_report_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.deduplicated_passages(spark, corpus),
        statements.DEDUPLICATED_PASSAGES,
        corpus,
    )


@given(st.lists(st.text("ab é🙂\t\n\x0b\x00", max_size=40), min_size=1, max_size=5))
@settings(deadline=None)
def test_words_are_split_and_hashed_by_content(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes, strict=True)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=150), min_size=1, max_size=4),
    st.integers(1, 9),
)
@settings(deadline=None)
def test_each_window_is_in_one_block_and_equal_windows_share_an_anchor(texts, window):
    words = Words(pa.array(map(" ".join, texts)))
    all_words = sum(texts, [])
    anchors, starts = {}, []
    for block_start, length, anchor in zip(
        *split_into_blocks(words, window), strict=True
    ):
        for start in range(block_start, block_start + length - window + 1):
            assert (
                anchors.setdefault(tuple(all_words[start : start + window]), anchor)
                == anchor
            )
            starts.append(start)
    assert starts == words.window_starts(window).tolist()


def test_finds_match_spanning_factor_boundary():
    factors = factorise(
        Words(pa.array(["a b c d", "c d e", "a b c d e f"])), np.arange(3), window=3
    )
    assert list(
        zip(factors.starts - 7, factors.lengths, factors.sources, strict=True)
    ) == [(0, 4, 0), (2, 3, 4)]


@pytest.mark.parametrize(("window", "blocks_per_part"), [(6, 3), (10, 1000)])
def test_matches_brute_force_with_skewed_anchors(
    spark, as_if_huge, window, blocks_per_part
):
    rng = random.Random(window)
    shared_words = generate_words(rng, 25)
    texts = [
        generate_words(rng, rng.randrange(30), 3)
        + shared_words[: rng.randrange(26)]
        + generate_words(rng, 9, 2)
        for _ in range(120)
    ]
    result_df = remove_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts))), window, blocks_per_part
    )
    assert [
        text for _, text in collect_rows(result_df, "doc_id", "text")
    ] == brute_force_substring_dedup(texts, window)


def test_factor_references_its_source_document(spark):
    factors_df = find_long_factors(
        documents(spark, [(9, "x a b c y"), (-4, "a b c")]), window=3
    )
    assert collect_rows(factors_df.drop("variant")) == [(9, 1, 3, -4)]


def test_edge_case_rows(spark):
    rng = random.Random(3)
    passage, intra_doc_repeat, long_text = (
        " ".join(generate_words(rng, n_words)) for n_words in (50, 60, 200_000)
    )
    short_passage = passage.split(" ", 1)[1]
    cases = [
        (None, passage, passage),
        (1, passage, passage),
        (1, passage, passage),
        (1, f"{passage} too", f"{passage} too"),
        (2, f"Before.\n{passage.replace(' ', '\t ')}\n\nAfter.", "Before.\n\nAfter."),
        (3, short_passage, short_passage),
        (
            4,
            f"{intra_doc_repeat} {intra_doc_repeat}",
            f"{intra_doc_repeat} {intra_doc_repeat}",
        ),
        (5, long_text, long_text),
        (6, f"{long_text} end", "end"),
        (7, "ha " * 5000, "ha " * 5000),
        (8, "ha " * 50, ""),
        *((9, text, text) for text in EDGE_CASE_TEXTS),
    ]
    input_df = with_clashing_columns(
        documents(spark, [case[:2] for case in cases]), "n_words"
    )
    actual = remove_repeated_passages(input_df).toArrow().to_pylist()
    assert sorted(repr((row["doc_id"], row["text"])) for row in actual) == sorted(
        repr(case[::2]) for case in cases
    )
    assert all(
        row["n_words"] - row["n_removed"] == len(split_words(row["text"]))
        for row in actual
    )
    assert_clashing_columns_are_intact(actual)


def test_empty_table(spark):
    assert collect_rows(remove_repeated_passages(documents(spark, []))) == []
