from __future__ import annotations

import random

import pytest

from reeltide.llm import queries
from reeltide.llm import sql as statements
from reeltide.llm.line_dedup import remove_repeated_lines, winnow
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_are_intact,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, collect_rows


def brute_force_line_dedup(texts: list[list[str]], min_run: int) -> list[str]:
    seen, deduplicated = set(), []
    for lines in texts:
        removed = set()
        for start in range(len(lines) - min_run + 1):
            run = tuple(lines[start : start + min_run])
            removed.update(range(start, start + min_run) if run in seen else ())
            seen.add(run)
        deduplicated.append(
            "\n".join(line for index, line in enumerate(lines) if index not in removed)
        )
    return deduplicated


def test_report_matches_reference_sql(spark, corpus):
    result_df = queries.deduplicated_lines(spark, corpus).drop("text")
    assert_matches_sql(result_df, statements.DEDUPLICATED_LINE_COUNTS, corpus)


@pytest.mark.parametrize("min_run", [1, 2, 3, 5])
def test_matches_brute_force_when_all_lines_are_frequent(spark, as_if_huge, min_run):
    rng = random.Random(min_run)
    texts = [
        generate_words(rng, rng.randrange(14), vocabulary=rng.choice([2, 4, 9]))
        for _ in range(150)
    ]
    result_df = remove_repeated_lines(
        documents(spark, enumerate(map("\n".join, texts))), min_run
    )
    assert [
        text for _, text in collect_rows(result_df, "doc_id", "text")
    ] == brute_force_line_dedup(texts, min_run)


def test_default_removes_duplicate_two_line_runs_but_keeps_single_lines(spark):
    result_df = remove_repeated_lines(
        documents(spark, enumerate(["a\nb", "x\na\nb\ny", "a\nb", "a\nz"]))
    )
    assert collect_rows(result_df, "doc_id", "text") == [
        (0, "a\nb"),
        (1, "x\ny"),
        (2, ""),
        (3, "a\nz"),
    ]


def test_winnowing_covers_every_window_with_sparse_fingerprints(spark):
    text = "\n".join(generate_words(random.Random(1), 2000))
    lines = [
        line
        for (line,) in collect_rows(winnow(documents(spark, [(1, text)]), 7), "line")
    ]
    assert (
        max(
            current - previous
            for previous, current in zip([-1, *lines], [*lines, 2000], strict=True)
        )
        <= 7
    )
    assert len(lines) == pytest.approx(2000 * 2 / 8, rel=0.15)


def test_edge_case_rows(spark):
    run = "a\nb\nc"
    long_text = "\n".join(generate_words(random.Random(2), 30_000))
    cases = [
        (None, run, run),
        (1, f"{run}\n", f"{run}\n"),
        (1, f"{run}\n", f"{run}\n"),
        (2, "  x\n\n a \r\n\nb\nc\n\ty", "  x\n\ty"),
        (2, "a\nb\nz", "z"),
        (2, "a\nq\nz", "a\nq\nz"),
        (3, f"{run}\nend", "end"),
        (3, f"{run}\nend", "end"),
        (4, long_text, long_text),
        (5, f"{long_text}\ntail", "tail"),
        *((6, text, text) for text in EDGE_CASE_TEXTS),
    ]
    input_df = with_clashing_columns(
        documents(spark, [case[:2] for case in cases]), "n_removed"
    )
    actual = remove_repeated_lines(input_df).toArrow().to_pylist()
    assert sorted(repr((row["doc_id"], row["text"])) for row in actual) == sorted(
        repr(case[::2]) for case in cases
    )
    assert sum(row["n_removed"] for row in actual) == 30_011
    assert_clashing_columns_are_intact(actual)


def test_empty_input(spark):
    assert collect_rows(remove_repeated_lines(documents(spark, []))) == []
