"""Check that cost stays linear in table size when most rows are duplicates of one row, including its id."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reeltide.llm.jaccard_join import drop_near_duplicates
from reeltide.llm.substring_dedup import find_long_factors, remove_repeated_passages
from tests.llm.samples import documents, generate_words
from tests.support import collect_rows

PASSAGE = " ".join(generate_words(random.Random(1), 200))
N_COPIES = 5000


@pytest.fixture(params=["broadcast", "shuffled"])
def mostly_one_row(request, spark):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")
    return documents(
        spark,
        [(1, PASSAGE), (3, f"{PASSAGE} last"), *[(2, f"first {PASSAGE}")] * N_COPIES],
    )


def test_duplicate_rows_are_factorised_once(mostly_one_row):
    factors = collect_rows(find_long_factors(mostly_one_row))
    assert 0 < len(factors) == len(set(factors))


def test_removes_repeated_passage_from_every_duplicate_row(mostly_one_row):
    row_counts = Counter(
        collect_rows(remove_repeated_passages(mostly_one_row), "doc_id", "text")
    )
    assert row_counts == {(1, PASSAGE): 1, (2, "first"): N_COPIES, (3, "last"): 1}


def test_keeps_one_row_per_near_duplicate_cluster(mostly_one_row):
    assert collect_rows(
        drop_near_duplicates(mostly_one_row.filter("doc_id > 1")), "doc_id"
    ) == [(2,)]
