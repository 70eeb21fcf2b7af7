from __future__ import annotations

import random
from itertools import groupby

from reeltide.llm.spans import merge_spans


def brute_force_spans(matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    covered = sorted(
        {pos for start, length in matches for pos in range(start, start + length)}
    )
    runs = (
        [pos for _, pos in run]
        for _, run in groupby(enumerate(covered), lambda pair: pair[1] - pair[0])
    )
    return [(run[0], len(run)) for run in runs]


def test_merges_nested_adjacent_and_duplicate_matches(spark):
    rng = random.Random(1)
    matches_by_doc = {
        n: [(rng.randrange(60), rng.randint(1, 9)) for _ in range(1 + n % 15)] * 2
        for n in range(300)
    }
    matches_by_doc[300] = [(3 * n, 2) for n in range(50_000)]
    rows = [
        (doc_id, 0, *match)
        for doc_id, matches in matches_by_doc.items()
        for match in matches
    ]
    merged_df = merge_spans(
        spark.createDataFrame(rows, "doc_id bigint, variant int, start int, length int")
    )
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in merged_df.collect()}
    assert spans == {
        doc_id: brute_force_spans(matches) for doc_id, matches in matches_by_doc.items()
    }
