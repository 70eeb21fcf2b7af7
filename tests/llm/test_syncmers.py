from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash

from reeltide.llm.syncmers import Syncmers, compare_texts, digest, matching_positions
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_are_intact,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import evaluate_expression, get_final_plan, collect_rows

FINGERPRINT = Syncmers().fingerprint


def spark_hash(parts: list[bytes]) -> int:
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - (value >> 63 << 64)


def brute_force_syncmers(words: list[str], k: int, s: int) -> list[dict]:
    tokens = [
        spark_hash([word.encode()]).to_bytes(8, "little", signed=True) for word in words
    ]
    anchors = []
    for start in range(len(tokens) - k + 1):
        smer_hashes = [
            spark_hash(tokens[pos : pos + s]) for pos in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append(
                {"position": start, "hash": spark_hash(tokens[start : start + k])}
            )
    return anchors or [{"position": 0, "hash": spark_hash(tokens)}]


@pytest.mark.parametrize(("k", "s"), [(7, 2), (4, 1), (9, 8)])
def test_anchors_are_the_closed_syncmers(spark, k, s):
    rng = random.Random(k)
    texts = [
        generate_words(rng, length, rng.choice([2, 1000]))
        for length in [*range(15), 500]
    ]
    actual = evaluate_expression(
        spark,
        Syncmers(k, s).fingerprint("text"),
        "text string",
        list(map(" ".join, texts)),
    )
    assert actual == [brute_force_syncmers(words, k, s) for words in texts]


def test_anchors_are_context_independent_and_locate_embedded_passage(spark):
    rng = random.Random(1)
    passage = generate_words(rng, 80)
    texts = (
        " ".join(passage),
        " ".join(generate_words(rng, 33) + passage + generate_words(rng, 20)),
    )
    (passage_anchors,) = evaluate_expression(
        spark, FINGERPRINT("a"), "a string", [texts[0]]
    )
    (matches,) = evaluate_expression(
        spark,
        matching_positions(FINGERPRINT("a"), FINGERPRINT("b")),
        "a string, b string",
        [texts],
    )
    assert sorted(tuple(match.values()) for match in matches) == [
        (anchor["position"], anchor["position"] + 33) for anchor in passage_anchors
    ]


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(2)
    words = generate_words(rng, 60_000)
    cjk_chars = [chr(0x4E00 + rng.randrange(5000)) for _ in range(4000)]
    cases = [
        (" ".join(words), "\n".join(words), 1),
        (
            " ".join(words),
            " ".join(words[30_000:] + generate_words(rng, 30_000)),
            pytest.approx(1 / 3, abs=0.02),
        ),
        (" ".join(words), " ".join(generate_words(rng, 100)), 0),
        ("".join(cjk_chars), "".join(cjk_chars[2000:]), pytest.approx(1 / 2, abs=0.05)),
        ("ha " * 99, "ha " * 99, 1),
    ]
    pairs_df = spark.createDataFrame(
        [(n, *case[:2]) for n, case in enumerate(cases)], "n int, a string, b string"
    )
    actual = collect_rows(compare_texts(pairs_df, "a", {"b": "b"}), "n", "near_b")
    assert [similarity for _, similarity in actual] == [case[2] for case in cases]


def test_similarity_is_fraction_of_anchors_with_zero_or_shared_offset(spark):
    def reference_similarity(*texts: list[str]) -> float:
        left, right = (
            {
                anchor["hash"]: anchor["position"]
                for anchor in reversed(brute_force_syncmers(words, 7, 2))
            }
            for words in texts
        )
        offset_counts = Counter(
            right[anchor_hash] - left[anchor_hash]
            for anchor_hash in left.keys() & right.keys()
        )
        return sum(
            n for offset, n in offset_counts.items() if offset == 0 or n > 1
        ) / len(left | right)

    rng = random.Random(3)
    phrases = [generate_words(rng, rng.randint(1, 14)) for _ in range(8)]
    pairs = [
        [sum(rng.choices(phrases, k=rng.randint(0, 9)), []) for _ in range(2)]
        for _ in range(150)
    ]
    pairs_df = spark.createDataFrame(
        [(n, *map(" ".join, pair)) for n, pair in enumerate(pairs)], ["n", "a", "b"]
    )
    actual = collect_rows(compare_texts(pairs_df, "a", {"b": "b"}), "n", "near_b")
    assert [similarity for _, similarity in actual] == [
        reference_similarity(*pair) for pair in pairs
    ]


def test_edge_case_rows_match_themselves_without_python_udfs(spark):
    input_df = with_clashing_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "anchors"
    )
    result_df = compare_texts(input_df, "text", {"self": "text"}).withColumn(
        "digest", digest("anchors")
    )
    rows = result_df.toArrow().to_pylist()
    assert {row["near_self"] for row in rows} == {1}
    assert len({row["digest"] for row in rows}) == len(EDGE_CASE_TEXTS) - 2
    assert_clashing_columns_are_intact(rows)
    assert "Python" not in get_final_plan(result_df)


def test_empty_table(spark):
    assert (
        collect_rows(compare_texts(documents(spark, []), "text", {"self": "text"}))
        == []
    )
