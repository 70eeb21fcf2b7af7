from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reeltide.llm import jaccard_join, queries
from reeltide.llm import sql as statements
from reeltide.llm.jaccard_join import drop_near_duplicates, link_near_duplicates
from reeltide.llm.minhash import SimilarityConfig, posterior_above_threshold
from reeltide.llm.words import Words
from tests.llm.samples import (
    assert_clashing_columns_are_intact,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, collect_rows


def brute_force_clusters(texts: list[list[str]]) -> list[tuple[int, int, int]]:
    shingles = [
        {tuple(words[start : start + 5]) for start in range(len(words) - 4)}
        for words in texts
    ]
    cluster_ids, n_links = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if 5 * len(shingles[i] & shingles[j]) >= 4 * len(shingles[i] | shingles[j]):
            n_links[i] += 1
            n_links[j] += 1
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(range(len(texts)), cluster_ids, n_links, strict=True))


def test_report_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.near_duplicate_classes(spark, corpus),
        statements.NEAR_DUPLICATE_CLASSES,
        corpus,
    )


def test_matches_brute_force_when_clusters_span_many_tiles(spark, as_if_huge):
    rng = random.Random(1)
    base = generate_words(rng, 150)
    chain_words = generate_words(rng, 400)
    near_duplicates = [
        [word if rng.random() > 0.012 else f"{word}!" for word in base]
        for _ in range(120)
    ]
    chain = [chain_words[start : start + 94] for start in range(0, 300, 10)]
    texts = (
        near_duplicates
        + chain
        + [base] * 60
        + [base[:60] + generate_words(rng, 30) for _ in range(40)]
    )
    rng.shuffle(texts)
    result_df = link_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))), texts_per_tile=12
    )
    assert collect_rows(result_df) == brute_force_clusters(texts)


def test_links_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "meet", None)
    base = generate_words(random.Random(4), 150)
    texts = [
        " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]])
        for n in range(1, 3000)
    ]
    result_df = link_near_duplicates(
        documents(spark, enumerate([" ".join(base), *texts]))
    )
    assert collect_rows(result_df) == [(doc_id, 0, 2999) for doc_id in range(3000)]


def test_matches_brute_force_when_texts_share_a_template(spark, as_if_huge):
    rng = random.Random(5)
    template = generate_words(rng, 100)
    bodies = [generate_words(rng, rng.randint(1, 45)) for _ in range(90)]
    variants = [
        body[: rng.randint(1, 45)] + generate_words(rng, rng.randint(0, 14))
        for body in bodies * 2
    ]
    texts = [template[:50] + body + template[50:] for body in bodies + variants]
    result_df = link_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))), texts_per_tile=12
    )
    assert collect_rows(result_df) == brute_force_clusters(texts)


def test_shuffle_replication_is_bounded_when_texts_share_only_a_template(
    spark, monkeypatch
):
    rng = random.Random(6)
    original_forests = jaccard_join._forests
    max_replicas = []

    def spy_on_forests(texts_df, assignments_df, config):
        max_replicas.extend(
            collect_rows(assignments_df.selectExpr("max(size(visits))"))
        )
        return original_forests(texts_df, assignments_df, config)

    monkeypatch.setattr(jaccard_join, "_forests", spy_on_forests)
    template = generate_words(rng, 170)
    pages_df = documents(
        spark,
        [
            (doc_id, " ".join(template + generate_words(rng, 30)))
            for doc_id in range(4000)
        ],
    )
    assert link_near_duplicates(pages_df).filter(
        "n_links > 0"
    ).isEmpty() and max_replicas[0] <= (2,)


def test_posterior_matches_normalized_likelihood_tail():
    similarities = np.linspace(0, 1, 200_001)
    likelihood = similarities**22 * (1 - similarities) ** 10
    tail = likelihood[similarities >= 0.8].sum() / likelihood.sum()
    assert posterior_above_threshold(0.8, 32)[22] == pytest.approx(tail, rel=1e-3)


@pytest.mark.parametrize(("shift", "n_hopeful"), [(10, 500), (34, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shift, n_hopeful):
    rng, config = random.Random(2), SimilarityConfig()
    sources = [generate_words(rng, 94 + shift) for _ in range(500)]
    texts = pa.array(
        " ".join(part) for words in sources for part in (words[:94], words[shift:])
    )
    signatures = config.signatures(*config.shingles(Words(texts)))
    assert len(config.prune(signatures, np.arange(1000).reshape(-1, 2))) == n_hopeful


LONG_TEXT = " ".join(generate_words(random.Random(3), 200_000))
EDGE_CASE_ROWS = [
    (None, "two words", None, 0),
    (1, None, 1, 0),
    (2, "", 2, 0),
    (3, "", 3, 0),
    (4, "two words", 4, 2),
    (4, "two words", 4, 2),
    (5, " two\nwords", 4, 2),
    (5, "Two words", 5, 0),
    (6, f"{LONG_TEXT} end", 6, 1),
    (7, LONG_TEXT, 6, 1),
]


def test_links_edge_case_rows(spark):
    input_df = with_clashing_columns(
        documents(spark, [row[:2] for row in EDGE_CASE_ROWS]), "n_links"
    )
    assert collect_rows(link_near_duplicates(input_df)) == [
        (row[0], *row[2:]) for row in EDGE_CASE_ROWS
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, [row[:2] for row in EDGE_CASE_ROWS]))
    )
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        EDGE_CASE_ROWS[index][:2] for index in (0, 1, 2, 3, 4, 7, 8)
    ]
    assert_clashing_columns_are_intact(deduplicated_df.toArrow().to_pylist())


def test_empty_input(spark):
    assert collect_rows(link_near_duplicates(documents(spark, []))) == []
