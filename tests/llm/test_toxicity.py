from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reeltide.llm import queries, toxicity
from reeltide.llm.corpus import load
from reeltide.llm.logistic import SparseMatrix, fit_logistic
from reeltide.runtime.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_are_intact,
    documents,
    is_held_out,
    generate_words,
    with_clashing_columns,
    write_corpus,
    write_corpus_with_near_duplicates,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory) -> toxicity.ToxicityModel:
    """Train on synthetic texts with an invented insult. Held-out texts use a different one, which must not be learned."""
    rng = random.Random(1)
    insults = {
        n: ["snorgle" if is_held_out(n) else "blörfhead"] for n in range(0, 400, 4)
    }
    texts = [
        {
            "doc_id": n,
            "text": " ".join(generate_words(rng, 20, 50) + insults.get(n, [])),
        }
        for n in range(400)
    ]
    labels = [{"doc_id": n, "toxic": int(n in insults)} for n in range(400)] + [
        {"doc_id": 1},
        {"toxic": 1},
    ]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[*texts, {"doc_id": 3}],
        labels=labels * 2,
    )
    return queries.toxicity_model(spark, corpus_dir)


def test_held_out_precision_and_recall(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    scores_pdf = queries.toxicity_scores(spark, corpus_dir).toPandas()
    assert len(scores_pdf) == load(spark, corpus_dir, "documents").count()
    assert (
        scores_pdf["score"].between(0, 1).all()
        and (scores_pdf["held_out"] == scores_pdf["doc_id"].map(is_held_out)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf["held_out"]].merge(
        load(spark, corpus_dir, "labels").toPandas()
    )
    n_true_positives = (held_out_pdf["predicted"] & held_out_pdf["toxic"]).sum()
    assert (
        n_true_positives >= 0.95 * held_out_pdf["predicted"].sum()
        and n_true_positives >= 0.85 * held_out_pdf["toxic"].sum()
    )


def test_precision_and_recall_with_large_near_duplicate_cluster(
    spark, data_root, tmp_path
):
    source_dir = data_root / "sf0.1"
    scores_df = queries.toxicity_scores(
        spark, write_corpus_with_near_duplicates(tmp_path, source_dir, toxic=1)
    )
    held_out_pdf = (
        scores_df.where("held_out")
        .join(load(spark, str(source_dir), "labels"), "doc_id")
        .toPandas()
    )
    n_true_positives = (held_out_pdf["predicted"] & held_out_pdf["toxic"]).sum()
    n_flagged = held_out_pdf["predicted"].sum()
    assert (
        n_true_positives >= 0.95 * n_flagged
        and n_true_positives >= 0.85 * held_out_pdf["toxic"].sum()
    )


def test_number_of_informative_ngrams_is_not_capped(spark):
    rng = random.Random(1)
    # The insults are random letters, made up for this test.
    insults = ["".join(rng.choices("abcdefghijklmnopqrstuv", k=12)) for _ in range(300)]
    examples = [
        (" ".join(rng.sample(insults, 60) if n % 2 else generate_words(rng, 60)), n % 2)
        for n in range(300)
    ]
    trained_model = toxicity.train(
        spark.createDataFrame(examples, "text string, toxic int")
    )
    assert len(trained_model.grams) > 9000


def test_learns_only_training_labels_and_scores_full_text(spark, model):
    texts = ["w1 " * 300_000 + "\nBLÖRFHEAD", "w1 w2 snorgle", "w1 " * 300_000]
    scores_df = toxicity.with_toxicity(documents(spark, enumerate(texts)), model)
    assert collect_rows(scores_df, "doc_id", "predicted") == [(0, 1), (1, 0), (2, 0)]


def test_edge_case_rows(spark, model):
    input_df = with_clashing_columns(
        documents(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "blörfhead"] * 2]
        ),
        "score",
    )
    rows = toxicity.with_toxicity(input_df, model).toArrow().to_pylist()
    non_toxic_scores = [row["score"] for row in rows if not row["predicted"]]
    assert non_toxic_scores == pytest.approx(
        [1 / (1 + math.exp(-model.intercept))] * 2 * len(EDGE_CASE_TEXTS)
    )
    assert_clashing_columns_are_intact(rows)
    assert collect_rows(toxicity.drop_toxic(input_df, model), "score") == [
        ("score",)
    ] * len(non_toxic_scores)


def test_sample_respects_max_examples(spark, corpus):
    assert (
        toxicity.sample_labelled_texts(
            load(spark, corpus, "documents"), load(spark, corpus, "labels"), 30
        ).count()
        == 30
    )


def test_fit_recovers_known_log_odds():
    features = SparseMatrix(np.array([1]), np.array([0]), np.array([2.0]), 1)
    (slope,), intercept = fit_logistic(
        features, np.array([1e5, 8e5]), np.array([9e5, 2e5]), penalty=1
    )
    assert [intercept, intercept + 2 * slope] == pytest.approx(
        [math.log(1 / 9), math.log(4)], abs=0.01
    )


def test_distributed_fit_matches_newtons_method_even_for_ratios_near_zero(spark):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, 8, vocabulary=30)) for _ in range(200)]
    labels = np.arange(200) % 3 // 2
    ngrams = np.unique(
        np.concatenate(
            [hashes for _, hashes in toxicity._iter_ngram_hashes(pa.array(texts))]
        )
    ).tolist()
    ratios = np.geomspace(1e-6, 3, len(ngrams))
    training_df = spark.createDataFrame(
        zip(texts, labels.tolist(), [0.5] * 200, strict=True),
        ["text", "toxic", "weight"],
    )
    trained_model = toxicity._fit(training_df, 100.0, ngrams, ratios, 2.0, materialize)
    ngram_indices = toxicity._make_ngram_lookup(ngrams)(pa.array(texts))
    columns = ngram_indices.flatten().to_numpy()
    features = SparseMatrix(
        ngram_indices.value_parent_indices().to_numpy(),
        columns,
        ratios[columns],
        len(ngrams),
    )
    coefficients, intercept = fit_logistic(
        features, labels / 2, (1 - labels) / 2, penalty=2.0
    )
    assert [*trained_model.coefficients, trained_model.intercept] == pytest.approx(
        [*coefficients, intercept], abs=0.02
    )


def reference_scores(
    examples: list[tuple[str, int]],
    texts: list[str],
    min_g_statistic: float,
    penalty: float,
) -> np.ndarray:
    """Train a reference model on unhashed n-grams with dense matrices and return its scores for ``texts``."""

    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[pos : pos + n]
            for n in (4, 5, 6)
            for pos in range(len(padded) - n + 1)
        }

    def compute_g_statistic(ngram: str) -> float:
        observed = np.array(
            [
                [counts[ngram], size - counts[ngram]]
                for counts, size in zip(counts_by_label, class_sizes, strict=True)
            ]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(examples)
        return 2 * sum(
            n * math.log(n / e)
            for n, e in zip(observed.flat, expected.flat, strict=True)
            if n
        )

    def build_feature_matrix(rows: list[str]) -> np.ndarray:
        return np.array(
            [
                [*(ratios * [ngram in row_ngrams for ngram in selected_ngrams]), 1]
                for row_ngrams in map(extract_ngrams, rows)
            ]
        )

    labels = np.array([label for _, label in examples])
    counts_by_label = [
        Counter(
            ngram
            for text, label in examples
            if label == class_label
            for ngram in extract_ngrams(text)
        )
        for class_label in (0, 1)
    ]
    class_sizes = np.bincount(labels)
    vocabulary = set().union(*counts_by_label)
    selected_ngrams = [
        ngram for ngram in vocabulary if compute_g_statistic(ngram) >= min_g_statistic
    ]
    clean_freqs, toxic_freqs = (
        np.array([counts[ngram] + 1 for ngram in selected_ngrams])
        / (counts.total() + len(vocabulary))
        for counts in counts_by_label
    )
    ratios = np.log(toxic_freqs / clean_freqs)
    ridge = np.diag([penalty] * len(selected_ngrams) + [0.01])
    weights = np.zeros(len(selected_ngrams) + 1)
    features = build_feature_matrix([text for text, _ in examples])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probabilities * (1 - probabilities)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + ridge @ weights
        )
    return 1 / (1 + np.exp(-build_feature_matrix(texts) @ weights))


def test_scores_match_reference_implementation(spark):
    rng = random.Random(2)

    # The insults and the compliment are made up for this test.
    def make_example(toxic: int) -> tuple[str, int]:
        rates = {
            "Blörfhead": (0.05, 0.6),
            "snorgle": (0.1, 0.5),
            "lovely🙂": (0.5, 0.1),
        }
        informative_words = [
            word
            for word, rate_by_label in rates.items()
            if rng.random() < rate_by_label[toxic]
        ]
        return (
            " ".join(
                generate_words(rng, 6, vocabulary=40)
                + informative_words
                + generate_words(rng, 6, vocabulary=40)
            ),
            toxic,
        )

    examples = [make_example(n % 3 // 2) for n in range(240)]
    texts = [make_example(n % 2)[0] for n in range(40)]
    trained_model = toxicity.train(
        spark.createDataFrame(examples, "text string, toxic int")
    )
    scores = collect_rows(
        toxicity.with_toxicity(documents(spark, enumerate(texts)), trained_model),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(
        reference_scores(examples, texts, 12, 2), abs=0.005
    )


@pytest.mark.parametrize(
    "label",
    [None, lambda n: 0, lambda n: 1, lambda n: n % 2],
    ids=["none", "0", "1", "noise"],
)
def test_uninformative_labels_drop_no_documents(spark, tmp_path, caplog, label):
    texts = [{"doc_id": n, "text": f"plain text {n // 2}"} for n in range(20)]
    labels = [{"doc_id": n, "toxic": label(n)} for n in range(20)] if label else []
    corpus_dir = write_corpus(tmp_path, documents=texts, labels=labels)
    assert (
        toxicity.drop_toxic(
            load(spark, corpus_dir, "documents"),
            queries.toxicity_model(spark, corpus_dir),
        ).count()
        == 20
    )
    assert "nothing tells" in caplog.text


def test_score_at_threshold_is_toxic_but_empty_and_null_texts_are_never_dropped(spark):
    neutral_model = toxicity.ToxicityModel([0], [1.0], [1.0], 0.0)
    input_df = documents(spark, enumerate(["a", "", None]))
    assert (
        collect_rows(
            toxicity.with_toxicity(input_df, neutral_model), "score", "predicted"
        )
        == [(0.5, 1)] * 3
    )
    assert collect_rows(toxicity.drop_toxic(input_df, neutral_model), "doc_id") == [
        (1,),
        (2,),
    ]


def test_duplicates_do_not_count_towards_sample_limit(spark):
    docs_df = documents(
        spark, [(n, "copy" if n >= 10 else f"text {n}") for n in range(500)]
    )
    sample_df = toxicity.sample_labelled_texts(
        docs_df, docs_df.selectExpr("doc_id", "0 AS toxic"), max_examples=20
    )
    assert len(collect_rows(sample_df)) == 11


def test_long_text_hashing_uses_bounded_memory_and_keeps_ngrams_at_chunk_boundaries(
    model,
):
    lookup_ngrams = toxicity._make_ngram_lookup(model.grams)
    boundary_texts = [
        " " * ((1 << 17) - 12 + offset) + "blörfhead" for offset in range(12)
    ]
    assert all(
        lookup_ngrams(pa.array([text])) == lookup_ngrams(pa.array(["blörfhead"]))
        for text in boundary_texts
    )
    long_text = pa.array(["w1 " * 3_000_000])
    tracemalloc.start()
    lookup_ngrams(long_text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 16 << 20


def test_empty_tables(spark, tmp_path):
    assert collect_rows(queries.toxicity_scores(spark, write_corpus(tmp_path))) == []
