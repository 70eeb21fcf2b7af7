from __future__ import annotations

import random

import corpus_pipeline
from reeltide.llm.corpus import load
from reeltide.runtime.scratch import materialize
from tests.llm.samples import (
    assert_clashing_columns_are_intact,
    is_held_out,
    generate_words,
    with_clashing_columns,
    write_corpus,
    write_corpus_with_near_duplicates,
)
from tests.support import collect_rows


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    lines = "first\nsecond\nthird"
    story = " ".join(generate_words(rng, 300))
    long_text = " ".join(generate_words(rng, 100_000))
    passage = " ".join(story.split()[100:160])
    remark = " ".join(generate_words(rng, 40))
    # The insult is invented for this test.
    training_texts = {
        n: " ".join(generate_words(rng, 9)) + " blorfhead" * (n % 4 == 0)
        for n in range(100, 300)
    }
    texts = {
        1: f"{lines}\n{story}",
        2: f"{lines}\nown line",
        3: lines,
        4: f"{story} with a new ending",
        5: f"{remark} {passage}",
        6: passage,
        7: None,
        8: "",
        9: long_text,
        None: "no id",
    }
    rows = [
        (n, text, None, "src", len(text or ""))
        for n, text in [*texts.items(), (9, long_text), *training_texts.items()]
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[(n, 1, int(n % 4 == 0)) for n in training_texts],
    )
    expected = [row[:2] for row in rows if "blorfhead" not in (row[1] or "")]
    changes_by_stage = {
        "toxicity": ([], {}),
        "line_dedup": ([3], {2: "own line"}),
        "near_duplicates": ([4, 9], {}),
        "substring_dedup": ([6], {5: remark}),
    }

    docs_df = input_df = with_clashing_columns(
        load(spark, corpus_dir, "documents"), "score", "n_removed", "removed"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        dropped_ids, updated_texts = changes_by_stage[name]
        for doc_id in dropped_ids:
            expected.remove((doc_id, texts[doc_id]))
        expected = [
            (doc_id, updated_texts.get(doc_id, text)) for doc_id, text in expected
        ]
        actual = docs_df.toArrow().to_pylist()
        assert sorted(repr((row["doc_id"], row["text"])) for row in actual) == sorted(
            map(repr, expected)
        )
        assert docs_df.dtypes == input_df.dtypes and all(
            row["n_chars"] == len(row["text"] or "") for row in actual
        )
        assert_clashing_columns_are_intact(actual)
    packed_df = corpus_pipeline.packed(spark, docs_df, corpus_dir)
    assert {doc_id for (doc_id,) in collect_rows(packed_df, "doc_id")} == {
        doc_id for doc_id, _ in expected
    }


def test_toxicity_filter_precision_and_recall_with_many_labelled_near_duplicates(
    spark, data_root, tmp_path
):
    source_dir = data_root / "sf0.1"
    corpus_dir = write_corpus_with_near_duplicates(tmp_path, source_dir, toxic=0)
    docs_df, labels_df = (
        load(spark, str(source_dir), name) for name in ("documents", "labels")
    )
    retained_ids = {
        doc_id
        for (doc_id,) in collect_rows(
            corpus_pipeline.without_toxic_documents(spark, docs_df, corpus_dir),
            "doc_id",
        )
    }
    held_out_labels = {
        doc_id: toxic
        for doc_id, toxic in collect_rows(labels_df, "doc_id", "toxic")
        if is_held_out(doc_id)
    }
    dropped_labels = [
        toxic for doc_id, toxic in held_out_labels.items() if doc_id not in retained_ids
    ]
    n_true_positives = sum(dropped_labels)
    n_dropped = len(dropped_labels)
    n_toxic = sum(held_out_labels.values())
    assert n_true_positives >= 0.95 * n_dropped and n_true_positives >= 0.85 * n_toxic


def test_packs_all_documents_when_there_are_no_labels(spark, tmp_path):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate([None, "", "some words", "other words"])
    ]
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows))
    assert collect_rows(packed_df, "doc_id") == [(0,), (1,), (2,), (3,)]


def test_empty_corpus(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
