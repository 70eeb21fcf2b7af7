from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when
from tokenizers import Tokenizer

from reeltide.llm import queries
from reeltide.llm.chunks import resolve_tokenizer_path
from reeltide.llm.packing import assemble_sequences, split_into_pieces, pack
from reeltide.llm.packing_plan import (
    enumerate_exact_fills,
    plan_windows,
    solve_repeat_counts,
)
from reeltide.llm.tokenizing import token_ids
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import evaluate_expression, collect_rows, collect_sql_rows

HISTOGRAMS = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 500, 10**10]), min_size=1, max_size=40
)


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = queries.PACKING_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def check_fill_ratio(packed_df, window: int) -> float:
    """Assert that sequences are contiguous and fit the window, then return the fraction of non-padding tokens."""
    end_offsets = Counter()
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= window and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    return end_offsets.total() / (window * len(end_offsets))


def test_report_packs_every_token_once_with_high_fill_ratio(spark, corpus):
    packed_df = queries.packed_pieces(spark, corpus)
    doc_ids, texts = zip(
        *collect_sql_rows("SELECT doc_id, text FROM documents", corpus), strict=True
    )
    expected = []
    for doc_id, ids in zip(doc_ids, reference_token_ids(texts), strict=True):
        ids_with_eos = np.array([*ids, 0], "<u4")
        for start in range(0, len(ids_with_eos), 1024):
            piece = ids_with_eos[start : start + 1024]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(piece), len(ids_with_eos))
            )
    assert collect_rows(packed_df.drop("sequence_id", "offset")) == expected
    assert check_fill_ratio(packed_df, 1024) > 0.99


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    texts = [*EDGE_CASE_TEXTS, "it's  we'll\n\n  x. \u3000y<|endoftext|>", "a" * 3000]
    actual = evaluate_expression(
        spark, token_ids("text", resolve_tokenizer_path(name)), "text string", texts
    )
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in actual
    ] == reference_token_ids(texts, name)


@given(HISTOGRAMS)
@settings(deadline=None)
def test_repeat_counts_are_optimal(counts):
    histogram = np.array([0, *counts])
    fills = enumerate_exact_fills(len(counts))
    packing_matrix = np.array(
        [np.bincount(fill, minlength=len(histogram)) for fill in fills]
    ).T[1:]
    repeats = solve_repeat_counts(fills, histogram)
    neg_gradient = (histogram[1:] - packing_matrix @ repeats) @ packing_matrix
    tolerance = 1e-6 * max(*counts, 1)
    assert (
        (repeats >= 0).all()
        and (neg_gradient < tolerance).all()
        and (neg_gradient[repeats > 0] > -tolerance).all()
    )


@given(HISTOGRAMS)
@settings(deadline=None)
def test_plan_uses_every_piece_once_without_window_overflow(counts):
    used = Counter()
    for pieces, repeats in plan_windows(np.array([0, *counts])):
        assert 0 < sum(size * count for size, count in pieces.items()) <= len(counts)
        used.update({size: count * repeats for size, count in pieces.items()})
    assert [used[size + 1] for size in range(len(counts))] == counts


@given(st.lists(st.integers(1, 12), min_size=1, max_size=8))
@settings(deadline=None, derandomize=True)
def test_plan_is_within_one_window_of_optimal(sizes):
    loads = {()}
    for size in sizes:
        candidates = (
            (*load[:i], sum(load[i : i + 1]) + size, *load[i + 1 :])
            for load in loads
            for i in range(8)
        )
        loads = {tuple(sorted(load)) for load in candidates if max(load) <= 12}
    n_windows = sum(
        repeats for _, repeats in plan_windows(np.bincount(sizes, minlength=13))
    )
    assert 0 <= n_windows - min(map(len, loads)) <= 1


def test_pads_sequence_unless_length_is_power_of_two(spark):
    pieces = [(length, 0, length, bytes(4 * length)) for length in (1, 3, 4, 6)]
    packed_df = spark.createDataFrame(
        pieces, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    assert collect_rows(
        assemble_sequences(packed_df, 8), "n_tokens", F.length("ids") / 4
    ) == [(1, 1), (3, 8), (4, 4), (6, 8)]
    assert collect_rows(assemble_sequences(packed_df.limit(0))) == []


def test_solver_finds_exact_fit_missed_by_greedy_largest_first():
    histogram = np.bincount([9, 6, 5] * 1000, minlength=21)
    assert plan_windows(histogram) == [({9: 1, 6: 1, 5: 1}, 1000)]


@pytest.mark.parametrize("window", [100, 4099])
def test_packs_skewed_length_distribution(spark, as_if_huge, window):
    length = when(col("id") % 3 > 0, 3).otherwise(1 + pmod(F.hash("id"), window))
    packed_df = pack(
        with_clashing_columns(spark.range(6000).withColumn("length", length), "offset"),
        window,
        ["id"],
    )
    assert collect_rows(packed_df, "id", "size") == [
        (row_id, "size") for row_id in range(6000)
    ]
    assert check_fill_ratio(packed_df, window) > 0.97


def test_assembled_sequences_preserve_tokens_of_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(random.Random(1), 50_000)),
    ]
    input_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    pieces_df = split_into_pieces(
        input_df, resolve_tokenizer_path(queries.PACKING_TOKENIZER), window=64, end_id=7
    )
    token_counts = Counter()
    for id_bytes, n_tokens in collect_rows(
        assemble_sequences(pack(pieces_df, 64), 64, pad_id=9), "ids", "n_tokens"
    ):
        ids = np.frombuffer(id_bytes, "<u4").tolist()
        assert ids[n_tokens:] == [9] * (64 - n_tokens) * (n_tokens.bit_count() > 1)
        token_counts.update(ids[:n_tokens])
    assert token_counts == Counter(
        token for ids in reference_token_ids(texts) for token in [*ids, 7]
    )


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(ValueError, match="length"):
        pack(spark.range(11, 12).toDF("length"), 10, ["length"])


def test_empty_input(spark):
    assert collect_rows(queries.packing_index(documents(spark, []))) == []
