from __future__ import annotations

import base64
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltide.llm import queries
from reeltide.llm.byte_pairs import BytePairCodec
from reeltide.llm.chunks import SPLIT_PATTERN, ChunkedEncoder, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_are_intact,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import evaluate_expression, collect_rows, collect_sql_rows

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u3000'é🙂漢",
    "  ",
    "'s",
    "'ll",
    "the",
    "aa",
    "42",
    "?!",
]


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def expected():
    lines = (
        Path(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encoded(codec: BytePairCodec, texts: list[str]) -> list[list[int]]:
    ids, offsets = ChunkedEncoder(codec.encode_chunks).encode(pa.array(texts))
    return pa.ListArray.from_arrays(offsets, ids).to_pylist()


def test_report_matches_tiktoken_and_round_trips(spark, corpus, expected):
    def compute_expected_fields(text: str) -> tuple:
        ids = expected(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    rows = collect_sql_rows("SELECT doc_id, coalesce(text, '') FROM documents", corpus)
    assert collect_rows(queries.token_round_trips(spark, corpus)) == [
        (doc_id, *compute_expected_fields(text)) for doc_id, text in rows
    ]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, max_examples=300)
def test_whitespace_and_contraction_splitting_matches_tiktoken(codec, expected, texts):
    assert encoded(codec, texts) == list(map(expected, texts))


def test_encodes_chunks_around_max_matrix_width(codec, expected):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ("a", "thein", "=-")
        for n in (1023, 1024, 1025, 9000)
    ]
    assert encoded(codec, texts) == list(map(expected, texts))


def test_ties_merge_leftmost_and_exact_tokens_skip_merging():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    assert encoded(BytePairCodec(ranks), ["aaa", "xyz", "xyzz"]) == [
        [256, 97],
        [257],
        list(b"xyzz"),
    ]
    with pytest.raises(ValueError, match="256"):
        BytePairCodec({b"a": 0})


def test_edge_case_rows_round_trip(spark, codec, expected):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " ".join(generate_words(random.Random(2), 100_000)),
    ]
    encoded_df = documents(spark, enumerate(texts)).withColumn(
        "ids", codec.encode("text")
    )
    actual = collect_rows(encoded_df, "doc_id", "ids", codec.decode("ids"))
    assert actual == [
        (doc_id, expected(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_preserves_other_columns(spark, codec):
    input_df = with_clashing_columns(documents(spark, [(1, "a text")]), "ids")
    actual = (
        input_df.withColumn("again", codec.decode(codec.encode("text")))
        .toArrow()
        .to_pylist()
    )
    assert [(row["ids"], row["again"]) for row in actual] == [("ids", b"a text")]
    assert_clashing_columns_are_intact(actual)


def test_decode_skips_null_and_unknown_ids(spark, codec, expected):
    id_lists = [None, [], [None, -1, *expected("ok"), 10**6, 2**40]]
    assert evaluate_expression(
        spark, codec.decode("ids"), "ids array<bigint>", id_lists
    ) == [b"", b"", b"ok"]


def test_empty_input(spark, codec):
    assert collect_rows(documents(spark, []), codec.encode("text")) == []
