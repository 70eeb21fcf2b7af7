from __future__ import annotations

import mmap
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from reeltide.llm import queries
from reeltide.llm.chunks import resolve_tokenizer_path
from reeltide.llm.shards import simple8b
from reeltide.llm.shards.files import TokenShards
from reeltide.llm.shards.frames import (
    END_MARK,
    Frame,
    encode_frame_body,
    read_token_range,
)
from reeltide.llm.tokenizing import make_tokenizer_factory
from reeltide.runtime import session
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import collect_rows, collect_sql_rows

# Segments of token ids, each given as (length, default bit width, fraction of ids with a random bit width).
ID_SEGMENTS = st.lists(
    st.tuples(st.integers(1, 600), st.integers(0, 32), st.sampled_from([0, 0.05])),
    max_size=5,
)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.SHARD_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def generate_token_ids(segments: list[tuple]) -> np.ndarray:
    rng = np.random.default_rng(0)
    widths = [
        np.where(rng.random(n) < outlier_rate, rng.integers(0, 33, n), bits)
        for n, bits, outlier_rate in segments
    ]
    return rng.integers(0, 1 << np.concatenate([np.zeros(0, int), *widths])).astype(
        np.uint32
    )


def reference_decode(encoded: simple8b.EncodedIds) -> list[int]:
    layouts = [
        (240, 0),
        (120, 0),
        *(
            (60 // bits, bits)
            for bits in (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
        ),
    ]
    ids, escapes = [], iter(encoded.escapes.tolist())
    for word in encoded.words.tolist():
        count, bits = layouts[word >> 60]
        for slot in (word >> bits * pos & (1 << bits) - 1 for pos in range(count)):
            ids.append(
                next(escapes) if bits and slot == (1 << min(bits, 32)) - 1 else slot
            )
    return ids


@given(ID_SEGMENTS, st.data())
@settings(deadline=None)
def test_any_range_round_trips_and_matches_reference_decoder(segments, data):
    ids = generate_token_ids(segments)
    encoded = simple8b.encode(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert simple8b.decode(encoded, start, stop).tolist() == ids[start:stop].tolist()
    assert reference_decode(encoded)[: len(ids)] == ids.tolist()


def test_ids_equal_to_escape_markers_round_trip():
    ids = np.repeat([(1 << bits) - 1 for bits in range(33)], 70).astype(np.uint32)
    assert simple8b.decode(simple8b.encode(ids), 0, len(ids)).tolist() == ids.tolist()


def test_small_ids_are_bit_packed_and_outlier_is_escaped():
    ids = np.full(480, 9, np.uint32)
    ids[100] = 40_000
    encoded = simple8b.encode(ids)
    assert (len(encoded.words), encoded.escapes.tolist()) == (480 // 15, [40_000])
    assert len(simple8b.encode(np.zeros(480, np.uint32)).words) == 2


def test_detects_corrupted_frames():
    frame = encode_frame_body(0, 0, pa.array([5]), np.array([900]), np.arange(900))
    assert read_token_range(2 * (frame + END_MARK), 898, 902).tolist() == [
        898,
        899,
        0,
        1,
    ]
    # These frames are corrupted for the test.
    for corrupted in (
        frame[:-1],
        frame[8:],
        frame[:20],
        frame[:200] + b"\xff" + frame[201:],
    ):
        with pytest.raises(ValueError, match="damaged"):
            Frame.read(corrupted)


def test_cached_word_tokenization_matches_full_text_tokenization(spark, path, ids_of):
    tokenize = make_tokenizer_factory(path, end_id=2)()

    @given(
        st.lists(
            st.text("aAsTlİΣß'’ \n\t\xa0 \x85\x1c<=1²é̸́漢🙂") | st.text(), min_size=1
        )
    )
    @settings(deadline=None, max_examples=300)
    def assert_token_ids_match(texts: list[str]) -> None:
        assert tokenize(pa.array(texts)).to_pylist() == [
            ids_of(text).tobytes() for text in texts
        ]

    assert_token_ids_match()
    latin1_texts = [
        f"a{chr(code_point)}b {chr(code_point)}" for code_point in range(256)
    ]
    assert tokenize(pa.array(latin1_texts)).to_pylist() == [
        ids_of(text).tobytes() for text in latin1_texts
    ]


def test_shard_index_matches_tokenizer_output(spark, corpus, ids_of):
    ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in collect_sql_rows(
            "SELECT doc_id, text FROM documents", corpus
        )
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, next(starts), len(ids), zlib.crc32(ids))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert collect_rows(queries.token_shard_index(spark, corpus)) == expected


def test_edge_case_rows_across_shards_form_contiguous_stream_with_random_access(
    spark, tmp_path, path, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        END_MARK.decode(),
        "long text " * 50_000,
        *(f"text {n}" for n in range(60)),
    ]
    rows = [
        *zip(range(40, -99, -1), texts, strict=False),
        (None, "no id"),
        (3, "again"),
        (3, "again"),
    ]
    rows.append((int.from_bytes(END_MARK, "little"), "an id that spells the end mark"))
    input_df = with_clashing_columns(documents(spark, rows), "frame", "ids")
    TokenShards.write(input_df, tmp_path, path, 2, ids_per_frame=5, frames_per_shard=2)

    shards = TokenShards(spark, tmp_path)
    with session.settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 20_000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        actual = collect_rows(shards.documents(), "start", "n_tokens", "doc_id", "ids")
    assert sorted(repr(row[2:]) for row in actual) == sorted(
        repr((n, ids_of(text).tobytes())) for n, text in rows
    )
    starts, lengths, doc_ids, token_ids = zip(*actual, strict=True)
    assert starts == tuple(accumulate(lengths[:-1], initial=0)) and doc_ids == (
        None,
        *sorted(doc_ids[1:]),
    )

    stream = np.frombuffer(b"".join(token_ids), "<u4")
    manifest_rows = collect_rows(shards.manifest(), "shard", "start", "n_tokens")
    assert len(manifest_rows) > 10
    for name, start, n_tokens in manifest_rows:
        with (tmp_path / "shards" / name).open("rb") as file:
            tokens = read_token_range(
                mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), 1, n_tokens - 1
            )
        assert tokens.tolist() == stream[start + 1 : start + n_tokens - 1].tolist()


def test_empty_table_writes_empty_corpus_that_is_not_overwritten(spark, tmp_path, path):
    assert (
        collect_rows(
            TokenShards.write(documents(spark, []), tmp_path, path, 2).documents()
        )
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenShards.write(documents(spark, [(1, "a")]), tmp_path, path, 2)
