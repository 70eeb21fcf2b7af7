"""Encode text columns as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import batched, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from reeltide.functions.columns import ColumnLike
from reeltide.llm.batches import (
    Kernel,
    binary_array,
    apply_arrow_kernel,
    concat_ranges,
    lengths_to_offsets,
)
from reeltide.llm.chunks import TEXT_BATCH_BYTES, ChunkedEncoder, ChunkCache
from reeltide.llm.corpus import empty_if_null

BYTES_PER_ID = 4
_CHUNKS_PER_CALL = 512

# The two public pre-tokenizers that respect chunk boundaries: standard byte-level, and word-level without whitespace.
_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_BYTE_SPLITTER = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
_WORD_SPLITTER = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# Normalizers allowed before the word-level pre-tokenizer.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin-1 letters, which are unchanged by Unicode normalization and not split by either pre-tokenizer.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points starting at 256.
_BYTE_TO_CODE_POINT = {
    byte: 256 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}

WordNormalizer = Callable[[str], str]


def _pipeline_steps(stage: Normalizer | PreTokenizer | None) -> list[dict]:
    """Return the config of each step in a tokenizer stage, as serialized in the tokenizer file."""
    config = (
        json.loads(stage.__getstate__()) if stage is not None else {"normalizers": []}
    )
    steps = config.get("normalizers", config.get("pretokenizers", [config]))
    return [
        {key: value for key, value in step.items() if key != "trim_offsets"}
        for step in steps
    ]


def _get_word_normalizer(tokenizer: Tokenizer) -> WordNormalizer | None:
    """Return the tokenizer's preprocessing for plain words, or None if chunked encoding is not known to be safe."""
    normalizers = _pipeline_steps(tokenizer.normalizer)
    pre_tokenizers = _pipeline_steps(tokenizer.pre_tokenizer)
    if not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    if pre_tokenizers == _WORD_SPLITTER and all(
        step in _LOCAL_NORMALIZERS for step in normalizers
    ):
        return (
            (lambda word: word.lstrip().lower())
            if {"type": "Lowercase"} in normalizers
            else str.lstrip
        )
    return str if pre_tokenizers == _BYTE_SPLITTER and not normalizers else None


def _encode_chunks(
    tokenizer: Tokenizer, spell: WordNormalizer, chunks: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and offsets. Plain words bypass the normalizer and pre-tokenizer, which dominate runtime."""
    is_plain = np.array(
        [_PLAIN_WORD.fullmatch(chunk) is not None for chunk in chunks], bool
    )
    ids = []
    counts = []
    tokenize = tokenizer.model.tokenize
    for word in compress(chunks, is_plain):
        tokens = tokenize(
            spell(word).encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        ids += [token.id for token in tokens]
        counts.append(len(tokens))
    for batch in batched(compress(chunks, ~is_plain), _CHUNKS_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        counts += np.bincount(encoding.word_ids, minlength=len(batch)).tolist()
    offsets = lengths_to_offsets(counts)
    inverse_order = np.argsort(np.argsort(~is_plain, kind="stable"))
    lengths = np.diff(offsets)[inverse_order]
    return np.array(ids, np.int32)[
        concat_ranges(offsets[inverse_order], lengths)
    ], lengths_to_offsets(lengths)


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return pa.array(
        [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings], pa.binary()
    )


@lru_cache(maxsize=1)
def _memory(_vocabulary_digest: bytes) -> ChunkCache:
    return ChunkCache()


def _build_tokenizer_kernel(tokenizer_json: bytes, end_id: int | None) -> Kernel:
    """Build a per-task tokenizer kernel. Workers retain only a small cache of frequent words between tasks."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    normalize_word = _get_word_normalizer(tokenizer)
    cache = _memory(hashlib.sha256(tokenizer_json).digest())
    chunked_encoder = normalize_word and ChunkedEncoder(
        partial(_encode_chunks, tokenizer, normalize_word), cache
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = (
            binary_array(*chunked_encoder.encode(texts))
            if chunked_encoder
            else _encode_full_texts(tokenizer, texts)
        )
        return (
            ids
            if end_id is None
            else pc.binary_join_element_wise(ids, token_id_to_bytes(end_id), b"")
        )

    return encode


def token_id_to_bytes(token_id: int) -> bytes:
    """Serialize a token id as a little-endian 32-bit integer."""
    return token_id.to_bytes(BYTES_PER_ID, "little")


def make_tokenizer_factory(
    tokenizer_path: str, end_id: int | None = None
) -> Callable[[], Kernel]:
    """Return a factory for the per-task :func:`token_ids` kernel. ``end_id``, if given, is appended to each text."""
    tokenizer_broadcast = SparkSession.active().sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )
    return lambda: _build_tokenizer_kernel(tokenizer_broadcast.value, end_id)


def token_ids(text: ColumnLike, tokenizer_path: str) -> Column:
    """Encode the full text as packed little-endian 32-bit token ids. Null or empty text produces no ids.

    No special tokens are added, and special token strings in the input are encoded as ordinary text. The tokenizer
    file does not need to exist on the executors.
    """
    return apply_arrow_kernel(
        empty_if_null(text),
        make_tokenizer_factory(tokenizer_path),
        "binary",
        TEXT_BATCH_BYTES,
    )
