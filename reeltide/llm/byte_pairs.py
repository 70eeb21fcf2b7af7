"""Byte-level BPE encoding and decoding of text columns using a table of token ranks."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce

from reeltide.functions.columns import ColumnLike, as_column
from reeltide.llm.batches import (
    Kernel,
    binary_array,
    get_bytes_and_offsets,
    apply_arrow_kernel,
    get_offsets,
    concat_ranges,
    lengths_to_offsets,
)
from reeltide.llm.chunks import SPLIT_PATTERN, TEXT_BATCH_BYTES, ChunkedEncoder
from reeltide.llm.corpus import empty_if_null
from reeltide.llm.merging import (
    MAX_WIDTH,
    NO_TOKEN,
    PairTable,
    merge_long_piece,
    merge_pieces,
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)


class BytePairCodec:
    """BPE codec for a vocabulary in which each token's id is also its merge rank. Special tokens are not supported.

    Each row is processed independently and without truncation, so there is no shuffle and identical texts get identical
    ids. Only the vocabulary is broadcast. ``encode`` and ``decode`` return plain column expressions that reference only
    their input, so they cannot collide with other column names, and they produce no rows for an empty table.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._of_byte = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(ranks)

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, text: ColumnLike) -> Column:
        """Encode text to token ids, or an empty array for null or empty text. On rank ties the leftmost pair merges first."""
        codec_bc = SparkSession.active().sparkContext.broadcast(self)

        def create_kernel() -> Kernel:
            encoder = ChunkedEncoder(codec_bc.value.encode_chunks)

            def encode_texts(texts: pa.Array) -> pa.Array:
                ids, offsets = encoder.encode(texts)
                return pa.ListArray.from_arrays(offsets, ids)

            return encode_texts

        return apply_arrow_kernel(
            empty_if_null(text), create_kernel, "array<int>", TEXT_BATCH_BYTES
        )

    def decode(self, ids: ColumnLike) -> Column:
        """Decode token ids to bytes. Null arrays, null ids and unknown ids decode to empty bytes."""
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        unknown_id = max(id_to_token) + 1
        tokens = pa.array(
            [id_to_token.get(rank, b"") for rank in range(unknown_id + 1)],
            pa.large_binary(),
        )
        tokens_bc = SparkSession.active().sparkContext.broadcast(tokens)

        def decode_lists(id_lists: pa.Array) -> pa.Array:
            flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            offsets = get_offsets(id_lists)
            data, token_offsets = get_bytes_and_offsets(
                tokens_bc.value.take(np.minimum(flat_ids.view(np.uint32), unknown_id))
            )
            return binary_array(data, token_offsets[offsets - offsets[0]])

        return apply_arrow_kernel(
            coalesce(as_column(ids).try_cast("array<int>"), array()),
            lambda: decode_lists,
            "binary",
        )

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-chunk offsets, encoding each split pattern match separately."""
        matches = list(map(_SPLIT_REGEX.findall, chunks))
        pieces = [
            piece.encode() for chunk_matches in matches for piece in chunk_matches
        ]
        ids, offsets = merge_pieces(*self._unmerged(pieces), self._pairs)
        return ids, offsets[lengths_to_offsets(list(map(len, matches)))]

    def _unmerged(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial token ids and offsets for merging: one token per byte, with two exceptions.

        A piece already in the vocabulary maps directly to its token, even if no merge sequence produces it. A piece
        longer than ``MAX_WIDTH`` does not fit the merge matrix, so it is merged here instead.
        """
        data, offsets = get_bytes_and_offsets(pa.array(pieces, pa.large_binary()))
        tokens = self._of_byte[data]
        lengths = np.diff(offsets)
        piece_ids = np.array(
            [self._ranks.get(piece, NO_TOKEN) for piece in pieces], np.int32
        )
        is_token = piece_ids != NO_TOKEN
        tokens[offsets[:-1][is_token]], lengths[is_token] = piece_ids[is_token], 1
        for i in np.flatnonzero(lengths > MAX_WIDTH):
            merged = merge_long_piece(pieces[i], self._ranks)
            tokens[offsets[i] :][: len(merged)], lengths[i] = merged, len(merged)
        return tokens[concat_ranges(offsets[:-1], lengths)], lengths_to_offsets(lengths)
