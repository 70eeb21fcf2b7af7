"""Deduplicate and cache text chunks so that each distinct word is tokenised once rather than at every occurrence.

Byte-level BPE never merges across matches of the split pattern. Texts can therefore be split, using only their raw
bytes, at positions where the pattern is guaranteed to split, and the resulting chunks can be encoded independently.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltide.llm.batches import binary_array, get_bytes_and_offsets

# The pre-tokenisation regex that the public byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger slices contain more duplicate words, so they need fewer cache lookups overall.
TEXT_BATCH_BYTES = 4 << 20
# Cache size limit. Frequent words appear early, so a full cache stops accepting entries instead of evicting.
_CACHE_MAX_BYTES = 16 << 20

EncodeChunks = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find guaranteed splits: between an ASCII letter and an ASCII non-letter, and before the end of a whitespace run."""
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # Every non-ASCII whitespace character has the UTF-8 lead byte C2, E1, E2 or E3.
    is_non_whitespace = (
        (data > ord(" ")) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split[:-2] |= (
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    ) & is_non_whitespace[1:]
    is_split[offsets] = True
    return np.flatnonzero(is_split)


class ChunkCache:
    """Size-bounded cache of chunks and their token ids for a single vocabulary, stored as two Arrow arrays."""

    def __init__(self) -> None:
        self._chunks = self._ids = pa.array([], pa.binary())

    def look_up(self, chunks: pa.Array, encode_chunks: EncodeChunks) -> pa.Array:
        """Return the token ids for each of ``chunks``, which must be distinct. Only cache misses are encoded."""
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(misses))
        ids, offsets = encode_chunks(
            [
                chunk.decode(errors="replace")
                for chunk in misses.to_numpy(zero_copy_only=False)
            ]
        )
        encoded = pa.concat_arrays(
            [self._ids, binary_array(ids.astype("<i4"), offsets)]
        )
        if self._chunks.nbytes + misses.nbytes + encoded.nbytes <= _CACHE_MAX_BYTES:
            self._chunks, self._ids = pa.concat_arrays([self._chunks, misses]), encoded
        return encoded.take(cache_indices).cast(pa.large_binary())


class ChunkedEncoder:
    """Encodes texts in cached chunks. ``encode_chunks`` must return concatenated token ids and per-chunk offsets."""

    def __init__(self, encode_chunks: EncodeChunks, cache: ChunkCache | None = None):
        self._encode_chunks = encode_chunks
        self._memory = cache or ChunkCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of the texts within them."""
        data, offsets = get_bytes_and_offsets(texts)
        split_points = _find_safe_split_points(data, offsets)
        chunks = binary_array(data, split_points).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._memory.look_up(chunks.dictionary, self._encode_chunks).take(
                chunks.indices
            )
        )
        return ids.view("<i4"), id_offsets[np.searchsorted(split_points, offsets)] // 4
