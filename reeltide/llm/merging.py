"""Vectorised byte-pair encoding (BPE) merges, applied to batches of pieces in rounds over padded matrices."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping

import numpy as np

from reeltide.llm.batches import concat_ranges, lengths_to_offsets

# Sentinel used both as matrix padding and as the rank of a pair that is not in the vocabulary.
NO_TOKEN = np.iinfo(np.int32).max
# The number of rounds grows with row width, so the rare longer pieces use an equivalent heap-based merge instead.
MAX_WIDTH = 1024

_EMPTY_SLOT = -1
# 2 ** 64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """A linear-probing hash table that maps a pair of adjacent tokens to their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        entries = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged = np.array(entries, np.int64).reshape(-1, 2).T
        self._bits = (4 * len(keys) + 1).bit_length()
        self._keys, self._merged = np.full(1 << self._bits, _EMPTY_SLOT), np.full(
            1 << self._bits, NO_TOKEN, np.int32
        )
        slots = self._home(keys)
        while len(keys):
            is_free = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * _HASH_MULTIPLIER >> 64 - self._bits).view(
            np.int64
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or :data:`NO_TOKEN` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            probed_keys = self._keys[slots[pending]]
            pending = pending[
                (probed_keys != keys[pending]) & (probed_keys != _EMPTY_SLOT)
            ]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)


def _merge_rows(
    tokens: np.ndarray, pair_table: PairTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly merge the leftmost lowest-rank pair in each row, yielding row indices and tokens as rows finish.

    Every row must start and end with padding, so that each merge has a neighbour on both sides.
    """
    row_ids, ranks = np.arange(len(tokens)), pair_table.ranks(
        tokens[:, :-1], tokens[:, 1:]
    )
    while len(row_ids):
        merge_pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(merge_pos)), merge_pos]
        active = merged != NO_TOKEN
        yield row_ids[~active], tokens[~active]
        row_ids, tokens, ranks, merge_pos, merged = (
            values[active] for values in (row_ids, tokens, ranks, merge_pos, merged)
        )

        rows = np.arange(len(merge_pos))
        prefix_mask = np.arange(ranks.shape[1]) <= merge_pos[:, None]
        tokens = np.where(prefix_mask, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        tokens[rows, merge_pos] = merged
        ranks[rows, merge_pos - 1] = pair_table.ranks(
            tokens[rows, merge_pos - 1], merged
        )
        ranks[rows, merge_pos] = pair_table.ranks(merged, tokens[rows, merge_pos + 1])


def merge_pieces(
    tokens: np.ndarray, offsets: np.ndarray, pair_table: PairTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all possible BPE merges to each piece. Pieces are bucketed by length, rounded up to a power of two."""
    lengths = np.diff(offsets)
    widths = 1 << np.frexp(lengths - 1)[1]
    merged = np.full(len(tokens), NO_TOKEN, np.int32)
    counts = np.zeros(len(lengths), np.int64)
    for width in np.unique(widths):
        bucket = np.flatnonzero(widths == width)
        matrix = np.full((len(bucket), width + 2), NO_TOKEN, np.int32)
        matrix[:, 1:-1][np.arange(width) < lengths[bucket, None]] = tokens[
            concat_ranges(offsets[bucket], lengths[bucket])
        ]
        for row_ids, rows in _merge_rows(matrix, pair_table):
            piece_ids = bucket[row_ids]
            is_token = rows != NO_TOKEN
            counts[piece_ids] = is_token.sum(axis=1)
            merged[concat_ranges(offsets[piece_ids], counts[piece_ids])] = rows[
                is_token
            ]
    return merged[merged != NO_TOKEN], lengths_to_offsets(counts)


def merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same merges as :func:`merge_pieces` to a single piece, using a heap for near-linear time."""
    end_by_start = {start: start + 1 for start in range(len(piece))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int | None, end: int | None) -> None:
        if (
            start is not None
            and end is not None
            and (rank := ranks.get(piece[start:end])) is not None
        ):
            heapq.heappush(heap, (rank, start, end))

    for start in range(len(piece) - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_by_start.get(start)
        if end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start_by_end.get(start), end)
            push_candidate(start, end_by_start.get(end))
    return [ranks[piece[start:end]] for start, end in end_by_start.items()]
