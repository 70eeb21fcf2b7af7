"""Count and locate text units eight bytes at a time using 64-bit SWAR ("SIMD within a register") arithmetic.

Byte masks are stored as 64-bit words with the high bit of each matching byte set. Counting units (rank) is then a
popcount, and locating the k-th (select) is a binary search over per-word prefix sums followed by an in-word select.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reeltide.llm.batches import get_bytes_and_offsets, lengths_to_offsets


def _broadcast_byte(value: int) -> np.uint64:
    return np.uint64(0x0101010101010101 * value)


_ONES, _LOW, _TOP = map(_broadcast_byte, (0x01, 0x7F, 0x80))


def _letter_mask(words: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters. Adding ``0x80 - n`` to a 7-bit value sets the high bit iff it is >= ``n``."""
    lowercased = (words | _broadcast_byte(0x20)) & _LOW
    ge_a = lowercased + _broadcast_byte(0x80 - ord("a"))
    gt_z = lowercased + _broadcast_byte(0x7F - ord("z"))
    return ge_a & ~gt_z & ~words & _TOP


def _next_byte_mask(mask: np.ndarray) -> np.ndarray:
    shifted = mask >> 8
    shifted[:-1] |= mask[1:] << 56
    return shifted


def _character_ends(words: np.ndarray) -> np.ndarray:
    continuations = words & ~(words << 1) & _TOP
    return ~_next_byte_mask(continuations) & _TOP


def _token_ends(words: np.ndarray) -> np.ndarray:
    letters = _letter_mask(words)
    return _character_ends(words) & ~(letters & _next_byte_mask(letters))


def _line_ends(words: np.ndarray) -> np.ndarray:
    differences = words ^ _broadcast_byte(ord("\n"))
    return ~((differences & _LOW) + _LOW | differences) & _TOP


# A token is a run of ASCII letters or any other single code point. A line includes its line feed.
UNITS = {"token": _token_ends, "character": _character_ends, "line": _line_ends}


class UnitBoundaries:
    """Rank/select index of unit ends in UTF-8 texts concatenated at ``offsets``. A unit never spans two texts."""

    def __init__(self, texts: pa.Array, unit: str):
        data, self.offsets = get_bytes_and_offsets(texts)
        words = np.concatenate([data, np.zeros(8 - len(data) % 8, np.uint8)]).view(
            "<u8"
        )
        self._marks = UNITS[unit](words)
        last_bytes = self.offsets[self.offsets > 0] - 1
        np.bitwise_or.at(
            self._marks, last_bytes >> 3, 0x80 << 8 * (last_bytes & 7).view(np.uint64)
        )
        self._before_word = lengths_to_offsets(np.bitwise_count(self._marks))

    def rank(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the number of units that end before each byte offset."""
        prefix_mask = (1 << 8 * (byte_offsets & 7).view(np.uint64)) - 1
        return self._before_word[byte_offsets >> 3] + np.bitwise_count(
            self._marks[byte_offsets >> 3] & prefix_mask
        )

    def select(self, counts: np.ndarray) -> np.ndarray:
        """Return the byte offset just past the first ``n`` units, for each ``n`` in ``counts``."""
        word_idx = np.maximum(np.searchsorted(self._before_word, counts) - 1, 0)
        rank_in_word = (counts - self._before_word[word_idx]).view(np.uint64)
        byte_prefix_sums = (self._marks[word_idx] >> 7) * _ONES
        n_bytes_ge_rank = np.bitwise_count(
            (byte_prefix_sums | _TOP) - rank_in_word * _ONES & _TOP
        )
        return np.where(counts > 0, 8 * word_idx + 9 - n_bytes_ge_rank, 0)
