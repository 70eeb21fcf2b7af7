"""Split batches of texts into words and hash words and word sequences, vectorized with NumPy."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from reeltide.llm.batches import (
    get_bytes_and_offsets,
    concat_ranges,
    lengths_to_offsets,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(_FIRST_MIX)
    values = (values ^ values >> 27) * np.uint64(_SECOND_MIX)
    return values ^ values >> 31


class Words:
    """The flattened words of a batch of texts. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self._data, offsets = get_bytes_and_offsets(texts)
        in_word = np.zeros(len(self._data) + 2, bool)
        in_word[1:-1] = (self._data != ord(" ")) & (
            (self._data < ord("\t")) | (self._data > ord("\r"))
        )
        is_start = in_word[1:] & ~in_word[:-1]
        is_end = in_word[:-1] & ~in_word[1:]
        is_start[offsets], is_end[offsets] = in_word[offsets + 1], in_word[offsets]
        self._starts = np.flatnonzero(is_start)
        self._ends = np.flatnonzero(is_end)
        self.bounds = np.searchsorted(self._starts, offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.concatenate([self._data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self._data), "<u8", padded, strides=(1,))
        n_blocks = (self._ends - self._starts + 7) >> 3
        block_offsets = np.repeat(self._starts, n_blocks) + 8 * concat_ranges(
            0, n_blocks
        )
        remaining_bytes = np.repeat(self._ends, n_blocks) - block_offsets
        block_hashes = mix64(
            uint64_view[block_offsets] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        )
        positional_hashes = mix64(
            block_hashes + remaining_bytes.view(np.uint64) * np.uint64(_GOLDEN)
        )
        return np.diff(
            np.cumulative_sum(positional_hashes, include_initial=True)[
                lengths_to_offsets(n_blocks)
            ]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverses = (
            np.cumprod(np.full(len(self.hashes) + 1, base, np.uint64))
            for base in (_GOLDEN, pow(_GOLDEN, -1, 1 << 64))
        )
        return (
            np.cumulative_sum(self.hashes * powers[:-1], include_initial=True),
            inverses,
        )

    def sequence_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a position-independent 64-bit rolling hash of each word sequence."""
        prefix_sums, inverses = self._polynomial
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of ``length`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))
