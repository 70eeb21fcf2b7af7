"""Simple-8b coding of unsigned 32-bit ids (Anh and Moffat, "Index compression using 64-bit words", 2010), with escapes.

The top 4 bits of each word are a selector that sets how many slots share the other 60 bits. A slot of all ones (32 ones
in the widest slot) is an escape: its id is the next entry in a separate list, so an outlier does not widen neighbouring
slots. Words never span blocks and all block offsets are stored, so blocks are encoded in one vectorised pass and can be
decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reeltide.llm.batches import lengths_to_offsets

IDS_PER_BLOCK = 480

# Slot count and bit width for each selector. The first two selectors encode runs of zeros.
SLOT_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SLOT_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_SLOT_MASKS = ((1 << SLOT_BITS) - 1).astype(np.uint32)
_INVALID_COST = np.uint16(0xFFFF)


class EncodedIds(NamedTuple):
    """Packed words, escaped ids, and the ``offsets`` into both for each block, followed by the end offsets."""

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray


def _window_sums(flags: np.ndarray, window_size: int) -> np.ndarray:
    """Count the set flags in each sliding window of ``window_size``, using recursive doubling."""
    if window_size == 1:
        return flags
    half_sums = _window_sums(flags, window_size // 2)
    sums = half_sums[: -(window_size // 2)] + half_sums[window_size // 2 :]
    return sums[:-1] + flags[window_size - 1 :] if window_size % 2 else sums


def _best_selectors(ids: np.ndarray, escape_bits: int) -> np.ndarray:
    """Choose the selector with the fewest bits per id, including escapes, for a word starting at each position."""
    min_costs = np.full(len(ids), _INVALID_COST)
    for selector, (count, bits) in enumerate(
        zip(SLOT_COUNTS.tolist(), SLOT_BITS.tolist(), strict=True)
    ):
        overflow_counts = _window_sums(
            (ids >= max((1 << bits) - 1, 1)).view(np.uint8), count
        )
        # Costs are in units of 1/32 bit. The selector is packed into the low 4 bits, so the min also gives the argmin.
        base_cost, escape_cost = (
            np.uint16(round(32 * n_bits / count) << 4) for n_bits in (64, escape_bits)
        )
        costs = np.full(len(ids), base_cost + selector)
        costs[: len(overflow_counts)] += (
            overflow_counts * escape_cost
            if bits
            else (overflow_counts > 0) * np.uint16(0xF000)
        )
        costs.reshape(-1, IDS_PER_BLOCK)[:, IDS_PER_BLOCK - count + 1 :] = _INVALID_COST
        np.minimum(min_costs, costs, out=min_costs)
    return (min_costs & 15).astype(np.uint8)


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Find the start position of every word, advancing through all blocks in lockstep one word at a time."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOT_COUNTS[selectors[positions]]
        positions = positions[positions % IDS_PER_BLOCK > 0]
    return np.flatnonzero(is_start)


def _slot_shifts_and_masks(selectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit shift and bit mask of every slot in the words with the given selectors."""
    counts = SLOT_COUNTS[selectors]
    word_offsets = np.repeat(lengths_to_offsets(counts)[:-1].astype(np.uint8), counts)
    # A word has fewer than 256 slots, so the indices within each word are correct despite uint8 wraparound.
    slot_indices = (
        np.arange(len(word_offsets), dtype=np.uint32).astype(np.uint8) - word_offsets
    )
    return slot_indices * np.repeat(
        SLOT_BITS[selectors].astype(np.uint8), counts
    ), np.repeat(_SLOT_MASKS[selectors], counts)


def encode(ids: np.ndarray) -> EncodedIds:
    """Bit-pack the ids. The last block is zero-padded, so the caller must store the id count separately."""
    ids = np.concatenate(
        [
            ids.astype(np.uint32, copy=False),
            np.zeros(-len(ids) % IDS_PER_BLOCK, np.uint32),
        ]
    )
    escape_dtype = np.dtype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")
    selectors = _best_selectors(ids.astype(escape_dtype), 8 * escape_dtype.itemsize)
    starts = _word_starts(selectors)
    shifts, masks = _slot_shifts_and_masks(selectors[starts])
    slots = np.left_shift(np.minimum(ids, masks), shifts, dtype=np.uint64)
    words = (
        np.bitwise_or.reduceat(slots, starts)
        | selectors[starts].astype(np.uint64) << 60
    )
    escape_positions = np.flatnonzero((ids >= masks) & (ids > 0))
    block_bounds = np.arange(0, len(ids) + 1, IDS_PER_BLOCK)
    offsets = np.column_stack(
        [
            np.searchsorted(starts, block_bounds),
            np.searchsorted(escape_positions, block_bounds),
        ]
    )
    return EncodedIds(
        words, ids[escape_positions].astype(escape_dtype), offsets.astype("<u4")
    )


def decode(encoded: EncodedIds, start: int, stop: int) -> np.ndarray:
    """Decode the ids in ``[start, stop)``, reading only the blocks that contain them."""
    first_block, offset_in_block = divmod(start, IDS_PER_BLOCK)
    word_slice, escape_slice = map(
        slice, encoded.offsets[first_block], encoded.offsets[-(-stop // IDS_PER_BLOCK)]
    )
    words = encoded.words[word_slice]
    selectors = (words >> 60).view(np.int64)
    (shifts, masks), slots = _slot_shifts_and_masks(selectors), np.repeat(
        words, SLOT_COUNTS[selectors]
    )
    ids = np.right_shift(slots, shifts, out=slots).astype("<u4") & masks
    ids[np.flatnonzero((ids == masks) & (ids > 0))] = encoded.escapes[escape_slice]
    return ids[offset_in_block : offset_in_block + stop - start]
