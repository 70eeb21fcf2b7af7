"""Suffix array construction by prefix doubling, and maximal repeat detection using the LCP array."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array (each suffix's longest common prefix length with its predecessor).

    A suffix's rank is the sorted position of the first suffix it is still tied with. Each round doubles the prefix
    length that the ranks represent, and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    ranks = np.full(size + 1, -1, np.int32)
    tied, keys = np.arange(size), symbols
    rounds = []
    while len(tied):
        sort_indices = np.argsort(keys)
        suffixes = order[tied][sort_indices]
        keys = keys[sort_indices]
        equals_previous = np.append(False, keys[1:] == keys[:-1])
        order[tied] = suffixes
        ranks = ranks.copy()
        ranks[suffixes] = np.maximum.accumulate(np.where(equals_previous, 0, tied))
        width = 1 << len(rounds)
        rounds.append((width, ranks, tied[equals_previous].astype(np.int32)))
        tied = tied[equals_previous | np.append(equals_previous[1:], False)]
        keys = (
            ranks[order[tied]].astype(np.int64) * (size + 1)
            + ranks[order[tied] + width]
        )

    lcp = np.zeros(size, np.int64)
    for width, ranks, positions in reversed(rounds):
        matched_lengths = lcp[positions]
        lcp[positions] += width * (
            ranks[order[positions - 1] + matched_lengths]
            == ranks[order[positions] + matched_lengths]
        )
    return order, lcp


def maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted starts and the lengths of repeated substrings that are not contained in a longer repeat.

    Adjacent suffixes with a common prefix form an LCP interval. The depth of the innermost interval around a suffix is
    the length of the longest repeat starting there. That repeat is maximal unless the repeat starting one symbol
    earlier is longer and therefore contains it.
    """
    order, lcp = suffix_array(symbols)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[order] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths >= min_length) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def merge_overlapping_repeats(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping :func:`maximal_repeats`. No repeat contains another, so their ends are also sorted."""
    ends = starts + lengths
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= ends[:-1]
    return (
        starts[is_group_start],
        ends[np.roll(is_group_start, -1)] - starts[is_group_start],
    )
