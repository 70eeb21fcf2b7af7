"""Relative Lempel-Ziv parsing of word sequences: split texts into blocks and factorise blocks against each other."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reeltide.llm.words import Words

# Caps the block size, even for highly repetitive texts.
MAX_WINDOWS_PER_BLOCK = 64


class Blocks(NamedTuple):
    """Overlapping word spans, where every window is contained in a block with the same anchor hash."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


class Parse(NamedTuple):
    """LZ factors, which copy ``lengths`` words from ``sources`` to ``starts``, and literals (uncovered windows)."""

    starts: np.ndarray
    lengths: np.ndarray
    sources: np.ndarray
    literals: np.ndarray


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def split_into_blocks(words: Words, window: int) -> Blocks:
    """Group consecutive windows by anchor (minimizer): the minimum hash of their n-grams of a third of the window size.

    Identical windows have the same anchor at any position, so a block can only copy from blocks with the same anchor.
    """
    ngram_size = max(window // 3, 1)
    ngram_hashes = words.sequence_hashes(
        np.arange(words.bounds[-1] - ngram_size + 1), ngram_size
    )
    starts = words.window_starts(window)
    anchors = _sliding_window_min(ngram_hashes, window - ngram_size + 1)[starts]
    is_run_start = starts == words.bounds[words.owners[starts]]
    is_run_start[1:] |= anchors[1:] != anchors[:-1]
    offset_in_run = starts - np.maximum.accumulate(np.where(is_run_start, starts, 0))
    first_windows = np.flatnonzero(offset_in_run % MAX_WINDOWS_PER_BLOCK == 0)
    return Blocks(
        starts[first_windows],
        np.diff(first_windows, append=len(starts)) + window - 1,
        anchors[first_windows],
    )


def _match_lengths(
    words: Words, targets: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    """Return the common prefix length, in words, of each target and its source, without crossing block boundaries."""
    ends = words.bounds[1:]
    max_lengths = np.minimum(
        ends[words.owners[targets]] - targets, ends[words.owners[sources]] - sources
    )
    steps = np.arange(max_lengths.max(initial=0) + 1)
    lookahead = [
        words.hashes.take(positions[:, None] + steps, mode="clip")
        for positions in (targets, sources)
    ]
    return np.argmin(
        (lookahead[0] == lookahead[1]) & (steps < max_lengths[:, None]), axis=1
    )


def factorise(blocks: Words, block_order: np.ndarray, window: int) -> Parse:
    """Parse all blocks in lockstep, each greedily from left to right against all blocks with a lower ``block_order``.

    Blocks are indexed by window hash. Each block looks up the window at its cursor and extends a hit word by word
    into a factor. A plain greedy parse would resume after the factor and miss matches that straddle its end, so
    parsing resumes at the first window that crosses that boundary.
    """
    positions = blocks.window_starts(window)
    positions = positions[
        np.argsort(block_order[blocks.owners[positions]], kind="stable")
    ]
    seed_hashes, first_indices = np.unique(
        blocks.sequence_hashes(positions, window), return_index=True
    )

    empty = np.zeros(0, np.int64)
    partial_parses = [Parse(empty, empty, empty, empty)]
    cursors = blocks.bounds[:-1]
    last_starts = blocks.bounds[1:] - window
    while (active := cursors <= last_starts).any():
        cursors = cursors[active]
        last_starts = last_starts[active]
        sources = positions[
            first_indices[
                np.searchsorted(seed_hashes, blocks.sequence_hashes(cursors, window))
            ]
        ]
        hit = block_order[blocks.owners[sources]] < block_order[blocks.owners[cursors]]
        lengths = np.zeros(len(cursors), np.int64)
        lengths[hit] = _match_lengths(blocks, cursors[hit], sources[hit])
        is_factor = lengths >= window
        partial_parses.append(
            Parse(
                cursors[is_factor],
                lengths[is_factor],
                sources[is_factor],
                cursors[~is_factor],
            )
        )
        cursors = cursors + np.maximum(lengths - window + 1, 1)
    return Parse(*map(np.concatenate, zip(*partial_parses, strict=True)))
