"""Plan which piece sizes to pack into the same window, using only the size histogram.

Implements non-negative least-squares histogram packing (Krell et al., 2021). It enumerates all combinations of up to
three sizes that fill a window exactly, then solves for the repeat counts that best reproduce the histogram. The
counts are rounded and the remaining pieces are packed greedily. The cost does not depend on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9
_STEPS_PER_SIZE = 30


class PackingStrategy(NamedTuple):
    """The number of pieces of each size in a window, and the number of windows packed this way."""

    pieces: Mapping[int, int]
    repeats: int


def enumerate_exact_fills(capacity: int) -> np.ndarray:
    """Return every descending triple of sizes that sums to the capacity. Size 0 marks an unused slot."""
    smallest, middle = np.triu_indices(capacity // 2 + 1)
    triples = np.column_stack([capacity - middle - smallest, middle, smallest])
    return triples[triples[:, 0] >= middle]


def solve_repeat_counts(fills: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the repeat count of each fill that best fits the histogram, by non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. It selects no more fills than there are sizes, so the rounding error is
    small. The inverse Gram matrix of the selected fills is updated incrementally as fills are added and removed.
    """
    is_piece = np.arange(len(histogram)) > 0
    target = histogram * is_piece.astype(float)

    def count_pieces(fill_ids: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                fills[fill_ids].ravel(), np.repeat(repeats, fills.shape[1]), len(target)
            )
            * is_piece
        )

    selected, repeats, gram_inv = np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0))
    for _ in range(_STEPS_PER_SIZE * len(target)):
        residual = target - count_pieces(selected, repeats)
        gains = sum(residual[sizes] for sizes in fills.T)
        best = gains.argmax(keepdims=True)
        column = count_pieces(best, np.ones(1))
        inner_products = column[fills[selected]].sum(axis=1)
        direction = np.append(gram_inv @ inner_products, -1)
        schur_complement = column @ column - inner_products @ direction[:-1]
        if gains[best] <= _EPSILON * target.max() or schur_complement <= _EPSILON:
            break
        selected, repeats = np.append(selected, best), np.append(repeats, 0)
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )

        while (
            (unconstrained := gram_inv @ target[fills[selected]].sum(axis=1)) < 0
        ).any():
            step_sizes = np.divide(
                repeats,
                repeats - unconstrained,
                out=np.full(len(selected), np.inf),
                where=unconstrained < 0,
            )
            leaving = step_sizes.argmin()
            repeats = np.delete(
                np.maximum(
                    repeats + step_sizes[leaving] * (unconstrained - repeats), 0
                ),
                leaving,
            )
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            selected = np.delete(selected, leaving)
            gram_inv = np.delete(np.delete(gram_inv, leaving, 0), leaving, 1)
        repeats = unconstrained
    return np.bincount(selected, repeats, len(fills))


def _allocate_pieces(
    remaining: np.ndarray, piece_counts: Mapping[int, int], max_repeats: int
) -> PackingStrategy:
    """Allocate pieces to as many windows as possible, up to ``max_repeats``, decrementing ``remaining`` in place."""
    repeats = min(
        max_repeats,
        *(int(remaining[size]) // count for size, count in piece_counts.items()),
    )
    for size, count in piece_counts.items():
        remaining[size] -= repeats * count
    return PackingStrategy(piece_counts, repeats)


def _pack_greedily(remaining: np.ndarray) -> Iterator[PackingStrategy]:
    """Pack all remaining pieces by always adding the largest size that fits, with no limit on pieces per window."""
    while len(sizes := np.flatnonzero(remaining)):
        piece_counts = {}
        free_space = len(remaining) - 1
        size = len(remaining)
        while n_fitting := np.searchsorted(
            sizes, min(free_space, size - 1), side="right"
        ):
            size = int(sizes[n_fitting - 1])
            piece_counts[size] = min(free_space // size, int(remaining[size]))
            free_space -= size * piece_counts[size]
        yield _allocate_pieces(remaining, piece_counts, int(remaining.max()))


def plan_windows(histogram: np.ndarray) -> list[PackingStrategy]:
    """Return strategies that pack each piece once. ``histogram[size]`` counts pieces; its last size fills a window."""
    fills = enumerate_exact_fills(len(histogram) - 1)
    remaining = histogram.copy()
    remaining[0] = 0
    repeats = np.rint(solve_repeat_counts(fills, histogram)).astype(np.int64)
    selected = np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]
    strategies = [
        _allocate_pieces(
            remaining, Counter(filter(None, fills[fill].tolist())), int(repeats[fill])
        )
        for fill in selected
    ]
    return [strategy for strategy in strategies if strategy.repeats] + list(
        _pack_greedily(remaining)
    )
