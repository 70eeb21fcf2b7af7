"""Find similar pairs of shingle sets using MinHash LSH banding, Bayesian pruning and exact Jaccard verification.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). The MinHash values of a candidate pair are compared
incrementally. After each step, the pair is pruned if the posterior probability that it meets the threshold is below
a tolerance. The remaining pairs are verified against their shingle sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np

from reeltide.llm.batches import concat_ranges, lengths_to_offsets
from reeltide.llm.words import Words, mix64

_BITMAP_BATCH_WORDS = 1 << 20


def posterior_above_threshold(threshold: float, n_compared: int) -> np.ndarray:
    """Return the posterior probability that the similarity is at least ``threshold``, indexed by match count.

    Under a uniform prior, ``m`` matches in ``n`` give the posterior Beta(m + 1, n - m + 1). Its upper tail equals the
    binomial CDF at ``m`` for ``n + 1`` trials with success probability ``threshold``.
    """
    trials = n_compared + 1
    successes = np.arange(n_compared + 1)
    log_binomials = np.array(
        [math.log(math.comb(trials, count)) for count in successes]
    )
    return np.cumsum(
        np.exp(
            log_binomials
            + successes * math.log(threshold)
            + (trials - successes) * math.log1p(-threshold)
        )
    )


@cache
def fewest_matches(threshold: float, tolerance: float, n_compared: int) -> int:
    """Return the minimum number of matching MinHash values a pair needs to avoid being pruned."""
    return int(
        np.searchsorted(posterior_above_threshold(threshold, n_compared), tolerance)
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their ``shingle_words``-grams have Jaccard similarity >= ``threshold``.

    ``tolerance`` is the posterior probability below which a pair is pruned. It also determines the number of bands:
    just enough that a pair exactly at the threshold shares no bucket with at most this probability.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    values_per_step: int = 32

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold < 1
            or not 0 < self.tolerance < 1
        ):
            raise ValueError(
                "a shingle needs a word, and threshold and tolerance lie strictly between 0 and 1"
            )

    @cached_property
    def band_size(self) -> int:
        """MinHash values per band, chosen so that a pair at the threshold collides in about 25% of bands."""
        return min(max(round(math.log(0.25, self.threshold)), 1), 32)

    @cached_property
    def n_bands(self) -> int:
        """The number of LSH bands, which is also the number of buckets per text."""
        return math.ceil(math.log(self.tolerance, 1 - self.threshold**self.band_size))

    def shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened shingle hashes and per-text offsets. A short, non-empty text yields a single shingle."""
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        lengths = np.repeat(np.minimum(words.counts, self.shingle_words), counts)
        return words.sequence_hashes(
            concat_ranges(words.bounds[:-1], counts), lengths
        ), lengths_to_offsets(counts)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one MinHash signature per text. Every text must have at least one shingle."""
        multipliers = (
            mix64(
                np.arange(1, self.n_bands * self.band_size + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        hashes32 = shingles.astype(np.uint32) | 1
        permuted = np.empty_like(hashes32)
        minima = [
            np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), offsets[:-1]
            )
            for multiplier in multipliers
        ]
        return np.stack(minima, axis=1)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH band hashes per text."""
        keys = mix64(np.arange(1, self.n_bands + 1, dtype=np.uint64))
        for values in np.split(signatures, self.band_size, axis=1):
            keys = mix64(keys + values)
        return keys.view(np.int64)

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the candidate pairs, given as rows of two text indices, that pass every Bayesian pruning step."""
        matches = np.zeros(len(pairs), np.int64)
        n_values = signatures.shape[1]
        for start, end in pairwise(
            [*range(0, n_values, self.values_per_step), n_values]
        ):
            values = signatures[:, start:end]
            matches += np.count_nonzero(
                values[pairs[:, 0]] == values[pairs[:, 1]], axis=1
            )
            is_candidate = matches >= fewest_matches(
                self.threshold, self.tolerance, end
            )
            pairs = pairs[is_candidate]
            matches = matches[is_candidate]
        return pairs

    def verify(
        self, shingles: np.ndarray, sizes: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the pairs that meet the exact Jaccard threshold, given the flattened shingle sets and their sizes."""
        n_common = _count_common_shingles(shingles, sizes, pairs)
        return pairs[n_common / (sizes[pairs].sum(axis=1) - n_common) >= self.threshold]


def _count_common_shingles(
    shingles: np.ndarray, sizes: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return each pair's intersection size, using bitmaps with one bit per shingle found in multiple paired texts."""
    text_ids = np.repeat(np.arange(len(sizes)), sizes)
    is_paired = np.bincount(pairs.ravel(), minlength=len(sizes))[text_ids] > 0
    _, shingle_ids, doc_freqs = np.unique(
        shingles[is_paired], return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    bits = lengths_to_offsets(doc_freqs > 1)[shingle_ids[is_shared]]
    bitmaps = np.zeros((len(sizes), bits.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps,
        (text_ids[is_paired][is_shared], bits >> 6),
        np.uint64(1) << (bits & 63).view(np.uint64),
    )
    batches = np.array_split(
        pairs, len(pairs) * bitmaps.shape[1] // _BITMAP_BATCH_WORDS + 1
    )
    counts = [
        np.bitwise_count(bitmaps[batch[:, 0]] & bitmaps[batch[:, 1]]).sum(
            axis=1, dtype=np.int64
        )
        for batch in batches
    ]
    return np.concatenate(counts)
