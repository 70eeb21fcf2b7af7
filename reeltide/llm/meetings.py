"""Executor-side kernels of the Jaccard join: sketch texts and compare tiles. Every text needs at least one word."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from reeltide.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    apply_arrow_kernel,
    lengths_to_offsets,
    struct_array,
)
from reeltide.llm.corpus import DOCUMENT_KEY
from reeltide.llm.minhash import SimilarityConfig
from reeltide.llm.words import Words

DOCUMENT_KEY_SCHEMA = "struct<doc_id: bigint, variant: int>"

# When sizing tiles, a text's weight is its shingle count divided by this value, with a minimum of 1.
_SHINGLES_PER_TEXT = 1000


def _compute_lsh_buckets(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    shingles, offsets = similarity.shingles(Words(texts))
    buckets = similarity.buckets(similarity.signatures(shingles, offsets))
    bucket_lists = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * similarity.n_bands, buckets.ravel()
    )
    return struct_array(
        weight=np.maximum(np.diff(offsets) / _SHINGLES_PER_TEXT, 1),
        buckets=bucket_lists,
    )


def _shingle_sets(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    shingles, offsets = similarity.shingles(Words(texts))
    sets = [
        np.unique(shingles[start:end], return_counts=True)[0]
        for start, end in pairwise(offsets)
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, sets))), np.concatenate(sets).view(np.int64)
    )


def _compute_signatures_and_shingles(
    texts: pa.Array, similarity: SimilarityConfig
) -> pa.Array:
    sets = _shingle_sets(texts, similarity)
    shingles = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy()
    signatures = similarity.signatures(shingles, offsets)
    return struct_array(
        signature=binary_array(
            signatures.ravel(), np.arange(len(texts) + 1) * signatures.shape[1]
        ),
        shingles=binary_array(shingles, offsets),
    )


def sketch(text: Column, similarity: SimilarityConfig) -> Column:
    """Return a text's MinHash LSH ``buckets`` and its ``weight`` for tile sizing."""
    return apply_arrow_kernel(
        text,
        lambda: partial(_compute_lsh_buckets, similarity=similarity),
        "weight double, buckets array<bigint>",
    )


def shingle_set(text: Column, similarity: SimilarityConfig) -> Column:
    """Return the hashes of a text's distinct shingles."""
    return apply_arrow_kernel(
        text, lambda: partial(_shingle_sets, similarity=similarity), "array<bigint>"
    )


def description(text: Column, similarity: SimilarityConfig) -> Column:
    """Return a text's MinHash ``signature`` and distinct ``shingles``, as required by :func:`meet`."""
    return apply_arrow_kernel(
        text,
        lambda: partial(_compute_signatures_and_shingles, similarity=similarity),
        "signature binary, shingles binary",
    )


def _find_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(edges):
        np.minimum.at(roots, np.maximum(*edges.T), np.minimum(*edges.T))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return roots


def meet(tile_rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Match near-duplicates within one tile or between two tiles. Return ``doc, root, n_links`` per matched text."""
    signatures = (
        get_bytes_and_offsets(tile_rows["signature"].combine_chunks())[0]
        .view(np.uint32)
        .reshape(len(tile_rows), -1)
    )
    shingles, offsets = get_bytes_and_offsets(tile_rows["shingles"].combine_chunks())
    tiles = tile_rows["tile"].to_numpy()
    left, right = (
        np.flatnonzero(tiles == tile_rows[side][0].as_py())
        for side in ("low_tile", "high_tile")
    )

    is_candidate = np.zeros((len(left), len(right)), bool)
    for band in similarity.buckets(signatures).T:
        is_candidate |= band[left, None] == band[right]
    pair_indices = np.nonzero(
        np.triu(is_candidate, 1) if np.array_equal(left, right) else is_candidate
    )
    candidate_pairs = similarity.prune(
        signatures, np.column_stack([left[pair_indices[0]], right[pair_indices[1]]])
    )
    edges = similarity.verify(
        shingles.view(np.uint64), np.diff(offsets) // 8, candidate_pairs
    )

    n_links = np.zeros(len(tile_rows), np.int64)
    np.add.at(
        n_links, edges.ravel(), tile_rows["n_copies"].to_numpy()[edges[:, ::-1].ravel()]
    )
    matched = np.flatnonzero(n_links)
    doc_keys = struct_array(
        **{name: tile_rows[name].to_numpy() for name in DOCUMENT_KEY}
    )
    roots = _find_component_roots(len(tile_rows), edges)
    return pa.table(
        {
            "doc": doc_keys.take(matched),
            "root": doc_keys.take(roots[matched]),
            "n_links": n_links[matched],
        }
    )
