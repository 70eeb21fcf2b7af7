"""Per-block features for the labeller: tag path, hashed words, size and position in the DOM tree.

Class names can mislead: an article may have the class ``comments-open``, and a whole page may be wrapped in
``content-sidebar-wrap``. Cues from ancestors shared with the headline are therefore encoded separately from the block's
own cues.
"""

from __future__ import annotations

from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa

from reeltide.llm.html.blocks import (
    BLOCK_TAGS,
    CUE_NAMES,
    CUES,
    MAIN_CUES,
    UNKNOWN_CUE,
    Block,
)
from reeltide.llm.words import Words

WORD_BUCKETS = 32

_LEAF_TAG_INDEX = {tag: index for index, tag in enumerate(BLOCK_TAGS)}
_ARTICLE = CUE_NAMES.index("article")
_UNFAMILIAR = CUE_NAMES.index(UNKNOWN_CUE)
_BOILERPLATE_CUE_INDICES = [
    index for index, cue in enumerate(CUES) if cue not in MAIN_CUES
]


def _find_headline_index(page: list[Block]) -> int | None:
    """Return the index of the best ``h1``: prefer one in an article, then the most non-link text before the next."""

    def score_heading(span: tuple[int, int]) -> tuple[bool, float]:
        non_link_chars = sum(
            len(block.text) * (1 - block.link_share) for block in page[slice(*span)]
        )
        return page[span[0]].element.cue_depths[_ARTICLE] > 0, non_link_chars

    heading_indices = [
        index for index, block in enumerate(page) if block.element.block_tag == "h1"
    ]
    return max(
        pairwise([*heading_indices, len(page)]), key=score_heading, default=[None]
    )[0]


def _headline_relative_positions(page: list[Block]) -> list[tuple[int, ...]]:
    """Return each block's side of the headline and the depth of their lowest common ancestor (LCA).

    Each tuple ends with three reference depths to compare against: the headline's parent, its LCA with the next block,
    and its enclosing article.
    """
    headline_index = _find_headline_index(page)
    if headline_index is None:
        return [(0, 0, 0, 0, 0)] * len(page)
    headline = page[headline_index].element
    shared_depths = [block.shared_depth for block in page]
    after = list(
        accumulate(shared_depths[headline_index + 1 :], min, initial=headline.depth - 1)
    )
    before = list(accumulate(shared_depths[headline_index:0:-1], min))[::-1]
    ref_depths = (after[0], min(after[:2]), headline.cue_depths[_ARTICLE])
    return [(-1, lca_depth, *ref_depths) for lca_depth in before] + [
        (1, lca_depth, *ref_depths) for lca_depth in after
    ]


def _build_position_arrays(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return :func:`_headline_relative_positions` as a ``(5, n_blocks)`` array, and one row of cue depths per block."""
    positions = (
        np.array(
            list(chain.from_iterable(map(_headline_relative_positions, pages))),
            np.int64,
        )
        .reshape(-1, 5)
        .T
    )
    cue_depths = np.array(
        [block.element.cue_depths for page in pages for block in page], np.int64
    )
    return positions, cue_depths.reshape(-1, len(CUE_NAMES))


def labels_from_markup(page: list[Block]) -> np.ndarray:
    """Label blocks 1 if they are in the headline's article and have no boilerplate cue of their own, otherwise 0.

    Parts of the article with an unrecognised class, id or role are ambiguous and are labelled NaN.
    """
    (_, lca_depths, *_, article_depths), cue_depths = _build_position_arrays([page])
    is_own_cue = cue_depths > lca_depths[:, None]
    is_main = (
        (article_depths > 0)
        & (lca_depths >= article_depths)
        & ~is_own_cue[:, _BOILERPLATE_CUE_INDICES].any(axis=1)
    )
    return np.where(is_main & is_own_cue[:, _UNFAMILIAR], np.nan, is_main)


def build_block_features(pages: list[list[Block]]) -> np.ndarray:
    """Build the feature matrix, with one row per block in page order."""
    blocks = [block for page in pages for block in page]
    page_ids = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
    block_fields = [
        (
            elem.path,
            _LEAF_TAG_INDEX[elem.block_tag],
            elem.depth,
            elem.container,
            shared_depth,
        )
        for _, elem, _, shared_depth in blocks
    ]
    paths, leaf_tags, depths, containers, shared_depths = (
        np.array(block_fields, np.int64).reshape(-1, 5).T
    )
    (side, lca_depths, *ref_depths), cue_depths = _build_position_arrays(pages)
    is_own_cue = cue_depths > lca_depths[:, None]

    words = Words(pa.array([block.text for block in blocks], pa.large_string()))
    flat_indices = words.owners * WORD_BUCKETS + (words.hashes % WORD_BUCKETS).view(
        np.int64
    )
    word_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)

    link_shares = np.array([block.link_share for block in blocks])
    non_link_words = words.counts * (1 - link_shares)
    parent_ids = np.unique(page_ids << 32 | containers, return_inverse=True)[1]
    is_first_block = np.diff(page_ids, prepend=-1) > 0
    columns = [
        paths[:, None] >> np.arange(len(BLOCK_TAGS)) & 1,
        leaf_tags[:, None] == np.arange(len(_LEAF_TAG_INDEX)),
        is_own_cue,
        is_own_cue & (cue_depths == cue_depths.max(axis=1, keepdims=True)),
        is_own_cue & (cue_depths >= depths[:, None]),
        ~is_own_cue & (cue_depths > 0),
        side[:, None] == [-1, 1],
        *(
            (ref_depth > 0) * np.where(lca_depths >= ref_depth, 1, -1)
            for ref_depth in ref_depths
        ),
        abs(side) * np.tanh((depths - lca_depths - 1) / 2),
        word_counts / words.counts[:, None],
        np.minimum(np.log(words.counts) / 4, 1),
        link_shares,
        np.bincount(parent_ids, non_link_words)[parent_ids]
        / (np.bincount(page_ids, non_link_words)[page_ids] + 1),
        np.tanh((depths - shared_depths) / 2),
        np.tanh(np.where(is_first_block, 0, np.roll(depths, 1) - shared_depths) / 2),
    ]
    return np.column_stack([column.astype(np.float32) for column in columns])
