"""Substring deduplication: remove passages that occur in an earlier document, using relative Lempel-Ziv parsing.

A document's reference is every document with a smaller id, which is far too much for one task to index. The corpus is
therefore split into short overlapping blocks with content-defined anchors. Each block is factorised against the
reference blocks with the same anchor, which include every block it could share a full window with.

1. Only the anchors are shuffled at first. Most occur in a single document, so their blocks are pruned.
2. The words of the remaining blocks are fetched, grouped by anchor, indexed and parsed.
3. A skewed anchor is salted into parts that are parsed independently. Windows unmatched within their part are then
   joined against those of the other parts, so no match is missed and no task receives every copy of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_set,
    count,
    inline,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from reeltide.functions.columns import bind
from reeltide.llm.batches import apply_arrow_kernel, struct_array
from reeltide.llm.corpus import (
    DOCUMENT_KEY,
    join_deduplicated,
    to_keyed_documents,
    empty_if_null,
    split_words,
)
from reeltide.llm.lempel_ziv import split_into_blocks, factorise
from reeltide.llm.spans import WORD, remove_spans_with_stats, merge_spans
from reeltide.llm.words import Words
from reeltide.operators.joins import (
    lookup_join,
    split_by_bloom_filter,
    bloom_filter_join,
)
from reeltide.runtime.scratch import Materializer, materialize, working_tables

WINDOW = 50
BLOCKS_PER_PART = 128
_BLOCKS_PER_PARSE = 2048

_FACTOR_COLUMNS = [*DOCUMENT_KEY, "start", "length", "source_doc_id"]
_PARSED_SCHEMA = "doc_id bigint, variant int, start int, length int, source_doc_id bigint, literal bigint"


def _locate_blocks(texts: pa.Array, window: int) -> pa.Array:
    words = Words(texts)
    blocks = split_into_blocks(words, window)
    block_locations = struct_array(
        anchor=blocks.anchors.view(np.int64),
        start=(blocks.starts - words.bounds[words.owners[blocks.starts]]).astype(
            np.int32
        ),
        length=blocks.lengths.astype(np.int32),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(blocks.starts, words.bounds), block_locations
    )


def _attach_texts(
    candidates: DataFrame, texts: DataFrame, materializer: Materializer
) -> DataFrame:
    """Join each candidate document to its text once. Only rows flagged ``repeats`` incur the cost of deduplication."""
    joined = bloom_filter_join(texts, candidates.filter("NOT repeats"), DOCUMENT_KEY)
    duplicated = candidates.filter("repeats")
    return (
        joined
        if duplicated.isEmpty()
        else joined.union(
            join_deduplicated(texts, materializer(duplicated, "repeating"))
        )
    )


def _find_shared_blocks(
    texts: DataFrame, window: int, blocks_per_part: int, materializer: Materializer
) -> DataFrame:
    """Return the blocks whose anchor occurs under more than one ``doc_id``, with their ``words`` and ``part`` key."""
    block_locations = apply_arrow_kernel(
        empty_if_null("text"),
        lambda: partial(_locate_blocks, window=window),
        "array<struct<anchor: bigint, start: int, length: int>>",
    )
    blocks = materializer(
        texts.select(*DOCUMENT_KEY, inline(block_locations)), "blocks"
    )
    anchors = (
        blocks.groupBy("anchor")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("shared"), count("*").alias("n"))
        .filter("shared")
        .select("anchor", ceil(col("n") / blocks_per_part).alias("n_parts"))
    )
    anchors = materializer(anchors, "anchors")
    salt = xxhash64(*DOCUMENT_KEY, "start")
    part_key = xxhash64("anchor", pmod(salt, "n_parts")).alias("part")
    distinct_blocks = collect_set(
        struct(part_key, (col("n_parts") > 1).alias("crowded"), "start", "length")
    )
    candidates = (
        lookup_join(
            split_by_bloom_filter(blocks, anchors, ["anchor"])[0],
            anchors,
            ["anchor"],
            "inner",
            salt,
            skewed_like=blocks,
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            distinct_blocks.alias("blocks"),
            (count("*") > size(distinct_blocks)).alias("repeats"),
        )
    )
    blocks_with_words = bind(
        split_words("text"),
        lambda words: transform(
            "blocks",
            lambda block: block.withField(
                "words",
                array_join(F.slice(words, block["start"] + 1, block["length"]), " "),
            ),
        ),
    )
    return _attach_texts(
        materializer(candidates, "wanted"), texts, materializer
    ).select(*DOCUMENT_KEY, inline(blocks_with_words))


def _rebatch_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``part`` into small batches, never splitting a part across batches."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        part_keys = rows["part"].to_numpy()
        split_points = np.unique(
            np.searchsorted(part_keys, part_keys[::_BLOCKS_PER_PARSE])
        )
        for start, end in pairwise(split_points):
            yield rows.slice(start, end - start)
        pending = rows.slice(split_points[-1])
    if pending is not None:
        yield pending


def _parse_parts(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per factor, plus one row with a ``literal`` hash per unmatched window of a skewed anchor."""
    for blocks in _rebatch_by_part(batches):
        words = Words(blocks["words"])
        doc_ids = blocks["doc_id"].to_numpy()
        factors = factorise(words, doc_ids, window)
        literals = factors.literals[
            blocks["crowded"].to_numpy(zero_copy_only=False)[
                words.owners[factors.literals]
            ]
        ]
        starts = np.concatenate([factors.starts, literals])
        block_indices = words.owners[starts]
        is_factor = np.arange(len(starts)) < len(factors.starts)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[block_indices],
                "variant": blocks["variant"].to_numpy()[block_indices],
                "start": (
                    blocks["start"].to_numpy()[block_indices]
                    + starts
                    - words.bounds[block_indices]
                ).astype(np.int32),
                "length": np.pad(
                    factors.lengths, (0, len(literals)), constant_values=window
                ).astype(np.int32),
                "source_doc_id": pa.array(
                    doc_ids[words.owners[np.append(factors.sources, literals)]],
                    mask=~is_factor,
                ),
                "literal": pa.array(
                    words.sequence_hashes(starts, window).view(np.int64), mask=is_factor
                ),
            }
        )


def _match_across_parts(literals: DataFrame, materializer: Materializer) -> DataFrame:
    """Return a single-window factor for each literal that occurs in another part with a smaller ``doc_id``."""
    sources = (
        literals.groupBy("literal")
        .agg(F.min("doc_id").alias("source_doc_id"), F.max("doc_id").alias("latest"))
        .filter("source_doc_id < latest")
    )
    matches = lookup_join(
        literals.drop("source_doc_id"),
        materializer(sources, "sources"),
        ["literal"],
        "inner",
        "doc_id",
    )
    return matches.filter("source_doc_id < doc_id").select(*_FACTOR_COLUMNS)


def find_long_factors(
    documents: DataFrame, window: int = WINDOW, blocks_per_part: int = BLOCKS_PER_PART
) -> DataFrame:
    """Find duplicated spans of at least ``window`` words, as ``doc_id, variant, start, length, source_doc_id``.

    Together the spans cover exactly the windows that also occur under a smaller ``doc_id``. ``blocks_per_part`` only
    affects how the work is partitioned. Words and windows are compared by 64-bit hash.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = (
        to_keyed_documents(documents)
        .filter(col("doc_id").isNotNull())
        .select(*DOCUMENT_KEY, "text")
    )
    with working_tables(documents.sparkSession, "substring-dedup") as materializer:
        shared_blocks = (
            _find_shared_blocks(texts, window, blocks_per_part, materializer)
            .repartition("part")
            .sortWithinPartitions("part")
        )
        parsed = materializer(
            shared_blocks.mapInArrow(
                partial(_parse_parts, window=window), _PARSED_SCHEMA
            ),
            "parsed",
        )
        within_part_factors = parsed.filter(col("literal").isNull()).select(
            *_FACTOR_COLUMNS
        )
        cross_part_factors = _match_across_parts(
            parsed.filter(col("literal").isNotNull()), materializer
        )
        return materialize(
            within_part_factors.unionByName(cross_part_factors), "factors"
        )


def repeated_passages(
    documents: DataFrame, window: int = WINDOW, blocks_per_part: int = BLOCKS_PER_PART
) -> DataFrame:
    """Return ``doc_id, variant, spans``: the merged word spans from :func:`find_long_factors`."""
    return materialize(
        merge_spans(find_long_factors(documents, window, blocks_per_part)),
        "repeated-passages",
    )


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW, blocks_per_part: int = BLOCKS_PER_PART
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Windows are matched against the original input, and texts are never truncated. All rows are returned, with ``text``
    deduplicated and ``n_words``, ``n_removed`` and the ``removed`` spans added, overwriting any columns with those
    names. An empty table produces an empty result.

    A null or empty text has no words. Rows with a null ``doc_id`` are neither modified nor used as a source. Rows with
    the same ``doc_id``, identical or not, are not deduplicated against each other, nor is a document against itself.
    """
    return remove_spans_with_stats(
        documents,
        repeated_passages(documents, window, blocks_per_part),
        WORD,
        "n_words",
    )
