"""Extract the main text of web pages by classifying each leaf block in the context of its whole page.

A bidirectional LSTM runs over the blocks' tag-path and word vectors, following Leonhardt, Anand and Khosla,
"Boilerplate Removal using a Neural Sequence Labeling Model" (WWW 2020). No manual labels are needed: it is trained on
sampled pages whose markup identifies the article, and on synthetic pages generated from the sample's words.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, octet_length, xxhash64

from reeltide.functions.columns import ColumnLike
from reeltide.llm.batches import apply_arrow_kernel, with_struct_fields
from reeltide.llm.corpus import empty_if_null
from reeltide.llm.html.blocks import Block, read_blocks
from reeltide.llm.html.features import build_block_features, labels_from_markup
from reeltide.llm.html.layouts import generate_synthetic_page
from reeltide.llm.html.lstm import BiLstm, train_lstm

MAX_SAMPLED_PAGES = 300
MAX_SAMPLED_BYTES = 16 << 20
N_LAYOUTS = 3000


def sample_pages(
    pages: DataFrame,
    html: ColumnLike = "html",
    max_pages: int = MAX_SAMPLED_PAGES,
    max_bytes: int = MAX_SAMPLED_BYTES,
) -> list[str]:
    """Sample distinct training pages by hash, regardless of size, until ``max_pages`` or ``max_bytes`` is reached.

    Sampling uses only hashes and sizes, so only the selected pages are collected to the driver.
    """
    modulus = max(pages.count() // (2 * max_pages), 1)
    hashed = pages.select(empty_if_null(html).alias("html")).withColumn(
        "draw", xxhash64("html")
    )
    sizes = (
        hashed.filter(col("draw") % modulus == 0)
        .select("draw", octet_length("html"))
        .distinct()
    )
    size_by_hash = dict(sizes.orderBy("draw").take(max_pages))
    selected_hashes = compress(
        size_by_hash,
        (offset < max_bytes for offset in accumulate(size_by_hash.values(), initial=0)),
    )
    return [
        page
        for page, _ in sorted(
            hashed.filter(col("draw").isin(*selected_hashes)).distinct().collect()
        )
    ]


def _split_by_page(rows: np.ndarray, pages: Sequence[list[Block]]) -> list[np.ndarray]:
    return np.split(rows, np.cumsum([len(blocks) for blocks in pages])[:-1])


def train_labeller(sample: Sequence[str], n_layouts: int = N_LAYOUTS) -> BiLstm:
    """Train on the output of :func:`sample_pages`, which may be empty, plus ``n_layouts`` synthetic pages."""
    parsed_pages = list(map(read_blocks, sample))
    words = [
        word
        for blocks in parsed_pages
        for block in blocks
        for word in block.text.split()
    ] or ["text"]
    rng = random.Random(0)
    examples = [
        (blocks, labels)
        for blocks in parsed_pages
        if np.nansum(labels := labels_from_markup(blocks))
    ]
    pages, labels = zip(
        *examples,
        *(generate_synthetic_page(words, rng) for _ in range(n_layouts)),
        strict=True,
    )
    return train_lstm(
        _split_by_page(build_block_features(pages), pages), list(map(np.array, labels))
    )


def extract_texts(htmls: pa.Array, labeller: BiLstm) -> pa.Array:
    """Extract the main text of each page in a batch. Blocks with log odds of exactly 0 are excluded."""
    pages = [
        read_blocks(html.decode(errors="replace"))
        for html in htmls.cast(pa.large_binary()).to_pylist()
    ]
    is_main = (
        labeller.log_odds(
            build_block_features(pages), np.array([len(blocks) for blocks in pages])
        )
        > 0
    )
    main_blocks = map(compress, pages, _split_by_page(is_main, pages))
    return pa.array(
        ["\n\n".join(block.text for block in blocks) for blocks in main_blocks],
        pa.string(),
    )


def with_main_text(
    pages: DataFrame, labeller: BiLstm | None = None, html: ColumnLike = "html"
) -> DataFrame:
    """Add ``text``, the main blocks in page order separated by blank lines, and its length ``n_chars``.

    If no ``labeller`` is given, one is trained on a bounded sample of ``pages``. Extraction needs no shuffle and parses
    every page in full, however long, deeply nested or malformed. Null pages, empty pages and pages without main text
    yield an empty string. Duplicate rows get identical results, empty input gives empty output, and existing columns
    with the same names are overwritten.
    """
    labeller = labeller or train_labeller(sample_pages(pages, html))
    extracted = apply_arrow_kernel(
        empty_if_null(html), lambda: partial(extract_texts, labeller=labeller), "string"
    )
    return with_struct_fields(
        pages,
        extracted,
        lambda text: {"text": text, "n_chars": length(text).cast("bigint")},
    )
