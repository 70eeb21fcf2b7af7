"""Pack tokenised documents into fixed-length training sequences with little padding.

Only the length histogram is collected to the driver. The resulting plan (:mod:`reeltide.llm.packing_plan`) assigns
the n-th piece of each size to a sequence, so a piece's sequence follows from its size and its index within that size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from reeltide.functions.columns import bind, nested_literal, top_level
from reeltide.llm.corpus import DOCUMENT_KEY, to_keyed_documents
from reeltide.llm.packing_plan import PackingStrategy, plan_windows
from reeltide.llm.tokenizing import BYTES_PER_ID, token_id_to_bytes, token_ids
from reeltide.runtime.scratch import materialize
from reeltide.runtime.sizing import get_rows_per_slice

WINDOW = 1024
# Lengths are rounded up into at most this many size buckets, which bounds the plan size for any window.
MAX_SIZES = 512
_MIN_SALTS = 32


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces only if it exceeds the window.

    Returns ``doc_id, variant, start, length, doc_tokens`` and the piece's ``ids`` as little-endian 32-bit integers. A
    null or empty text yields only the end id. Every row is treated as a document, including duplicates and rows with
    a null id. Other columns are ignored, and empty input gives an empty result.
    """

    def split_ids(ids: Column) -> Column:
        n_tokens = (F.length(ids) / BYTES_PER_ID).cast("bigint")

        def build_piece(start: Column) -> Column:
            piece_ids = substring(
                ids, (start * BYTES_PER_ID + 1).cast("int"), window * BYTES_PER_ID
            )
            length = least(n_tokens - start, lit(window))
            return struct(
                start.alias("start"),
                length.alias("length"),
                n_tokens.alias("doc_tokens"),
                piece_ids.alias("ids"),
            )

        return transform(sequence(lit(0), n_tokens - 1, lit(window)), build_piece)

    terminated_ids = concat(
        token_ids("text", tokenizer_path), lit(token_id_to_bytes(end_id))
    )
    return to_keyed_documents(documents).select(
        *DOCUMENT_KEY, inline(bind(terminated_ids, split_ids))
    )


def _compute_size_histogram(sized_pieces: DataFrame, n_sizes: int) -> np.ndarray:
    histogram = np.zeros(n_sizes + 1, np.int64)
    for size, count in sized_pieces.groupBy("size").count().collect():
        if size is None:
            raise ValueError(
                "every piece must have a length from 1 to that of the window"
            )
        histogram[size] = count
    return histogram


def _number_pieces_by_size(sized_pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based ``number`` within each size. Partitions are salted to avoid skew, as one size may dominate."""
    n_salts = np.maximum(
        histogram // get_rows_per_slice(sized_pieces.sparkSession), _MIN_SALTS
    ).tolist()
    salted = sized_pieces.withColumn(
        "salt",
        pmod(
            xxhash64("identity"), nested_literal(n_salts, "array<bigint>")[col("size")]
        ),
    )
    n_preceding = F.sum("count").over(Window.partitionBy("size").orderBy("salt")) - col(
        "count"
    )
    salt_offsets = (
        salted.groupBy("size", "salt")
        .count()
        .select("size", "salt", n_preceding.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("size", "salt").orderBy("identity")
    )
    return salted.join(salt_offsets, ["size", "salt"]).withColumn(
        "number", col("before") + row_number - 1
    )


def _build_sequence_assignments(
    spark: SparkSession, strategies: list[PackingStrategy]
) -> DataFrame:
    """Map pieces of a ``size`` numbered in ``[first, end)`` to sequences from ``sequence`` on, ``each`` at a time."""
    rows, n_assigned, sequence_id = [], Counter(), 0
    for piece_counts, repeats in strategies:
        for size, count in piece_counts.items():
            rows.append(
                (
                    size,
                    n_assigned[size],
                    n_assigned[size] + count * repeats,
                    count,
                    sequence_id,
                )
            )
            n_assigned[size] += count * repeats
        sequence_id += repeats
    columns = ["size", "first", "end", "each", "sequence"]
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )


def pack(
    pieces: DataFrame,
    window: int = WINDOW,
    key_columns: Sequence[str] = (*DOCUMENT_KEY, "start"),
) -> DataFrame:
    """Add the ``sequence_id`` and ``offset`` of each piece, overwriting existing columns of the same names.

    A ``length`` that is null or outside 1 to ``window`` raises ``ValueError``. Sequence ids start at 0, and pieces are
    contiguous within a sequence. Pieces of equal size are ordered by ``key_columns``, so the result is deterministic.
    Empty input gives an empty result.
    """
    bucket_width = math.ceil(window / MAX_SIZES)
    n_sizes = window // bucket_width
    length = col("piece.length")
    size = when(
        length.between(1, window), least(ceil(length / bucket_width), lit(n_sizes))
    ).cast("int")
    passthrough_columns = [
        top_level(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    materialized = materialize(pieces, "pieces")
    sized_pieces = materialized.select(
        struct(*passthrough_columns).alias("piece"),
        struct(*key_columns).alias("identity"),
    )
    sized_pieces = sized_pieces.withColumn("size", size)

    histogram = _compute_size_histogram(sized_pieces, n_sizes)
    assignments = broadcast(
        _build_sequence_assignments(pieces.sparkSession, plan_windows(histogram))
    )
    by_sequence = Window.partitionBy("sequence_id").orderBy(desc("size"), "number")
    return (
        _number_pieces_by_size(sized_pieces, histogram)
        .join(assignments, "size")
        .filter((col("first") <= col("number")) & (col("number") < col("end")))
        .withColumn("sequence_id", expr("sequence + (number - first) div each"))
        .select(
            "piece.*",
            "sequence_id",
            (F.sum(length).over(by_sequence) - length).alias("offset"),
        )
    )


def assemble_sequences(
    packed: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` before padding, and the ``offsets`` of its pieces.

    The ids are padded to the window size unless ``n_tokens`` is a power of two. Other columns are ignored, duplicate
    documents keep their own pieces, and empty input gives an empty result.
    """
    padding = when(
        bit_count("n_tokens") > 1, token_id_to_bytes(pad_id) * window
    ).otherwise(b"")
    concatenated_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            substring(
                concat(concatenated_ids, padding), 1, window * BYTES_PER_ID
            ).alias("ids"),
            "n_tokens",
            col("pieces.offset").alias("offsets"),
        )
    )
