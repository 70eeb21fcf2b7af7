"""Deduplicate runs of consecutive lines by winnowing over line hashes.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects the minimum hash of every window of ``min_run`` lines
as a fingerprint, so two copies of a run of that length always share one. Each occurrence of a fingerprint is joined
only to its first occurrence, rather than to all others, and the match is extended in both directions.

Each fingerprint stores the hashes of the lines that share a window with it, so extending a match needs no lookup in
the other document. The matches of neighbouring fingerprints overlap to cover the whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    reverse,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from reeltide.llm.corpus import DOCUMENT_KEY, WHITE_SPACE, to_keyed_documents
from reeltide.llm.spans import (
    LINE,
    remove_spans_with_stats,
    merge_spans,
    split_into_units,
)
from reeltide.operators.joins import lookup_join
from reeltide.operators.series import integers_between
from reeltide.runtime.scratch import Materializer, materialize, working_tables

MIN_RUN = 2


def winnow(documents: DataFrame, window: int) -> DataFrame:
    """Return one row per selected line: its ``fingerprint``, ``line`` index, and the hashes ``before`` and ``after``.

    Ties within a window go to the first line. Both hash arrays are ordered outwards from the selected line.
    """
    hashes, line = col("hashes"), col("line")

    def window_argmin(start: Column) -> Column:
        window_hashes = F.slice(hashes, start + 1, window)
        return (
            start
            + array_position(window_hashes, array_min(window_hashes)).cast("int")
            - 1
        )

    line_hashes = transform(
        split_into_units("text", LINE),
        lambda text: xxhash64(btrim(text, lit(WHITE_SPACE))),
    )
    selected = array_distinct(
        transform(integers_between(lit(0), size(hashes) - window), window_argmin)
    )
    n_before = least(line, lit(window - 1))
    return (
        to_keyed_documents(documents)
        .filter(col("doc_id").isNotNull())
        .select(*DOCUMENT_KEY, line_hashes.alias("hashes"))
        .withColumn("line", explode(selected))
        .select(
            hashes[line].alias("fingerprint"),
            *DOCUMENT_KEY,
            "line",
            reverse(F.slice(hashes, line - n_before + 1, n_before)).alias("before"),
            F.slice(hashes, line + 2, window - 1).alias("after"),
        )
    )


def _count_matching_lines(side: str) -> Column:
    """Count the consecutive lines on one side of an occurrence that match those of the first occurrence."""
    is_equal = zip_with(
        side, f"first.{side}", lambda left, right: coalesce(left == right, lit(False))
    )
    return array_position(array_append(is_equal, False), False).cast("int") - 1


def _extend_matches(occurrences: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each fingerprint's later occurrences, with how many lines ``back`` and ``ahead`` they match the first."""
    position = struct(*DOCUMENT_KEY, "line")
    first = F.min(struct(position.alias("place"), "before", "after")).alias("first")
    repeated = (
        occurrences.groupBy("fingerprint")
        .agg(first, count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = lookup_join(
        occurrences,
        materializer(repeated, "firsts"),
        ["fingerprint"],
        "inner",
        spread_by=position,
    )
    match_lengths = {
        "back": _count_matching_lines("before"),
        "ahead": _count_matching_lines("after"),
    }
    return (
        joined.filter(col("first.place") < position)
        .withColumns(match_lengths)
        .drop("first")
    )


def _unmatched_windows(matches: DataFrame, window: int) -> DataFrame:
    """Return one row per occurrence and surrounding window not covered by its match, fingerprinted by that window.

    A common line, such as a heading, can start many different runs, and its first occurrence matches only one of them.
    """
    n_before = col("n_before")
    n_after = window - 1 - n_before
    in_bounds = (n_before <= size("before")) & (n_after <= size("after"))
    is_matched = (n_before <= col("back")) & (n_after <= col("ahead"))
    window_hash = xxhash64(
        "fingerprint",
        n_before,
        F.slice("before", 1, n_before),
        F.slice("after", 1, n_after),
    )
    return (
        matches.withColumn("n_before", explode(sequence(lit(0), lit(window - 1))))
        .filter(in_bounds & ~is_matched)
        .select(
            window_hash.alias("fingerprint"), *DOCUMENT_KEY, "line", "before", "after"
        )
    )


def find_repeated_runs(documents: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """Return ``doc_id, variant, spans`` covering every run of ``min_run`` lines that also starts earlier."""
    if min_run < 1:
        raise ValueError("a run has at least one line")
    with working_tables(documents.sparkSession, "line-dedup") as materializer:
        matches = materializer(
            _extend_matches(
                materializer(winnow(documents, min_run), "positions"), materializer
            ),
            "matches",
        )
        runs = matches.unionByName(
            _extend_matches(_unmatched_windows(matches, min_run), materializer)
        ).select(
            *DOCUMENT_KEY,
            (col("line") - col("back")).alias("start"),
            (col("back") + 1 + col("ahead")).alias("length"),
        )
        return materialize(
            merge_spans(runs.filter(col("length") >= min_run)), "repeated-lines"
        )


def remove_repeated_lines(documents: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """Remove every run of ``min_run`` or more lines that occurs earlier in its document or under a smaller ``doc_id``.

    Lines are split on line feeds and trimmed before comparison. Blank lines are ignored and do not break a run. Runs
    are detected on the original input, and long texts are not truncated. Every row is returned with the deduplicated
    ``text``, plus ``n_lines``, ``n_removed`` and the ``removed`` spans, which overwrite existing columns of the same
    names. Empty input gives an empty result.

    A null or empty text has no lines. Rows with a null id pass through unchanged and are excluded from matching.
    Duplicate rows count as one document and get the same result; different texts with the same id are ordered by hash.
    """
    return remove_spans_with_stats(
        documents, find_repeated_runs(documents, min_run), LINE, "n_lines"
    )
