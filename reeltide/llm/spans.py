"""Remove spans of words or lines from documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    lit,
    ltrim,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from reeltide.functions.columns import bind, with_column_evaluated_once
from reeltide.llm.corpus import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    to_keyed_documents,
    empty_if_null,
    from_keyed_documents,
)
from reeltide.operators.joins import bloom_filter_join

# Match a word or a non-blank line with its leading whitespace, so concatenating the matches reconstructs the text.
WORD = r"\G\s*+\S+"
LINE = r"\G\s*+\S[^\n]*"

_SPANS_TYPE = "array<struct<start: int, length: int>>"


def split_into_units(text: Column | str, unit: str) -> Column:
    """Split the text into :data:`WORD` or :data:`LINE` units."""
    return regexp_extract_all(empty_if_null(text), lit(unit), 0)


def _merge_intervals(bounds: Column) -> Column:
    """Merge intervals from separately sorted ``starts`` and ``ends``. A start past the previous end marks a gap."""
    starts, ends = bounds["starts"], bounds["ends"]
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )


def merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's ``start, length`` matches into ``spans``, a sorted array of disjoint spans.

    Matches are deduplicated before the shuffle, so duplicate rows do not inflate a document's aggregation state.
    """
    intervals = collect_set(
        struct("start", (col("start") + col("length")).alias("end"))
    )
    bounds = struct(
        sort_array(intervals["start"]).alias("starts"),
        sort_array(intervals["end"]).alias("ends"),
    )
    return (
        matches.groupBy(*DOCUMENT_KEY)
        .agg(bounds.alias("bounds"))
        .select(*DOCUMENT_KEY, bind(col("bounds"), _merge_intervals).alias("spans"))
    )


def _text_outside_spans(units: Column, spans: Column) -> Column:
    gap_starts = concat(
        array(lit(0)), transform(spans, lambda span: span["start"] + span["length"])
    )
    gap_ends = concat(spans["start"], array(size(units)))
    remaining_units = flatten(
        zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(units, start + 1, end - start),
        )
    )
    return ltrim(
        array_join(remaining_units, ""),
        when(spans[0]["start"] == 0, WHITE_SPACE).otherwise(""),
    )


def _text_without_spans(unit: str) -> Column:
    """Remove ``spans`` from ``text``, preserving the remaining whitespace. Text with no spans is unchanged, even if null."""
    remaining_text = bind(
        split_into_units("text", unit),
        lambda units: _text_outside_spans(units, col("spans")),
    )
    return when(col("spans").isNull(), col("text")).otherwise(remaining_text)


def remove_spans_with_stats(
    documents: DataFrame, spans: DataFrame, unit: str, total_col: str
) -> DataFrame:
    """Remove :func:`merge_spans` output from ``text``. Adds ``n_removed``, ``removed`` and the unit count ``total_col``."""
    removed_spans = coalesce("spans", array().cast(_SPANS_TYPE))
    output_columns = {
        "text": _text_without_spans(unit),
        total_col: size(split_into_units("text", unit)).cast("bigint"),
        "n_removed": aggregate(
            removed_spans["length"],
            lit(0).cast("bigint"),
            lambda acc, length: acc + length,
        ),
        "removed": removed_spans,
    }
    return from_keyed_documents(
        bloom_filter_join(to_keyed_documents(documents), spans, DOCUMENT_KEY, "left"),
        documents.columns,
        output_columns,
    )


def remove_spans(documents: DataFrame, spans: DataFrame, unit: str) -> DataFrame:
    """Remove :func:`merge_spans` output, adding no columns. Drops documents left blank and updates any ``n_chars``."""
    is_unchanged = col("spans").isNull()
    cleaned = with_column_evaluated_once(
        bloom_filter_join(to_keyed_documents(documents), spans, DOCUMENT_KEY, "left"),
        "text",
        _text_without_spans(unit),
    )
    n_chars = when(is_unchanged, col("others.n_chars")).otherwise(F.length("text"))
    remaining = cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
    return from_keyed_documents(
        remaining,
        documents.columns,
        {"n_chars": n_chars} if "n_chars" in documents.columns else {},
    )
