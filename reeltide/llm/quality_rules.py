"""Quality rules that reject texts that are too short or too repetitive.

Repetition is measured with a word-level suffix array over each full text. Maximal repeats are merged into spans, and
the rules limit both the fraction of the text they cover and the length of the longest repeat.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    split,
)

from reeltide.functions.columns import ColumnLike, bind
from reeltide.llm.batches import (
    apply_arrow_kernel,
    lengths_to_offsets,
    struct_array,
    with_struct_fields,
)
from reeltide.llm.corpus import empty_if_null
from reeltide.llm.suffix_array import maximal_repeats, merge_overlapping_repeats
from reeltide.llm.words import Words, mix64

# Characters that are typical of markup and tables rather than prose.
SYMBOLS = "[#*$%&|<>]"

_REPETITION_SCHEMA = """
    n_words bigint, n_repeat_words bigint, n_covered_words bigint, longest_repeat bigint,
    repeated_spans array<struct<start: bigint, length: bigint>>"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a text must meet. All lengths are in words.

    The base rules require at least ``min_words``, and that repeated phrases of ``phrase_words`` cover at most
    ``max_phrase_percent`` of the text. The repetition rules require that repeats of ``min_repeat`` or more cover at
    most ``max_covered_percent`` of it, and that no repeat is longer than ``max_repeat``.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    min_repeat: int = 8
    max_covered_percent: int = 30
    max_repeat: int = 250


def _compute_repetition_metrics(texts: pa.Array, rules: QualityRules) -> pa.Array:
    """Measure repetition with one suffix array per batch. Word hashes are salted per text, so repeats stay in one."""
    words = Words(texts)
    salted_hashes = words.hashes ^ mix64(words.owners.view(np.uint64))
    starts, lengths = maximal_repeats(
        salted_hashes, min(rules.phrase_words, rules.min_repeat)
    )

    def compute_spans_and_coverage(min_length: int) -> tuple[pa.Array, np.ndarray]:
        span_starts, span_lengths = merge_overlapping_repeats(
            starts[lengths >= min_length], lengths[lengths >= min_length]
        )
        offsets = np.searchsorted(span_starts, words.bounds)
        spans = struct_array(
            start=span_starts - words.bounds[words.owners[span_starts]],
            length=span_lengths,
        )
        return pa.ListArray.from_arrays(offsets, spans), np.diff(
            lengths_to_offsets(span_lengths)[offsets]
        )

    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.owners[starts], lengths)
    repeated_spans, n_covered = compute_spans_and_coverage(rules.min_repeat)
    return struct_array(
        n_words=words.counts,
        n_repeat_words=compute_spans_and_coverage(rules.phrase_words)[1],
        n_covered_words=n_covered,
        longest_repeat=longest,
        repeated_spans=repeated_spans,
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def with_quality_metrics(
    df: DataFrame, text: ColumnLike = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for each text, plus the ``base_failed`` and ``kept`` flags.

    - ``n_words``, ``word_chars``, ``n_symbols``, and ``n_dup_lines`` (non-blank lines that duplicate an earlier line).
    - ``n_repeat_words``: the number of words in repeated phrases, including the first occurrence.
    - ``repeated_spans``, ``covered_fraction``: the spans and coverage of repeats of at least ``min_repeat`` words.
    - ``longest_repeat``: the length of the longest repeat, or 0 if no phrase repeats. Occurrences may overlap.

    A null or empty text has all metrics at 0 and fails the minimum word count. Thresholds are inclusive. Each row is
    evaluated independently on its full text, so duplicate rows get the same result and empty input stays empty. The
    added columns overwrite existing columns of the same names.
    """
    text = empty_if_null(text)

    def build_quality_columns(metrics: Column) -> dict[str, Column]:
        n_words = metrics["n_words"]
        n_covered = metrics["n_covered_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * metrics["n_repeat_words"] > rules.max_phrase_percent * n_words
        )
        exceeds_coverage = 100 * n_covered > rules.max_covered_percent * n_words
        return {
            "n_words": n_words,
            "word_chars": (length(text) - regexp_count(text, lit(r"\s"))).cast(
                "bigint"
            ),
            "n_symbols": regexp_count(text, lit(SYMBOLS)).cast("bigint"),
            "n_dup_lines": _count_duplicate_lines(text).cast("bigint"),
            "n_repeat_words": metrics["n_repeat_words"],
            "base_failed": base_failed,
            "kept": ~(
                base_failed
                | exceeds_coverage
                | (metrics["longest_repeat"] > rules.max_repeat)
            ),
            "covered_fraction": n_covered / greatest(n_words, lit(1)),
            "longest_repeat": metrics["longest_repeat"],
            "repeated_spans": metrics["repeated_spans"],
        }

    return with_struct_fields(
        df,
        apply_arrow_kernel(
            text,
            lambda: partial(_compute_repetition_metrics, rules=rules),
            _REPETITION_SCHEMA,
        ),
        build_quality_columns,
    )
