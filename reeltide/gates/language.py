"""The language gate and its default detector."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, pandas_udf, when

from reeltide.functions.columns import with_column_evaluated_once
from reeltide.functions.text import WHITE_SPACE, literal_alternation_regex, video_text

# A detector takes a DataFrame and a text expression, and adds the column ``detected_language``.
Detector = Callable[[DataFrame, Column], DataFrame]

UNKNOWN_LANGUAGE = "unknown"

# Text containing any of these words is classified as English.
ENGLISH_STOP_WORDS = (
    "the",
    "and",
    "or",
    "is",
    "are",
    "was",
    "were",
    "to",
    "in",
    "on",
    "at",
)


def detect_by_stop_words(rows: DataFrame, text: Column) -> DataFrame:
    """Classify text as English if it contains a whitespace-delimited stop word, and as unknown otherwise.

    Requires no training, but misses short titles; ``reeltide.learning.language`` has a more accurate detector.
    """
    stop_word_pattern = rf"(?:\A|{WHITE_SPACE}){literal_alternation_regex(ENGLISH_STOP_WORDS)}(?:{WHITE_SPACE}|\z)"
    language = when(lower(text).rlike(stop_word_pattern), "en").otherwise(
        UNKNOWN_LANGUAGE
    )
    return rows.withColumn("detected_language", language)


def make_language_detector(detect_fn: Callable[[str], str | None]) -> Detector:
    """Wrap a Python language detection function, such as one from a third-party library, as a detector.

    The function is called once per distinct text in each Arrow batch. The language is unknown if the text is blank
    or the function fails.
    """

    def safe_detect(text: str) -> str:
        try:
            return (detect_fn(text) if text.strip() else None) or UNKNOWN_LANGUAGE
        except Exception:
            return UNKNOWN_LANGUAGE

    def detect(rows: DataFrame, text: Column) -> DataFrame:
        @pandas_udf("string")
        def detect_language_udf(texts: pd.Series) -> pd.Series:
            return texts.map({value: safe_detect(value) for value in texts.unique()})

        return with_column_evaluated_once(
            rows, "detected_language", detect_language_udf(text)
        )

    return detect


def is_allowed_language(allowed_languages: Sequence[str]) -> Column:
    """Check whether ``detected_language`` is in the allowlist. Never returns null."""
    return col("detected_language").isin(*allowed_languages).eqNullSafe(True)


def with_language(
    df: DataFrame,
    allowed_languages: Sequence[str],
    detector: Detector = detect_by_stop_words,
) -> DataFrame:
    """Add ``detected_language`` and ``language_ok`` based on each record's title and description."""
    return detector(df, video_text("snippet")).withColumn(
        "language_ok", is_allowed_language(allowed_languages)
    )
