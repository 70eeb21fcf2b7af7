"""Text functions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, lower, nullif, regexp_replace

from reeltide.functions.columns import ColumnLike, as_column

WHITE_SPACE = r"\p{IsWhite_Space}"
NOT_WHITE_SPACE = r"\P{IsWhite_Space}"
_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"

# Regex (pattern, replacement) pairs, applied in order to convert lowercased text to a slug.
SLUG_STEPS = (("[ -]+", "_"), ("[^a-z0-9_]+", ""), ("^(?=[0-9])", "_"))


def empty_if_null(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: ColumnLike) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def is_non_empty(text: ColumnLike) -> Column:
    """Check whether the text is neither null nor empty. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_blank(text: ColumnLike) -> Column:
    """Check whether the text is null, empty or only Unicode whitespace."""
    return ~empty_if_null(text).rlike(NOT_WHITE_SPACE)


def strip_white_space(text: ColumnLike) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and line breaks."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}+|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def literal_alternation_regex(terms: Iterable[str]) -> str:
    """Build a regex that matches any of the terms literally."""
    return "(?:" + "|".join(re.escape(term) for term in terms) + ")"


def has_term(
    text: ColumnLike, terms: Iterable[str], ignore_case: bool = True
) -> Column:
    """Check whether any term occurs as a whole word (no adjacent letter, digit or underscore). False for null."""
    pattern = f"{'(?iu)' if ignore_case else ''}(?<!{_WORD_CHARACTER}){literal_alternation_regex(terms)}(?!{_WORD_CHARACTER})"
    return empty_if_null(text).rlike(pattern)


def video_text(snippet: ColumnLike) -> Column:
    """Concatenate a video's title and description with a space, treating nulls as empty strings."""
    snippet = as_column(snippet)
    return concat(
        empty_if_null(snippet["title"]), lit(" "), empty_if_null(snippet["description"])
    )


def is_english_audio(language: ColumnLike, empty_is_english: bool) -> Column:
    """Check whether an audio language tag is null, any English locale, or ``zxx`` (no speech)."""
    tag = lower(language)
    is_english = tag.isNull() | (tag == "zxx") | tag.startswith("en")
    return is_english | (tag == "") if empty_is_english else is_english


def slugify(text: ColumnLike) -> Column:
    """Convert text to an identifier of ``a-z``, ``0-9`` and ``_`` that does not start with a digit."""
    slug = lower(text)
    for pattern, replacement in SLUG_STEPS:
        slug = regexp_replace(slug, pattern, replacement)
    return slug


def slugify_name(name: str) -> str:
    """Apply the :func:`slugify` rules to a Python string, for use as a column name."""
    slug = name.lower()
    for pattern, replacement in SLUG_STEPS:
        slug = re.sub(pattern, replacement, slug)
    return slug
