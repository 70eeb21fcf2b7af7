"""Strict validation of payload fields that must be parseable when present."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    col,
    format_string,
    get,
    left,
    lit,
    struct,
    when,
)

from reeltide.functions.parsing import integer_text, readable_time

STRICT_FIELDS = {
    "statistics.viewCount": integer_text,
    "statistics.likeCount": integer_text,
    "statistics.commentCount": integer_text,
    "_channel_metadata.subscriberCount": integer_text,
    "_channel_metadata.videoCount": integer_text,
    "snippet.publishedAt": readable_time,
}
_MAX_ERROR_VALUE_LENGTH = 200


def validation_errors() -> Column:
    """Return ``(field, value)`` structs for malformed strict fields in ``doc``, or for an unparseable ``payload``."""

    def build_error(is_invalid: Column, field: str, value: Column) -> Column:
        return when(is_invalid, struct(lit(field).alias("field"), value.alias("value")))

    checks = (
        (field, col(f"doc.{field}"), parse) for field, parse in STRICT_FIELDS.items()
    )
    field_errors = (
        build_error(text.isNotNull() & parse(text).isNull(), field, text)
        for field, text, parse in checks
    )
    return array_compact(
        array(
            build_error(col("doc").isNull(), "payload", col("payload")), *field_errors
        )
    )


def assert_valid_document() -> Column:
    """Return true if there are no :func:`validation_errors`; otherwise fail with the video ID, field and value."""
    first_error = get(validation_errors(), 0)
    value = left(first_error["value"], lit(_MAX_ERROR_VALUE_LENGTH))
    error_message = format_string(
        "video %s has an unreadable %s: '%s'",
        "external_id",
        first_error["field"],
        value,
    )
    return assert_true(first_error.isNull(), error_message).isNull()
