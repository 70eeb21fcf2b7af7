"""Parsers for dirty string data. Malformed input returns null instead of failing the job."""

from __future__ import annotations

import json
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    json_object_keys,
    length,
    lit,
    map_filter,
    regexp_extract,
    schema_of_variant,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from reeltide.functions.columns import (
    ColumnLike,
    as_column,
    bind,
    with_column_evaluated_once,
)
from reeltide.runtime.sizing import repartition_across_cores

INTEGER = r"\A *[+-]?\d+ *\z"
INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
# The time part of an ISO 8601 duration: hours, minutes and seconds, each optional.
DURATION = r"PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
# Random sentinel field name, so that input documents cannot spoof or inject into the envelope they are parsed in.
_SEAL = f"seal_{secrets.token_hex(8)}"


def integer_text(text: ColumnLike) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a bigint; null for ``1,204`` or ``1.2K``."""
    text = as_column(text)
    return when(text.rlike(INTEGER), text.try_cast("bigint"))


def readable_time(text: ColumnLike) -> Column:
    """Parse an ISO 8601 timestamp with seconds and a UTC offset. Input without an offset is ambiguous and returns null."""
    text = as_column(text)
    return when(text.rlike(INSTANT), text.try_cast("timestamp"))


def duration_seconds(text: ColumnLike) -> Column:
    """Convert a duration such as ``PT18M2S`` to seconds; 0 for strings without ``PT``, null on int overflow."""
    hours, minutes, seconds = (
        concat(lit("0"), regexp_extract(text, DURATION, group)).cast("double")
        for group in (1, 2, 3)
    )
    return (hours * 3600 + minutes * 60 + seconds).try_cast("int")


def parse_json_object(text: ColumnLike, fields: str) -> Column:
    """Parse the declared ``fields`` of a JSON object; null unless the input is exactly one valid object.

    A type mismatch nulls only the affected field. Plain ``from_json`` ignores trailing content and returns the same
    result for ``{}`` as for malformed input, so the input is parsed as the first element of a two-element array. The
    second element is a sentinel, which is only found at that index if the input was one complete value. Spark also
    keeps parsing after some syntax errors, so any input flagged as a corrupt record is validated again.
    """
    array_json = concat(lit("["), as_column(text), lit(f',{{"{_SEAL}":true}}]'))
    envelope = from_json(
        concat(lit(f'{{"{_SEAL}":'), array_json, lit("}")),
        f"{_SEAL} array<struct<{fields}, {_SEAL} boolean>>, flawed string",
        _STRICT_JSON,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        well_formed = parsed["flawed"].isNull() | (json_array_length(array_json) == 2)
        return when(
            get(parsed[_SEAL], 1)[_SEAL] & well_formed,
            get(parsed[_SEAL], 0).dropFields(_SEAL),
        )

    return bind(envelope, unwrap_envelope)


def parse_json_object_sql(text: str, fields: str) -> str:
    """Return the SQL equivalent of :func:`parse_json_object`, for views and functions stored in the catalog."""
    array_json = f"""'[' || {text} || ',{{"{_SEAL}":true}}]'"""
    schema = f"{_SEAL} array<struct<{fields}, {_SEAL} boolean>>, flawed string"
    options = ", ".join(
        f"'{option}', '{value}'" for option, value in _STRICT_JSON.items()
    )
    envelope = f"""from_json('{{"{_SEAL}":' || {array_json} || '}}', '{schema}', map({options}))"""
    is_valid = f"get(it.{_SEAL}, 1).{_SEAL} AND (it.flawed IS NULL OR json_array_length({array_json}) = 2)"
    return f"transform(array({envelope}), it -> CASE WHEN {is_valid} THEN get(it.{_SEAL}, 0) END)[0]"


def is_json(text: ColumnLike) -> Column:
    """Check whether the input is exactly one valid JSON value of any type. Never returns null."""
    wrapped_json = concat(lit('{"values":['), as_column(text), lit(f',"{_SEAL}"]}}'))
    return get(
        parse_json_object(wrapped_json, "values array<string>")["values"], 1
    ).eqNullSafe(_SEAL)


def parse_json_variant(text: ColumnLike) -> Column:
    """Parse any JSON value as a variant; null unless a sentinel check confirms the input is exactly one valid value."""
    parsed = try_parse_json(
        concat(lit("["), as_column(text), lit(f',"{_SEAL}"]'))
    ).cast("array<variant>")
    return bind(
        parsed,
        lambda values: when(get(values, 1).try_cast("string") == _SEAL, get(values, 0)),
    )


def with_json_object(
    df: DataFrame, text: ColumnLike, fields: str, name: str = "doc"
) -> DataFrame:
    """Add :func:`parse_json_object` as column ``name``, evaluated once per row regardless of downstream use."""
    return with_column_evaluated_once(
        repartition_across_cores(df), name, parse_json_object(text, fields)
    )


def variant_text(value: Column) -> Column:
    """Return the value of a variant that holds a JSON string; null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def extract_video_id(id_value: Column) -> Column:
    """Extract the video ID from an API ``id`` variant, which is either a string or an object with a ``videoId``."""
    return coalesce(
        variant_text(id_value), try_variant_get(id_value, "$.videoId", "string")
    )


def set_json_field(document: ColumnLike, name: str, value_json: Column) -> Column:
    """Set a top-level field in a valid JSON object string, preserving the values of all other fields.

    A new field is inserted before the closing brace, leaving the rest of the string byte-identical. A document is
    only re-serialised if it already has the field, in order to remove the old value.
    """
    document = as_column(document)
    other_fields = to_json(
        map_filter(
            from_json(document, "map<string,variant>"), lambda key, _: key != name
        )
    )
    without_field = coalesce(
        when(array_contains(json_object_keys(document), name), other_fields), document
    )

    def append_field(text: Column) -> Column:
        separator = when(text.rlike(r"\A\{\s*\}\z"), "").otherwise(", ")
        prefix = substring(text, 1, length(text) - 1)
        return concat(
            prefix, separator, lit(json.dumps(name) + ": "), value_json, lit("}")
        )

    return bind(btrim(without_field, lit(" \t\r\n")), append_field)
