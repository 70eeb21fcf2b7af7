"""Profile schemaless JSON payloads to detect schema drift that parsing with a fixed schema would hide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count_if,
    flatten,
    inline,
    left,
    lit,
    map_entries,
    regexp_count,
    schema_of_variant,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

from reeltide.functions.columns import bind
from reeltide.functions.parsing import parse_json_variant
from reeltide.runtime.scratch import materialize
from reeltide.runtime.session import settings
from reeltide.runtime.sizing import repartition_across_cores

# Keep the last value when an object has duplicate keys. By default Spark would reject the document.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": True}
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def _json_node(path: Column, value: Column) -> Column:
    """Build a (path, value, type) struct, inferring most types from the first character. SQL null means invalid JSON."""

    def infer_json_type(first_char: Column) -> Column:
        type_expr = when(first_char.isNull(), "invalid")
        for char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
            type_expr = type_expr.when(first_char == char, type_name)
        return type_expr.when(schema_of_variant(value) == "STRING", "string").otherwise(
            "number"
        )

    json_type = bind(left(to_json(value), lit(1)), infer_json_type)
    return struct(path.alias("path"), value.alias("value"), json_type.alias("type"))


def _child_nodes(node: Column) -> Column:
    members = transform(
        map_entries(node["value"].cast("map<string,variant>")),
        lambda member: _json_node(
            concat(node["path"], lit("."), member["key"]), member["value"]
        ),
    )
    elements = transform(
        node["value"].cast("array<variant>"),
        lambda element: _json_node(concat(node["path"], lit("[]")), element),
    )
    return (
        when(node["type"] == "object", members)
        .when(node["type"] == "array", elements)
        .otherwise(array())
    )


def _fields(payload: Column) -> Column:
    """Return ``type path`` for every value in a payload, breadth-first. The opening bracket count bounds the depth."""

    def visit_level(acc: Column, _: Column) -> Column:
        level_fields = transform(
            acc["level"], lambda node: concat_ws(" ", node["type"], node["path"])
        )
        next_level = flatten(transform(acc["level"], _child_nodes))
        next_acc = struct(
            next_level.alias("level"), concat(acc["found"], level_fields).alias("found")
        )
        return when(size(acc["level"]) > 0, next_acc).otherwise(acc)

    initial_acc = struct(
        array(_json_node(lit("$"), parse_json_variant(payload))), array()
    )
    acc_schema = "struct<level array<struct<path string, value variant, type string>>, found array<string>>"
    levels = sequence(lit(0), regexp_count(payload, lit(r"[\[{]")))
    return aggregate(
        levels, initial_acc.cast(acc_schema), visit_level, lambda acc: acc["found"]
    )


def _field_occurrences(fields: Column) -> Column:
    """Return one entry per field occurrence, plus one flagged ``is_document`` per distinct field."""

    def tag_fields(entries: Column, is_document: bool) -> Column:
        return transform(
            entries,
            lambda field: struct(
                field.alias("field"), lit(is_document).alias("is_document")
            ),
        )

    return concat(tag_fields(fields, False), tag_fields(array_distinct(fields), True))


def profile_payloads(documents_df: DataFrame) -> DataFrame:
    """Return value counts, document counts, and first and last fetch times per source, path and JSON type.

    The root path is ``$``; object members append ``.key`` and array elements append ``[]``. A malformed payload
    counts as a single value of type ``invalid``. Payloads are flattened within each row and partially aggregated
    within each task, so only one row per field and task is shuffled.
    """
    with settings(documents_df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        occurrences = bind(_fields(col("payload")), _field_occurrences)
        occurrences_df = repartition_across_cores(documents_df).select(
            "source", "fetched_at", inline(occurrences)
        )
        counts_df = occurrences_df.groupBy("source", "field").agg(
            count_if(~col("is_document")).alias("n_values"),
            count_if("is_document").alias("n_documents"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        counts_df = materialize(counts_df, "payload-fields")
    parts = split("field", " ", 2)
    fields_df = counts_df.withColumns({"json_type": parts[0], "path": parts[1]})
    totals_df = (
        fields_df.filter("path = '$'")
        .groupBy("source")
        .agg(F.sum("n_documents").alias("n_rows"))
    )
    document_share = (col("n_documents") / col("n_rows")).alias("document_share")
    metrics = ["n_values", "n_documents", document_share]
    return fields_df.join(totals_df, "source").select(
        "source", "path", "json_type", *metrics, "first_seen", "last_seen"
    )
