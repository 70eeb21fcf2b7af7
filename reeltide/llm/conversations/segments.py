"""Group messages into bounded-size rows called *segments*. Long conversations span several ordered segments."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    greatest,
    least,
    left,
    lit,
    octet_length,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from reeltide.functions.columns import bind, with_column_evaluated_once
from reeltide.llm.conversations.edits import UNUSABLE
from reeltide.llm.corpus import WHITE_SPACE
from reeltide.operators.joins import lookup_join
from reeltide.operators.windows import SlicedWindow
from reeltide.runtime.scratch import Materializer

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

_SENTENCE_ENDS = ".!?"
# Length of the text prefix in the sort key. The key also includes a digest of the full text.
_SORTED_CHARACTERS = 64


class SegmentSize(NamedTuple):
    """Maximum message count and approximate text size per segment. These affect only how the work is partitioned."""

    messages: int = 1000
    text_bytes: int = 8 << 20


def normalise_messages(turns: DataFrame) -> DataFrame:
    """Return ``conversation, turn, role, text``. The id is wrapped in a struct to make it a null-safe key."""
    filled = (coalesce(name, lit(" ")).alias(name) for name in ("role", "text"))
    return turns.select(
        struct("conv_id").alias("conversation"), col("turn").cast("bigint"), *filled
    )


def long_conversations(messages: DataFrame, size: SegmentSize) -> DataFrame:
    """Return conversations that exceed one segment, with a ``per_segment`` message limit set by their longest text."""
    n_bytes = octet_length("text")
    max_messages_by_size = greatest(
        floor(size.text_bytes / (F.max(n_bytes) + 1.0)), lit(1)
    )
    is_long = (count("*") > size.messages) | (F.sum(n_bytes) > size.text_bytes)
    per_segment = least(max_messages_by_size, lit(size.messages)).alias("per_segment")
    return (
        messages.groupBy("conversation")
        .agg(per_segment, is_long.alias("long"))
        .filter("long")
        .drop("long")
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _order(turn: Column, role: Column, text: Column) -> list[Column]:
    return [
        turn,
        role,
        left(text, lit(_SORTED_CHARACTERS)),
        octet_length(text),
        _digest(text),
    ]


def _detect_fault(text: Column, is_duplicate: Column) -> Column:
    last_char = right(text, lit(1))
    # Trimming is slow and rarely needed, so only trim texts that end in whitespace.
    last_non_space = when(
        last_char.isin(*WHITE_SPACE), right(rtrim(text, lit(WHITE_SPACE)), lit(1))
    ).otherwise(last_char)
    return bind(
        last_non_space,
        lambda char: when(char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~char.isin(*_SENTENCE_ENDS), TRUNCATED),
    )


def _sort_and_flag_messages(messages: Column) -> Column:
    """Sort an array of messages and flag their faults, returning structs of ``turn, role, text, fault``."""

    def with_sort_key(message: Column) -> Column:
        *key_prefix, digest = _order(message["turn"], message["role"], message["text"])
        return struct(
            struct(*key_prefix).alias("order"),
            digest.alias("digest"),
            message.alias("message"),
        )

    def with_faults(entries: Column, dedup_keys: Column) -> Column:
        def flag_message(message: Column, index: Column) -> Column:
            is_duplicate = message["in_earlier_segment"] | (
                array_position(dedup_keys, dedup_keys[index]) <= index
            )
            return message.dropFields("in_earlier_segment").withField(
                "fault", _detect_fault(message["text"], is_duplicate)
            )

        return transform(entries["message"], flag_message)

    def dedup_key(entry: Column) -> Column:
        return concat(entry["digest"], entry["message"]["role"].cast("binary"))

    sorted_entries = sort_array(transform(messages, with_sort_key))
    return bind(
        sorted_entries,
        lambda entries: bind(
            transform(entries, dedup_key), lambda keys: with_faults(entries, keys)
        ),
    )


def _pattern_character(message: Column) -> Column:
    initial = left(message["role"], lit(1))
    role_code = when(initial.isin("s", "u", "a"), initial).otherwise("o")
    is_valid = message["fault"].isNull()
    is_truncated = message["fault"] == TRUNCATED
    return (
        when(is_valid, role_code)
        .when(is_truncated, translate(role_code, "suao", "SUAO"))
        .otherwise(UNUSABLE)
    )


def _collect_segments(messages: DataFrame) -> DataFrame:
    message = struct("turn", "role", "text", "in_earlier_segment")
    segments = messages.groupBy("conversation", "segment", "n_segments").agg(
        collect_list(message).alias("messages")
    )
    flagged = with_column_evaluated_once(
        segments, "messages", _sort_and_flag_messages(col("messages"))
    )
    return flagged.withColumn(
        "pattern", array_join(transform("messages", _pattern_character), "")
    )


def build_single_segments(messages: DataFrame) -> DataFrame:
    """Return one ``conversation, segment, n_segments, messages, pattern`` row per conversation, using one shuffle."""
    return _collect_segments(
        messages.selectExpr(
            "*", "0L AS segment", "1L AS n_segments", "false AS in_earlier_segment"
        )
    )


def split_into_segments(messages: DataFrame, materializer: Materializer) -> DataFrame:
    """Split conversations into segments of up to ``per_segment`` messages.

    The output schema matches :func:`build_single_segments`. No single task receives all of a very large conversation.
    """
    with_row_ids = materializer(messages, "messages").withColumn(
        "copy", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    sort_key = [*_order(col("turn"), col("role"), col("text")), "copy"]
    ranked = SlicedWindow(with_row_ids, ["conversation"], sort_key).rank(
        with_row_ids, "copy"
    )
    derived_columns = {
        "segment": expr("n_below div per_segment"),
        "n_segments": expr("(n_rows - 1) div per_segment + 1"),
        "digest": _digest(col("text")),
    }
    assigned = materializer(ranked.withColumns(derived_columns), "placed")
    dedup_key = ["conversation", "role", "digest"]
    first_segments = materializer(
        assigned.groupBy(*dedup_key).agg(F.min("segment").alias("first_segment")),
        "firsts",
    )
    joined = lookup_join(assigned, first_segments, dedup_key, "inner", spread_by="copy")
    return _collect_segments(
        joined.withColumn("in_earlier_segment", col("first_segment") < col("segment"))
    )
