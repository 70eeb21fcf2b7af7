"""Repair a table of ``conv_id, turn, role, text`` and return the result as turns or as a per-conversation report.

The edit search (:mod:`reeltide.llm.conversations.edits`) receives one character per message, so texts stay in the JVM.
The segments of a long conversation are searched in parallel for every possible entry and exit state. Their paths are
merged by tree reduction, and a top-down pass then assigns each segment the states used by the minimum-cost repair.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    greatest,
    least,
    left,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from reeltide.llm.batches import apply_arrow_kernel
from reeltide.llm.conversations.edits import (
    END,
    START,
    SegmentPath,
    EditCosts,
    best_repair,
    crossings,
    merge_segment_paths,
)
from reeltide.llm.conversations.segments import (
    FAULTS,
    SegmentSize,
    split_into_segments,
    long_conversations,
    normalise_messages,
    build_single_segments,
)
from reeltide.operators.joins import lookup_join
from reeltide.runtime.scratch import Materializer, materialize, working_tables

METRIC_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_VALID_ROLE_PAIRS = ("su", "ua", "au")
_SEGMENT_KEY = ["conversation", "segment"]
_SEGMENT_PATHS_SCHEMA = (
    "array<struct<entry int, exit int, cost bigint, states array<int>>>"
)
_REPAIR_SCHEMA = (
    "audit string, cost bigint, left array<struct<number int, role string>>"
)
# Most conversations share a few patterns, so each task caches up to this many search results.
_PATTERN_CACHE_SIZE = 512
_MAX_INT64 = (1 << 63) - 1


def _apply_scalar_function(
    values: Column, func_factory: Callable[[], Callable], return_type: str
) -> Column:
    """Apply a scalar Python function to each value of a column. ``func_factory`` creates the function for each task."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def kernel(func: Callable, batch: pa.Array) -> pa.Array:
        return pa.array(list(map(func, batch.to_pylist())), arrow_type)

    return apply_arrow_kernel(
        values, lambda: partial(kernel, func_factory()), return_type, size=1 << 14
    )


def _merge_part_paths(parts: list[list[dict]]) -> list[SegmentPath]:
    return merge_segment_paths(
        [[SegmentPath(**path) for path in part] for part in parts]
    )


def _resolve_boundary_states(
    parts: DataFrame, max_parts: int, fan_in: int, materializer: Materializer
) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` state, given its ``crossings``.

    ``max_parts`` is an upper bound on the number of parts per conversation.
    """
    if max_parts == 1:
        return parts.select(
            *_SEGMENT_KEY, lit(START).alias("entry"), lit(END).alias("exit")
        )
    pruned_paths = transform("crossings", lambda path: path.dropFields("states")).alias(
        "crossings"
    )
    child_paths = sort_array(collect_list(struct("segment", pruned_paths)))["crossings"]
    groups = (
        parts.groupBy("conversation", expr(f"segment div {fan_in}"))
        .agg(child_paths)
        .toDF(*_SEGMENT_KEY, "parts")
    )
    merged_paths = _apply_scalar_function(
        col("parts"), lambda: _merge_part_paths, _SEGMENT_PATHS_SCHEMA
    ).alias("crossings")
    parents = materializer(groups.select(*_SEGMENT_KEY, merged_paths), "crossings")
    resolved = parents.join(
        _resolve_boundary_states(
            parents, -(-max_parts // fan_in), fan_in, materializer
        ),
        _SEGMENT_KEY,
    )
    best_path = F.filter(
        "crossings",
        lambda path: (path["entry"] == col("entry")) & (path["exit"] == col("exit")),
    )[0]
    steps = transform(
        "states",
        lambda state, i: struct(
            state.alias("entry"), get("states", i + 1).alias("exit")
        ),
    )
    return (
        resolved.withColumn("states", best_path["states"])
        .select(*_SEGMENT_KEY, posexplode(steps).alias("place", "step"))
        .where("step.exit IS NOT NULL")
        .select(
            "conversation",
            (col("segment") * fan_in + col("place")).alias("segment"),
            "step.*",
        )
    )


def _with_segment_context(
    segments: DataFrame, costs: EditCosts, fan_in: int, materializer: Materializer
) -> DataFrame:
    """Add each segment's ``entry`` and ``exit`` state, and the turn and role of the preceding message as ``before``."""
    paths = _apply_scalar_function(
        col("pattern"), lambda: partial(crossings, costs=costs), _SEGMENT_PATHS_SCHEMA
    ).alias("crossings")
    boundary_states = _resolve_boundary_states(
        segments.select(*_SEGMENT_KEY, paths),
        segments.agg(F.max("n_segments")).first()[0],
        fan_in,
        materializer,
    )
    last_message = (
        element_at("messages", -1).dropFields("text", "fault").alias("before")
    )
    prev_messages = segments.select(
        "conversation", (col("segment") + 1).alias("segment"), last_message
    )
    return segments.join(
        materialize(
            boundary_states.join(prev_messages, _SEGMENT_KEY, "left"), "routes"
        ),
        _SEGMENT_KEY,
    )


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    def make_repair_func() -> Callable[[dict], tuple]:
        cached_repair = lru_cache(_PATTERN_CACHE_SIZE)(
            partial(best_repair, costs=costs)
        )
        return lambda row: cached_repair(row["pattern"], row["entry"], row["exit"])

    def build_message(edit: Column) -> Column:
        original = get("messages", edit["number"])
        role = coalesce(edit["role"], original["role"])
        text = coalesce(original["text"], lit(""))
        return struct(
            original["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    return segments.withColumn(
        "repair",
        _apply_scalar_function(
            struct("pattern", "entry", "exit"), make_repair_func, _REPAIR_SCHEMA
        ),
    ).select(
        "conversation.conv_id",
        "segment",
        "n_segments",
        "before",
        "messages",
        "repair.audit",
        "repair.cost",
        transform("repair.left", build_message).alias("repaired"),
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), size: SegmentSize = SegmentSize()
) -> DataFrame:
    """Return one row per conversation segment, with its input ``messages``, their faults and the ``repaired`` messages.

    A message's fault is the first that applies of ``blank``, ``duplicate`` (same role and text as an earlier message)
    and ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate messages are deleted. The rest get
    the minimum-cost edits that make the role initials match ``(s?(ua)+)?``. ``audit`` has one letter per edit: Keep,
    Rerole, Delete or Insert. Ties are broken by the lexicographically smallest audit of the whole conversation.

    Messages are ordered by turn (nulls first), then by role, then by a sort key derived from the text, so repeated rows
    count as duplicates. A null role or text is replaced with a single space, and rows with a null id form one
    conversation. Texts and conversations may have any length. Other columns are ignored, and empty input gives no rows.
    """
    messages = normalise_messages(turns)
    long_convs = materialize(long_conversations(messages, size), "long-conversations")
    default_context = {
        "entry": lit(START),
        "exit": lit(END),
        "before": lit(None).cast("struct<turn bigint, role string>"),
    }
    if long_convs.isEmpty():
        return _repair_segments(
            build_single_segments(messages).withColumns(default_context), costs
        )
    short_conv_messages, long_conv_messages = (
        lookup_join(
            messages,
            long_convs,
            ["conversation"],
            how,
            spread_by=struct("turn", "text"),
        )
        for how in ("left_anti", "inner")
    )
    with working_tables(turns.sparkSession, "conversations") as materializer:
        segments = _with_segment_context(
            materialize(
                split_into_segments(long_conv_messages, materializer), "segments"
            ),
            costs,
            max(size.messages, 2),
            materializer,
        )
    return _repair_segments(
        build_single_segments(short_conv_messages).withColumns(default_context), costs
    ).unionByName(_repair_segments(segments, costs))


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode the result of :func:`repair_conversations` into rows of ``conv_id, turn, role, text, given_turn``.

    Turns are renumbered from 0. ``given_turn`` is the original turn number, and is null for inserted messages.
    """
    n_messages = F.size("repaired")
    offset = (
        F.sum(n_messages).over(Window.partitionBy("conv_id").orderBy("segment"))
        - n_messages
    )
    multi_segment = repairs.where("n_segments > 1").withColumn(
        "conversation", struct("conv_id")
    )
    with_offsets = multi_segment.join(
        multi_segment.select(*_SEGMENT_KEY, offset.alias("earlier")), _SEGMENT_KEY
    ).drop("conversation")
    single_segment = repairs.where("n_segments = 1").withColumn("earlier", lit(0))
    return (
        single_segment.unionByName(with_offsets)
        .select("conv_id", "earlier", posexplode("repaired"))
        .selectExpr(
            "conv_id",
            "earlier + pos AS turn",
            "col.role",
            "col.text",
            "col.turn AS given_turn",
        )
    )


def _segment_metrics() -> list[Column]:
    """Return per-segment expressions for :data:`METRIC_COLUMNS`. Each message is compared with the previous one."""
    headers = transform("messages", lambda message: message.dropFields("text", "fault"))
    prev_headers = concat(array("before"), headers)

    def gap_size(prev: Column, curr: Column) -> Column:
        return greatest(curr["turn"].cast("decimal(20,0)") - prev["turn"] - 1, lit(0))

    def is_illegal(prev: Column, curr: Column) -> Column:
        return ~concat(left(prev["role"], lit(1)), left(curr["role"], lit(1))).isin(
            *_VALID_ROLE_PAIRS
        )

    def count_faults(fault: str) -> Column:
        return F.size(F.filter("messages.fault", lambda x: x == fault))

    gaps = aggregate(
        zip_with(prev_headers, headers, gap_size),
        lit(0).cast("decimal(38,0)"),
        lambda acc, x: acc + x,
    )
    return [
        least(gaps, lit(_MAX_INT64)),
        *map(count_faults, FAULTS),
        F.size(
            F.filter(
                zip_with(prev_headers, headers, is_illegal), lambda illegal: illegal
            )
        ),
        col("cost"),
    ]


def _aggregate_sorted_segments(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Aggregate a stream of segments, sorted by ``conv_id, segment``, into one row per conversation."""
    segments = chain.from_iterable(batch.to_pylist() for batch in batches)
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        totals, audits, digest = Counter(), [], hashlib.sha256()
        separator = b""
        for segment in conv_segments:
            totals.update({name: segment[name] for name in METRIC_COLUMNS})
            audits.append(segment["audit"])
            if segment["transcript"]:
                digest.update(separator + segment["transcript"])
                separator = b"\n"
        row = [
            conv_id,
            *(min(totals[name], _MAX_INT64) for name in METRIC_COLUMNS),
            "".join(audits),
            digest.hexdigest(),
        ]
        yield pa.record_batch([[value] for value in row], schema=schema)


def repair_report(repairs: DataFrame) -> DataFrame:
    """Summarise the result of :func:`repair_conversations` as one row per conversation.

    Each row has the :data:`METRIC_COLUMNS`, ``audit`` and ``repaired_sha256``. ``gaps`` counts missing turn numbers,
    capped at the maximum bigint, and ``illegal`` counts invalid role transitions between adjacent messages. The digest
    covers the repaired ``role:text`` lines. Partial digests cannot be merged, so the segments of a long conversation
    are streamed through a single task, which buffers only their audit strings.
    """
    metrics = [
        metric.cast("bigint").alias(name)
        for name, metric in zip(METRIC_COLUMNS, _segment_metrics(), strict=True)
    ]
    lines = transform(
        "repaired", lambda message: concat(message["role"], lit(":"), message["text"])
    )
    transcript = array_join(lines, "\n").cast("binary").alias("transcript")
    segment_stats = repairs.select(
        "conv_id", "segment", "n_segments", *metrics, "audit", transcript
    )
    digest = sha2("transcript", 256).alias("repaired_sha256")
    single_segment = segment_stats.where("n_segments = 1").select(
        "conv_id", *METRIC_COLUMNS, "audit", digest
    )
    multi_segment = (
        segment_stats.where("n_segments > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return single_segment.union(
        multi_segment.mapInArrow(
            partial(
                _aggregate_sorted_segments,
                schema=to_arrow_schema(single_segment.schema),
            ),
            single_segment.schema,
        )
    )
