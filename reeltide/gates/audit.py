"""Evaluate gate rules against videos stored under earlier rules and against topic annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    posexplode,
    size,
    sort_array,
    when,
)

from reeltide.functions.columns import nested_literal
from reeltide.functions.numbers import safe_divide
from reeltide.gates.language import Detector, detect_by_stop_words
from reeltide.gates.rules import GateRules
from reeltide.gates.topics import fired_rules, keyword_rules, topic_text
from reeltide.gates.verdicts import VERDICT_COLUMNS, with_verdicts
from reeltide.mart.staging import parse_video_documents
from reeltide.sources.dataset import SNIPPET_SCHEMA
from reeltide.sources.videos import get_latest_records

_PAYLOAD_SCHEMA = (
    f"snippet {SNIPPET_SCHEMA}, _filter_metadata struct<detected_topics array<string>>"
)


def audit_stored_videos(
    raw_df: DataFrame, rules: GateRules, detector: Detector = detect_by_stop_words
) -> DataFrame:
    """Return the gates each stored video would fail under ``rules``, and the topics it would gain or lose."""
    stored_topics = coalesce(array_compact("_filter_metadata.detected_topics"), array())
    return with_verdicts(
        parse_video_documents(raw_df, _PAYLOAD_SCHEMA), rules, detector
    ).select(
        "video_id",
        "is_relevant",
        array_compact(
            array(*(when(~col(name), name) for name in VERDICT_COLUMNS))
        ).alias("failed_verdicts"),
        sort_array(array_except("detected_topics", stored_topics)).alias(
            "topics_gained"
        ),
        sort_array(array_except(stored_topics, "detected_topics")).alias("topics_lost"),
    )


def audit_keywords(
    records_df: DataFrame, annotations_df: DataFrame, rules: GateRules
) -> DataFrame:
    """Count, per topic and keyword, the videos matched, matched by that keyword alone, and confirmed by annotations.

    Only niche topics are annotated, so ``confirmed_share`` is null for other topics. Text is reduced to its matched
    keywords before any shuffle.
    """
    indexed_keywords = keyword_rules(rules.topics)
    topic_names = list(rules.topics)
    entries = [
        {"topic": topic_names[topic_index], "keyword": keyword}
        for topic_index, keyword in indexed_keywords
    ]
    rule_lookup = nested_literal(
        entries, "array<struct<topic: string, keyword: string>>"
    )
    topic = rule_lookup[col("rule")]["topic"]
    aggregations = {
        "n_matched": count("*"),
        "n_sole": count_if(
            size(
                F.filter(
                    "fired",
                    lambda rule_index: rule_lookup[rule_index]["topic"] == topic,
                )
            )
            == 1
        ),
        "n_reviewed": count("annotated"),
        "n_confirmed": count_if(array_contains("annotated", topic)),
    }
    known_topic = when(col("topic").isin(*topic_names), col("topic"))
    counts_df = (
        get_latest_records(
            records_df, fired_rules(topic_text(), indexed_keywords).alias("fired")
        )
        .join(
            annotations_df.groupBy("video_id").agg(
                collect_set(known_topic).alias("annotated")
            ),
            "video_id",
            "left",
        )
        .withColumn("rule", explode("fired"))
        .groupBy("rule")
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
    )
    keywords_df = records_df.sparkSession.range(1, numPartitions=1).select(
        posexplode(rule_lookup).alias("rule", "entry")
    )
    confirmed_share = when(
        col("topic").isin(*rules.niche_topics), safe_divide("n_confirmed", "n_reviewed")
    )
    audit_df = (
        keywords_df.join(counts_df, "rule", "left")
        .select("entry.*", *aggregations)
        .fillna(0)
    )
    return audit_df.withColumn("confirmed_share", confirmed_share)
