"""Apply all gates. They are row-level transformations with no shuffle, so they support both batch and streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    size,
    struct,
    try_element_at,
)

from reeltide.functions.columns import all_of, nested_literal
from reeltide.functions.text import (
    is_english_audio,
    is_non_empty,
    null_if_empty,
    empty_if_null,
    video_text,
)
from reeltide.gates.language import Detector, detect_by_stop_words, is_allowed_language
from reeltide.gates.rules import GateRules
from reeltide.gates.topics import with_topics

UNKNOWN_CATEGORY = "Unknown"
VERDICT_COLUMNS = (
    "has_title",
    "audio_language_ok",
    "category_ok",
    "language_ok",
    "topics_ok",
)


def with_category(df: DataFrame, rules: GateRules) -> DataFrame:
    """Add ``category_name`` and ``category_ok``. The denylist takes precedence, and an empty allowlist allows all."""
    category_map = nested_literal(dict(rules.categories), "map<string,string>")
    name = coalesce(
        try_element_at(category_map, null_if_empty("snippet.categoryId")),
        lit(UNKNOWN_CATEGORY),
    )
    is_allowed = (
        name.isin(*rules.allowed_categories) if rules.allowed_categories else lit(True)
    )
    return df.withColumns(
        {
            "category_name": name,
            "category_ok": is_allowed & ~name.isin(*rules.denied_categories),
        }
    )


def with_verdicts(
    df: DataFrame, rules: GateRules, detector: Detector = detect_by_stop_words
) -> DataFrame:
    """Add a pass/fail column per gate and ``is_relevant`` (all gates passed). Requires a ``snippet`` column.

    ``text_profile`` summarises the text available to the gates, which helps to diagnose rejections.
    """
    enriched_df = with_topics(
        with_category(detector(df, video_text("snippet")), rules), rules
    )
    return enriched_df.withColumns(
        {
            "has_title": is_non_empty("snippet.title"),
            "language_ok": is_allowed_language(rules.allowed_languages),
            "audio_language_ok": is_english_audio(
                "snippet.defaultAudioLanguage", empty_is_english=True
            ),
            "text_profile": struct(
                length(empty_if_null("snippet.title")).alias("title_length"),
                is_non_empty("snippet.description").alias("has_description"),
                size("detected_topics").alias("topic_count"),
            ),
        }
    ).withColumn("is_relevant", all_of(map(col, VERDICT_COLUMNS)))


def count_rejections_per_run(verdicts_df: DataFrame) -> DataFrame:
    """Per run, count each gate's rejections among videos with a title, and compute the pass rate over all videos."""

    def count_rejected_by(gate_column: str) -> Column:
        return count_if(col("has_title") & ~col(gate_column))

    return (
        verdicts_df.groupBy("run_id")
        .agg(
            count("*").alias("total"),
            count_rejected_by("language_ok").alias("language_filtered"),
            count_rejected_by("category_ok").alias("category_filtered"),
            count_rejected_by("topics_ok").alias("topic_filtered"),
            count_if("is_relevant").alias("passed"),
        )
        .withColumn("pass_pct", 100 * col("passed") / col("total"))
    )
