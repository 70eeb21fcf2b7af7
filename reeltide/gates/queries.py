"""Predefined queries that report gate results for incoming and stored videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide.gates.audit import audit_keywords, audit_stored_videos
from reeltide.gates.language import with_language
from reeltide.gates.rules import GateRules, load_rules
from reeltide.gates.verdicts import (
    count_rejections_per_run,
    with_category,
    with_verdicts,
)
from reeltide.sources.dataset import load
from reeltide.sources.videos import load_for_text_processing


def detect_language_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each record's text is English using stop words."""
    detected_df = with_language(
        load(spark, data_dir, "video_resources"), GateRules().allowed_languages
    )
    return detected_df.select(
        "fetch_id", "video_id", "detected_language", "language_ok"
    )


def gate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's category name and whether it passes the allowlist and denylist."""
    categorized_df = with_category(
        load(spark, data_dir, "video_resources"), load_rules(spark, data_dir)
    )
    return categorized_df.select(
        "fetch_id",
        col("snippet.categoryId").alias("category_id"),
        "category_name",
        "category_ok",
    )


def gate_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every gate on every record, without short-circuiting on the first failure."""
    return with_verdicts(
        load_for_text_processing(spark, data_dir), load_rules(spark, data_dir)
    ).select(
        "fetch_id",
        "video_id",
        "has_title",
        "detected_language",
        "language_ok",
        "category_name",
        "category_ok",
        "detected_topics",
        "topics_ok",
        "audio_language_ok",
        "is_relevant",
    )


def gate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection counts by gate and the pass rate for each ingest run."""
    return count_rejections_per_run(
        with_verdicts(
            load_for_text_processing(spark, data_dir), load_rules(spark, data_dir)
        )
    )


def regate_stored_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate stored videos under the current rules, reporting failed gates and topics gained or lost."""
    return audit_stored_videos(
        load(spark, data_dir, "raw_content"), load_rules(spark, data_dir)
    )


def keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, sole and confirmed matches per topic keyword, to find keywords that cause false positives."""
    annotations_df = load(spark, data_dir, "video_annotations")
    return audit_keywords(
        load_for_text_processing(spark, data_dir),
        annotations_df,
        load_rules(spark, data_dir),
    )
