"""Predefined training and scoring jobs. Models are saved to ``model_dir``, which defaults to a scratch directory."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_keys, map_values

from reeltide.gates.language import with_language
from reeltide.gates.rules import GateRules, load_niche_topics
from reeltide.learning import engagement, profiles
from reeltide.learning.entailment import load_pretrained_scorer
from reeltide.learning.forecast import forecast_gains
from reeltide.learning.label_names import LabelNameScorer
from reeltide.learning.language import LearnedDetector
from reeltide.learning.scorers import ClassifierScorer
from reeltide.learning.topics import classify
from reeltide.mart.build import build_mart_rows
from reeltide.runtime.scratch import new_scratch_path
from reeltide.sources.catalog import create_scratch_table
from reeltide.sources.dataset import REPORTING_TIME, load
from reeltide.sources.videos import load_for_text_processing

log = logging.getLogger(__name__)

ZERO_SHOT_MODEL_SETTING = "spark.reeltide.zeroShotModel"

# The last week is held out of training.
HELD_OUT_FROM = REPORTING_TIME - timedelta(days=7)


def _folder(spark: SparkSession, model_dir: str | None, name: str) -> str:
    path = str(model_dir or new_scratch_path(spark, name))
    log.info("the %s is saved in %s", name, path)
    return path


def _select_topic_scores(classified_df: DataFrame, *extra_cols: str) -> DataFrame:
    scores = col("ml_classification.topic_scores")
    ranked_cols = [map_keys(scores).alias("labels"), map_values(scores).alias("scores")]
    return classified_df.select(
        "fetch_id",
        "video_id",
        *ranked_cols,
        "ml_classification.detected_topics",
        *extra_cols,
    )


def detect_language_learned(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save a language detector, then use it to run the language gate on every video record."""
    records_df = load_for_text_processing(spark, data_dir)
    detector = LearnedDetector.train(
        records_df, load(spark, data_dir, "video_annotations"), HELD_OUT_FROM
    )
    detector.save(spark, _folder(spark, model_dir, "language-detector"))
    detected_df = with_language(records_df, GateRules().allowed_languages, detector)
    return detected_df.select(
        "fetch_id", "video_id", "detected_language", "language_ok"
    )


def classify_video_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every video record against the niche topics with a model trained on annotations, and write the result."""
    records_df = load_for_text_processing(spark, data_dir)
    scorer = ClassifierScorer.from_annotations(
        records_df, load(spark, data_dir, "video_annotations"), HELD_OUT_FROM
    )
    classified_df = classify(records_df, scorer, load_niche_topics(spark, data_dir))
    return _select_topic_scores(
        create_scratch_table(spark, "classified_videos").replace(classified_df),
        "text_sample",
    )


def zero_shot_topic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every video record against the niche topics without any annotations.

    Uses the pretrained model in the directory set by ``spark.reeltide.zeroShotModel``. If that is unset, falls back to
    a scorer fitted on the texts that mention each topic name. ``model_used`` records which scorer was used.
    """
    records_df = load_for_text_processing(spark, data_dir)
    labels = load_niche_topics(spark, data_dir)
    pretrained_dir = spark.conf.get(ZERO_SHOT_MODEL_SETTING, None)
    scorer = (
        load_pretrained_scorer(pretrained_dir)
        if pretrained_dir
        else LabelNameScorer.fit(records_df, labels)
    )
    return _select_topic_scores(
        classify(records_df, scorer, labels), "ml_classification.model_used"
    )


def predict_high_engagement(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train on older videos and predict the probability of high engagement for each video from the last week."""
    mart_df = build_mart_rows(
        load(spark, data_dir, "raw_content"), REPORTING_TIME, engagement.MART_INPUTS
    )
    return engagement.train_and_score(
        mart_df, HELD_OUT_FROM, _folder(spark, model_dir, "engagement-model")
    )


def forecast_view_gain(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Forecast each tracked video's 24-hour view gain, as of one day before the reporting time."""
    snapshots_df = load(spark, data_dir, "raw_metrics_snapshots")
    cutoff = REPORTING_TIME - timedelta(days=1)
    return forecast_gains(snapshots_df, cutoff, _folder(spark, model_dir, "gain-model"))


def cluster_video_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the videos into eight performance profiles by velocity, duration and engagement."""
    mart_df = build_mart_rows(
        load(spark, data_dir, "raw_content"), REPORTING_TIME, profiles.MART_INPUTS
    )
    return profiles.cluster_performance_profiles(mart_df)
