"""Classify videos against candidate topics using a pluggable scorer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    create_map,
    forall,
    length,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from reeltide.functions.columns import bind, nested_literal, with_column_evaluated_once
from reeltide.functions.text import is_blank, video_text
from reeltide.learning.scorers import Scorer

# Candidate topics used when the user has not configured any.
DEFAULT_LABELS = (
    "Artificial Intelligence",
    "Machine Learning",
    "Programming",
    "Automation",
    "N8N",
    "No Code",
    "Tech Productivity",
    "Cloud Computing",
    "Data Science",
    "Software Development",
)
DEFAULT_THRESHOLD = 0.3
TEXT_SAMPLE_LENGTH = 100


def _ranked_label_scores(weights: Column, labels: list[str]) -> Column:
    """Normalise weights into a label-to-score map, highest score first. Scores are uniform if all weights are zero."""

    def rank_entries(total: Column) -> Column:
        def build_entry(weight: Column, label: Column) -> Column:
            score = when(total > 0, weight / total).otherwise(1 / max(len(labels), 1))
            return struct((-score).alias("order"), struct(label, score).alias("entry"))

        return sort_array(
            zip_with(weights, nested_literal(labels, "array<string>"), build_entry)
        )["entry"]

    return map_from_entries(
        bind(
            aggregate(weights, lit(0.0), lambda acc, weight: acc + weight), rank_entries
        )
    )


def classify(
    records_df: DataFrame,
    scorer: Scorer,
    labels: Iterable[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add ``ml_classification`` to video records, along with a ``text_sample`` for manual inspection.

    The full text is scored. ``topic_scores`` lists every label by descending score, with scores that sum to 1, and
    ``detected_topics`` lists those at or above the threshold. Both are empty if the text is blank or cannot be scored.
    """
    labels = list(dict.fromkeys(labels))
    text = video_text("snippet")
    weights = col("_weights")
    scores = col("_scores")
    has_valid_weights = forall(
        weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    is_scorable = ~is_blank(text) & (size(weights) == len(labels)) & has_valid_weights
    normalised_scores = when(
        is_scorable, _ranked_label_scores(weights, labels)
    ).otherwise(create_map())
    classification = struct(
        map_keys(map_filter(scores, lambda _, score: score >= threshold)).alias(
            "detected_topics"
        ),
        scores.alias("topic_scores"),
        lit(scorer.name).alias("model_used"),
        lit(float(threshold)).alias("confidence_threshold"),
    )
    truncated = concat(substring(text, 1, TEXT_SAMPLE_LENGTH), lit("..."))
    sample = when(length(text) > TEXT_SAMPLE_LENGTH, truncated).otherwise(text)
    scored_df = with_column_evaluated_once(
        scorer.score(records_df, text, labels, "_weights"), "_scores", normalised_scores
    )
    return scored_df.withColumns(
        {
            "ml_classification": classification,
            "text_sample": when(~is_blank(text), sample),
        }
    ).drop("_weights", "_scores")
