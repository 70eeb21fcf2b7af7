"""Topic scorers backed by a classifier trained on annotations or by an arbitrary Python model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, coalesce, get, lit, pandas_udf, transform

from reeltide.functions.columns import nested_literal, with_column_evaluated_once
from reeltide.learning.text import TextClassifier, build_training_examples

# Takes texts and candidate labels, and returns one score per label for each text.
BatchModel = Callable[[list[str], list[str]], Sequence[Sequence[float]]]


class Scorer(Protocol):
    """Interface for scoring a text against candidate labels."""

    name: str

    def score(
        self, df: DataFrame, text: Column, labels: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with one non-negative weight per label, in label order, or null if scoring fails."""


@dataclass(frozen=True)
class ClassifierScorer:
    """Scores with a :class:`TextClassifier`, inside the JVM.

    Labels not seen in training get the probability of the least likely known label. If the classifier knows only one
    label, all labels therefore get the same weight.
    """

    name: str
    classifier: TextClassifier

    @classmethod
    def from_annotations(
        cls, records_df: DataFrame, annotations_df: DataFrame, before: datetime
    ) -> ClassifierScorer:
        """Train on topic annotations made earlier than ``before``."""
        examples_df = build_training_examples(
            records_df, annotations_df, "topic", before
        )
        return cls("naive-bayes-annotated", TextClassifier.fit(examples_df, "words"))

    def score(
        self, df: DataFrame, text: Column, labels: Sequence[str], output_col: str
    ) -> DataFrame:
        label_to_index = {
            label: index for index, label in enumerate(self.classifier.labels)
        }
        indices = nested_literal(
            [label_to_index.get(label) for label in labels], "array<int>"
        )
        min_probability = coalesce(array_min(output_col), lit(0.0))
        weights = transform(
            indices, lambda index: coalesce(get(output_col, index), min_probability)
        )
        return self.classifier.with_probabilities(df, text, output_col).withColumn(
            output_col, weights
        )


@dataclass(frozen=True)
class BatchScorer:
    """Scores with a Python model that is loaded once per task and called on ``batch_size`` texts at a time.

    If a batch fails, its texts are retried individually so that one bad text does not affect the others.
    """

    name: str
    load_model: Callable[[], BatchModel]
    batch_size: int = 64

    def score(
        self, df: DataFrame, text: Column, labels: Sequence[str], output_col: str
    ) -> DataFrame:
        # The closures below capture only these locals, so executors can run them without this package installed.
        load_model = self.load_model
        batch_size = self.batch_size
        candidates = list(labels)
        logger_name = __name__

        def score_with_retry(
            model: BatchModel, texts: list[str]
        ) -> list[list[float] | None]:
            try:
                return [
                    list(map(float, scores))
                    for scores, _ in zip(model(texts, candidates), texts, strict=True)
                ]
            except Exception as error:
                if len(texts) > 1:
                    return [score_with_retry(model, [value])[0] for value in texts]
                logging.getLogger(logger_name).warning(
                    "a text could not be scored: %r", error
                )
                return [None]

        @pandas_udf("array<double>")
        def score_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load_model()
            for batch in batches:
                texts = [value for value in batch.dropna().unique() if value.strip()]
                scores = {}
                for start in range(0, len(texts), batch_size):
                    mini_batch = texts[start : start + batch_size]
                    scores.update(
                        zip(
                            mini_batch, score_with_retry(model, mini_batch), strict=True
                        )
                    )
                yield pd.Series([scores.get(value) for value in batch], dtype=object)

        return with_column_evaluated_once(df, output_col, score_udf(text))
