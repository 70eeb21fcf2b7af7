"""Language detector trained on annotated videos. Handles short titles that contain no stop words."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, coalesce, get, lit, when

from reeltide.functions.columns import nested_literal
from reeltide.gates.language import UNKNOWN_LANGUAGE
from reeltide.learning.text import TextClassifier, build_training_examples


@dataclass(frozen=True)
class LearnedDetector:
    """Predicts a text's most likely language from subword tokens. Can be passed to any gate that takes a ``detector``."""

    classifier: TextClassifier

    @classmethod
    def train(
        cls, records_df: DataFrame, annotations_df: DataFrame, before: datetime
    ) -> LearnedDetector:
        """Train on language annotations made earlier than ``before``."""
        return cls(
            TextClassifier.fit(
                build_training_examples(
                    records_df, annotations_df, "text_language", before
                ),
                "pieces",
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LearnedDetector:
        """Load a saved detector."""
        return cls(TextClassifier.load(spark, model_dir))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the detector to a new directory."""
        self.classifier.save(spark, model_dir)

    def __call__(self, df: DataFrame, text: Column) -> DataFrame:
        """Add a ``detected_language`` column. Text with no letters gets ``UNKNOWN_LANGUAGE``."""
        scored_df = self.classifier.with_probabilities(df, text, "_odds")
        best_index = array_position("_odds", array_max("_odds")).cast("int") - 1
        language = get(
            nested_literal(list(self.classifier.labels), "array<string>"), best_index
        )
        detected = coalesce(when(text.rlike(r"\p{L}"), language), lit(UNKNOWN_LANGUAGE))
        return scored_df.withColumn("detected_language", detected).drop("_odds")
