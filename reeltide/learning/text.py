"""Naive Bayes text classifier on hashed tokens. Trains in a single pass over a corpus of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    count,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from reeltide.functions.columns import nested_literal, with_column_evaluated_once
from reeltide.functions.text import video_text
from reeltide.functions.times import instant
from reeltide.learning.store import model_path, read_model_card, write_model_card
from reeltide.runtime.scratch import materialize
from reeltide.sources.videos import get_latest_records

# A model has one weight per label and hash bucket, so these limits bound its size regardless of the training data.
MAX_LABELS = 500
N_BUCKETS = 1 << 15

# Token regex for each tokeniser. Subword pieces of up to three letters also work for scripts written without spaces.
TOKENISERS = {"words": r"[\p{L}\p{M}]++", "pieces": r"[\p{L}\p{M}]{1,3}+"}


def tokenise_text(text: Column, tokeniser: str) -> Column:
    """Lowercase and tokenise the full text, dropping the part of each URL after the scheme."""
    return regexp_extract_all(
        regexp_replace(lower(text), r"://\S*+", ""), lit(TOKENISERS[tokeniser]), 0
    )


def _with_features(df: DataFrame, text: Column, tokeniser: str) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol="_features", numFeatures=N_BUCKETS, binary=True
    )
    return hashing_tf.transform(
        df.withColumn("_tokens", tokenise_text(text, tokeniser))
    ).drop("_tokens")


def build_training_examples(
    records_df: DataFrame, annotations_df: DataFrame, label_col: str, before: datetime
) -> DataFrame:
    """Join each video's latest text to its labels annotated earlier than ``before``, weighted by annotation count."""
    labelled_df = annotations_df.filter(
        (col("annotated_at") < instant(before)) & col(label_col).isNotNull()
    )
    label_counts_df = labelled_df.groupBy(
        "video_id", col(label_col).alias("label")
    ).agg(count("*").alias("weight"))
    texts_df = get_latest_records(records_df, video_text("snippet").alias("text"))
    return label_counts_df.join(texts_df, "video_id").select("text", "label", "weight")


@dataclass(frozen=True)
class TextClassifier:
    """A trained text classifier. ``model`` is None when there are fewer than two ``labels``."""

    tokeniser: str
    labels: Sequence[str]
    model: NaiveBayesModel | None

    @classmethod
    def fit(
        cls, examples_df: DataFrame, tokeniser: str, smoothing: float = 0.1
    ) -> TextClassifier:
        """Train on rows of ``text, label, weight``, tokenising with one of :data:`TOKENISERS`."""
        examples_df = materialize(examples_df, "text-examples")
        labels = sorted(
            row[0]
            for row in examples_df.select("label").distinct().take(MAX_LABELS + 1)
        )
        if len(labels) > MAX_LABELS:
            raise ValueError(f"a classifier takes at most {MAX_LABELS} labels")
        if len(labels) < 2:
            return cls(tokeniser, labels, None)
        indexed_df = examples_df.withColumn(
            "label",
            array_position(nested_literal(labels, "array<string>"), col("label")) - 1,
        )
        estimator = NaiveBayes(
            featuresCol="_features",
            weightCol="weight",
            smoothing=smoothing,
            probabilityCol="_probabilities",
            rawPredictionCol="",
            predictionCol="",
        )
        return cls(
            tokeniser,
            labels,
            estimator.fit(_with_features(indexed_df, col("text"), tokeniser)),
        )

    def with_probabilities(
        self, df: DataFrame, text: Column, output_col: str
    ) -> DataFrame:
        """Add an array column with the probability of each of :attr:`labels` for the full text."""
        if self.model is None:
            return df.withColumn(output_col, array_repeat(lit(1.0), len(self.labels)))
        scored_df = self.model.transform(_with_features(df, text, self.tokeniser))
        return with_column_evaluated_once(
            scored_df, output_col, vector_to_array("_probabilities")
        ).drop("_features", "_probabilities")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the classifier to a new directory."""
        if self.model is not None:
            self.model.save(model_path(model_dir))
        write_model_card(
            spark, model_dir, {"tokeniser": self.tokeniser, "labels": list(self.labels)}
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TextClassifier:
        """Load a saved classifier."""
        card = read_model_card(spark, model_dir)
        model = (
            NaiveBayesModel.load(model_path(model_dir))
            if len(card["labels"]) > 1
            else None
        )
        return cls(card["tokeniser"], card["labels"], model)
