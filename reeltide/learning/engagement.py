"""Predict whether a video will reach high engagement, using features available at publish time."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    lit,
    log10,
    transform,
)

from reeltide.functions.times import instant
from reeltide.learning.store import model_path, write_model_card
from reeltide.mart.features import TITLE_SIGNALS
from reeltide.runtime.scratch import materialize

_CATEGORICAL_FEATURES = (
    "channel_id",
    "category_id",
    "content_type",
    "content_length_bucket",
    "day_of_week",
    *TITLE_SIGNALS,
)
FEATURE_INPUTS = (*_CATEGORICAL_FEATURES, "detected_topics", "channel_subscriber_count")
MART_INPUTS = (
    "video_id",
    "published_at",
    "view_count",
    "engagement_tier",
    *FEATURE_INPUTS,
)

# Feature hashing keeps the model size fixed regardless of the number of channels.
_N_BUCKETS = 1 << 16
_MAX_ITERATIONS = 25
# The L2 penalty is this value divided by the number of examples: a fixed prior whose influence shrinks with more data.
_PRIOR_STRENGTH = 2.0


def _feature_tokens() -> Column:
    """Encode each feature as a ``name=value`` token. None depend on views, likes or comments (no target leakage)."""

    def make_token(name: str, value: Column) -> Column:
        return concat_ws("=", lit(name), value.cast("string"))

    subscriber_bucket = floor(2 * log10("channel_subscriber_count"))
    scalar_tokens = [make_token(name, col(name)) for name in _CATEGORICAL_FEATURES]
    scalar_tokens += [
        make_token("audience", subscriber_bucket),
        make_token("main_topic", get("detected_topics", 0)),
    ]
    return concat(
        array(*scalar_tokens),
        transform("detected_topics", lambda topic: make_token("topic", topic)),
    )


def _with_features(videos_df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_N_BUCKETS, binary=True
    ).transform(videos_df)


def _with_probability(videos_df: DataFrame, model_dir: str) -> DataFrame:
    scored_df = LogisticRegressionModel.load(model_path(model_dir)).transform(
        _with_features(videos_df)
    )
    return scored_df.select(
        *videos_df.columns, vector_to_array("probability")[1].alias("probability")
    ).drop("traits")


def score_videos(mart_df: DataFrame, model_dir: str) -> DataFrame:
    """Add a saved model's ``probability`` of high engagement. Requires the :data:`FEATURE_INPUTS` columns."""
    return _with_probability(mart_df.withColumn("traits", _feature_tokens()), model_dir)


def train_and_score(
    mart_df: DataFrame, split_at: datetime, model_dir: str
) -> DataFrame:
    """Fit a logistic regression on videos published before ``split_at`` and score the rest as a holdout set.

    Videos without views are excluded. The model is saved with its hyperparameters and holdout ROC AUC.
    """
    spark = mart_df.sparkSession
    labelled_df = mart_df.filter(
        col("published_at").isNotNull() & (col("view_count") > 0)
    ).select(
        "video_id",
        (col("published_at") >= instant(split_at)).alias("held_out"),
        (col("engagement_tier") == "high").cast("double").alias("label"),
        _feature_tokens().alias("traits"),
    )
    examples_df = materialize(labelled_df, "engagement-examples")
    train_df = examples_df.filter(~col("held_out")).select("label", "traits")
    n_training = train_df.count()

    # Add-one smoothing of the base rate keeps the fit well defined when a class is missing from the training data.
    smoothing_df = spark.range(2, numPartitions=1).select(
        col("id").cast("double"), array().cast("array<string>")
    )
    params = {
        "regParam": _PRIOR_STRENGTH / (n_training + 2),
        "maxIter": _MAX_ITERATIONS,
        "standardization": False,
    }
    model = LogisticRegression(family="binomial", **params).fit(
        _with_features(train_df.union(smoothing_df))
    )
    model.save(model_path(model_dir))

    scored_df = materialize(
        _with_probability(examples_df.filter("held_out"), model_dir),
        "engagement-scores",
    )
    n_held_out, n_positive = scored_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    model_card = {
        "parameters": {**params, "numFeatures": _N_BUCKETS},
        "published_before": split_at.isoformat(),
        "n_training": n_training,
        "n_held_out": n_held_out,
        "held_out_auc": (
            evaluator.evaluate(scored_df) if 0 < n_positive < n_held_out else None
        ),
    }
    write_model_card(spark, model_dir, model_card)
    return scored_df.select(
        "video_id", (col("label") == 1).alias("is_high_engagement"), "probability"
    )
