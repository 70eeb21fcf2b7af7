"""Model persistence helpers. Each model is saved with a model card holding its training parameters and metrics."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit


def model_path(model_dir: str) -> str:
    """Return the path of the Spark ML model within ``model_dir``."""
    return f"{model_dir}/model"


def write_model_card(
    spark: SparkSession, model_dir: str, card: Mapping[str, object]
) -> None:
    """Write the model card. Call this after saving the model, since a missing card indicates an incomplete save."""
    spark.range(1, numPartitions=1).select(lit(json.dumps(card))).write.text(
        f"{model_dir}/card"
    )


def read_model_card(spark: SparkSession, model_dir: str) -> dict:
    """Read the model card of a saved model."""
    return json.loads(spark.read.text(f"{model_dir}/card").first()[0])
