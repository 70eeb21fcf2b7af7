"""L2-regularised logistic regression on unstandardised sparse features. Spark ML aggregates gradients on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit

from reeltide.llm.batches import struct_array

# Training runs until the loss converges, which can take more iterations than Spark's default limit.
_FIT_STEPS = 10_000
_BALLAST = 1e12


def build_sparse_vectors(indices: pa.ListArray, values: np.ndarray) -> pa.Array:
    """Build sparse vectors in Spark ML's storage format, with ``values`` at the sorted ``indices`` and 0 elsewhere."""
    return struct_array(
        type=np.zeros(len(indices), np.int8),
        size=np.full(len(indices), len(values), np.int32),
        indices=indices,
        values=pa.ListArray.from_arrays(
            indices.offsets, values[indices.values.to_numpy()]
        ),
    )


def _variance_padding_row(
    spark: SparkSession, n_features: int, total_weight: float
) -> DataFrame:
    """Build a row with negligible weight and values large enough to add 1 to the variance of every feature.

    Spark's solver always divides each feature by its standard deviation. When that is near 0, the penalty becomes so
    steep that training takes thousands of iterations. This row only affects convergence speed, not the solution.
    """
    features = array_to_vector(
        array_repeat(lit(_BALLAST), col("id").cast("int"))
    ).alias("features")
    row = spark.range(n_features, n_features + 1, numPartitions=1)
    return row.select(
        features, lit(0).alias("label"), lit(total_weight / _BALLAST**2).alias("weight")
    )


def fit_ridge(
    df: DataFrame, n_features: int, total_weight: float, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit coefficients and an intercept to ``features, label, weight`` rows whose weights sum to ``total_weight``."""
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / total_weight,
        standardization=False,
        maxIter=_FIT_STEPS,
    )
    model = estimator.fit(
        df.unionByName(_variance_padding_row(df.sparkSession, n_features, total_weight))
    )
    return model.coefficients.toArray(), model.intercept
