"""Cluster videos into performance profiles by velocity, duration and engagement."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
)

from reeltide.runtime.scratch import materialize

MART_INPUTS = (
    "video_id",
    "view_count",
    "duration_seconds",
    "views_per_hour",
    "engagement_ratio_raw",
)

# Higher ratios are outliers from videos with very few views, and would otherwise form their own clusters.
_MAX_ENGAGEMENT = 0.25
_POINTS_PER_PARTITION = 50_000
_MAX_PARTITIONS = 20_000


def cluster_performance_profiles(
    mart_df: DataFrame, n_profiles: int = 8, seed: int = 1
) -> DataFrame:
    """Assign a k-means ``cluster_no`` to each video with views and a duration, scaling features to unit variance.

    The points are repartitioned and sorted deterministically by value, so the random initialisation and the resulting
    clusters do not depend on the physical layout of the input.
    """
    metrics = {
        "log_velocity": log1p("views_per_hour"),
        "log_duration": log1p("duration_seconds"),
        "engagement": least(
            greatest("engagement_ratio_raw", lit(0.0)), lit(_MAX_ENGAGEMENT)
        ),
    }
    valid_df = mart_df.filter((col("view_count") > 0) & (col("duration_seconds") > 0))
    videos_df = materialize(
        valid_df.withColumns(metrics).select("video_id", *metrics), "profile-measures"
    )
    n_videos, *stddevs = videos_df.agg(count("*"), *map(stddev_pop, metrics)).first()
    # Round to nine significant digits to remove floating-point differences caused by summation order.
    scaled = [
        col(name) / float(f"{stddev:.9g}")
        for name, stddev in zip(metrics, stddevs, strict=True)
        if stddev
    ]
    if not scaled:
        return videos_df.withColumn("cluster_no", lit(0))

    features = array_to_vector(array(*scaled))
    n_partitions = min(math.ceil(n_videos / _POINTS_PER_PARTITION), _MAX_PARTITIONS)
    points_df = videos_df.repartition(n_partitions, "video_id").sortWithinPartitions(
        *metrics
    )
    kmeans = KMeans(
        k=n_profiles, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_no"
    )
    model = kmeans.fit(points_df.select(features.alias("features")))
    return model.transform(videos_df.withColumn("features", features)).drop("features")
