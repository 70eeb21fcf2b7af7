"""Approximate velocity quantiles per category cohort, using mergeable sketches to avoid sorting the videos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, percentile_approx

from reeltide.functions.columns import nested_literal
from reeltide.operators.joins import lookup_join
from reeltide.operators.windows import with_count_below
from reeltide.runtime.scratch import materialize

_COHORT_COLUMNS = ["category_id", "age_bucket"]

# A quantile's rank error is at most the cohort size divided by this value.
_PERCENTILE_ACCURACY = 2_000
_N_QUANTILES = 255


def compute_velocity_cutoffs(mart_df: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p95 of views per hour for each category cohort."""
    percentiles = {"p50": 0.50, "p90": 0.90, "p95": 0.95}
    cutoffs = percentile_approx(
        "views_per_hour", list(percentiles.values()), _PERCENTILE_ACCURACY
    )
    cutoff_columns = (cutoffs[i].alias(name) for i, name in enumerate(percentiles))
    return mart_df.groupBy(*_COHORT_COLUMNS).agg(
        count("*").alias("n_videos"), *cutoff_columns
    )


def estimate_percentiles(mart_df: DataFrame) -> DataFrame:
    """Estimate each video's velocity percentile in its category cohort, to within half a percentage point.

    Each cohort is summarised by the quantiles at the midpoints of 255 equal-frequency bins. A video's rank is derived
    from the number of quantiles below its velocity, and is exact in cohorts with fewer videos than quantiles.
    """
    videos_df = materialize(
        mart_df.select("video_id", *_COHORT_COLUMNS, "views_per_hour"), "velocities"
    )
    midpoints = nested_literal(
        [(i + 0.5) / _N_QUANTILES for i in range(_N_QUANTILES)], "array<double>"
    )
    cohorts_df = videos_df.groupBy(*_COHORT_COLUMNS).agg(
        count("*").alias("size"),
        percentile_approx("views_per_hour", midpoints, _PERCENTILE_ACCURACY).alias(
            "marks"
        ),
    )
    joined_df = lookup_join(
        videos_df,
        cohorts_df,
        _COHORT_COLUMNS,
        "inner",
        spread_by="video_id",
        nulls_match=True,
    )
    approx_rank = least(
        F.round(col("marks_below") * col("size") / _N_QUANTILES), col("size") - 1
    )
    return with_count_below(
        joined_df, "marks_below", "marks", "views_per_hour", _N_QUANTILES
    ).select(
        *videos_df.columns,
        (approx_rank / greatest(col("size") - 1, lit(1))).alias("approx_pct"),
    )
