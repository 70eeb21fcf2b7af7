"""Trending video classification based on cohort velocity percentiles, engagement, and minimum views and velocity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from reeltide.functions.columns import built_once, nested_literal
from reeltide.operators.windows import SlicedWindow, materialize_if_large


class TrendingThresholds(NamedTuple):
    """Trending thresholds for one content type. Shorts gain views much faster, so they have separate thresholds."""

    min_views: int
    min_views_per_hour: Mapping[str, int]
    low_engagement_below: float


# Thresholds for the trending label.
CATEGORY_PERCENTILE = 0.90
CHANNEL_PERCENTILE = 0.95
MIN_ENGAGEMENT = 0.01
SHORTS_THRESHOLDS = TrendingThresholds(
    1000, {"0_24h": 1000, "24_72h": 500, "3_7d": 200, "7d_plus": 100}, 0.005
)
REGULAR_THRESHOLDS = TrendingThresholds(
    3000, {"0_24h": 200, "24_72h": 100, "3_7d": 50, "7d_plus": 25}, 0.01
)

COHORTS = {"vph_pct_in_category": "category_id", "vph_pct_in_channel": "channel_id"}
RANKING_INPUTS = (
    "video_id",
    "category_id",
    "channel_id",
    "age_bucket",
    "views_per_hour",
)
LABEL_INPUTS = ("is_short", "view_count", "engagement_ratio_raw")


def with_percentiles(
    videos: DataFrame, n_rows: int, within: Sequence[str] = ()
) -> DataFrame:
    """Add each video's exact velocity percentile within its category and within its channel, per age bucket.

    ``n_rows`` is the row count or an upper bound. ``within`` lists additional columns to partition the cohorts by.
    """
    ranked = videos = materialize_if_large(videos, n_rows)
    for output_col, cohort_col in COHORTS.items():
        window = SlicedWindow(
            videos, [*within, cohort_col, "age_bucket"], ["views_per_hour"], n_rows
        )
        ranked = window.percent_rank(ranked, "video_id", output_col)
    return ranked


@built_once
def is_trending() -> Column:
    """Build the trending label from the percentiles, :data:`RANKING_INPUTS` and :data:`LABEL_INPUTS`."""

    def meets_thresholds(thresholds: TrendingThresholds) -> Column:
        min_velocity = nested_literal(thresholds.min_views_per_hour, "map<string,int>")[
            col("age_bucket")
        ]
        return (col("view_count") >= thresholds.min_views) & (
            col("views_per_hour") >= min_velocity
        )

    in_top_percentile = (col("vph_pct_in_category") >= CATEGORY_PERCENTILE) | (
        col("vph_pct_in_channel") >= CHANNEL_PERCENTILE
    )
    has_min_engagement = col("engagement_ratio_raw") >= MIN_ENGAGEMENT
    return (
        in_top_percentile
        & has_min_engagement
        & when(col("is_short"), meets_thresholds(SHORTS_THRESHOLDS)).otherwise(
            meets_thresholds(REGULAR_THRESHOLDS)
        )
    )


def trending_reason(
    on_chart: Column, is_short: Column, views: Column, engagement: Column
) -> Column:
    """Return the main reason for a video's trending status: platform chart, missed threshold, or else percentile."""

    def get_failure_reason(content_type: str, thresholds: TrendingThresholds) -> Column:
        has_low_engagement = engagement < thresholds.low_engagement_below
        return when(has_low_engagement, f"{content_type}_low_engagement").when(
            views < thresholds.min_views, f"{content_type}_low_views"
        )

    return coalesce(
        when(on_chart, "yt_most_popular"),
        when(is_short, get_failure_reason("shorts", SHORTS_THRESHOLDS)).otherwise(
            get_failure_reason("regular", REGULAR_THRESHOLDS)
        ),
        lit("velocity_percentile"),
    )
