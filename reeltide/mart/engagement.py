"""Engagement metrics based on likes and comments per view."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from reeltide.functions.numbers import exact_percent, to_wide_decimal

# Inclusive lower bound on the engagement ratio for each tier. Lower ratios fall into the last tier.
TIER_FLOORS = {"high": 0.10, "medium": 0.05, "low": 0.01}
TIERS = (*TIER_FLOORS, "very_low")


def engagement_ratio(views: Column, likes: Column, comments: Column) -> Column:
    """Return (likes + comments) / views, or 0 without views. May exceed 1, or be negative for negative counts."""
    return when(views > 0, (likes.cast("double") + comments) / views).otherwise(0.0)


def engagement_rate(views: Column, likes: Column, comments: Column) -> Column:
    """Return the engagement ratio as an exact percentage with two decimal places."""
    return when(
        views > 0,
        exact_percent(
            to_wide_decimal(likes) + to_wide_decimal(comments), to_wide_decimal(views)
        ),
    ).otherwise(0)


def engagement_tier(ratio: Column) -> Column:
    """Map the unrounded engagement ratio to one of :data:`TIERS`."""
    return coalesce(
        *(when(ratio >= threshold, tier) for tier, threshold in TIER_FLOORS.items()),
        lit(TIERS[-1]),
    )
