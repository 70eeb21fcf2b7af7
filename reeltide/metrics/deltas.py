"""View count deltas over a time horizon, measured against the latest reading that is at least that old."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, struct, when

from reeltide.functions.times import shift
from reeltide.operators.asof import as_of_join
from reeltide.operators.joins import lookup_join
from reeltide.operators.windows import SlicedWindow
from reeltide.sources.dataset import filter_videos

DEFAULT_HORIZONS = (24, 48)

# Fields needed to compute deltas. Order matters: readings are compared field by field to find the latest.
READING_FIELDS = ("fetched_at", "id", "view_count")


def view_series(readings: DataFrame) -> DataFrame:
    """Select ``external_id`` and the :data:`READING_FIELDS` from all video readings."""
    return filter_videos(readings).select("external_id", *READING_FIELDS)


def _view_delta(views: Column, prior_views: Column) -> Column:
    """Return ``views - prior_views``: null if ``views`` is null, 0 if only ``prior_views`` is null."""
    return views - coalesce(prior_views, views)


def latest_reading_times(series: DataFrame) -> DataFrame:
    """Return the timestamp of each video's latest reading as ``latest_at``."""
    return series.groupBy("external_id").agg(F.max("fetched_at").alias("latest_at"))


def anchor_readings(
    series: DataFrame,
    latest_times: DataFrame,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
) -> DataFrame:
    """Return each video's ``latest`` reading and a ``priors`` array with one baseline reading per horizon.

    A baseline is the most recent reading that precedes ``latest`` by at least the horizon, in hours. ``latest_times``
    is the output of :func:`latest_reading_times` for the videos to include. Uses a salted join and an aggregation
    instead of a window, so that a heavily polled video is spread across many tasks.
    """
    reading = struct(*READING_FIELDS)
    priors = [
        F.max(when(col("fetched_at") <= shift("latest_at", -hours, "hour"), reading))
        for hours in horizons
    ]
    return (
        lookup_join(series, latest_times, ["external_id"], "inner", spread_by="id")
        .groupBy("external_id")
        .agg(F.max(reading).alias("latest"), array(*priors).alias("priors"))
    )


def deltas_from_anchors(
    anchors: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Compute one ``delta_views_<h>h`` column per horizon from the output of :func:`anchor_readings`."""
    views = col("latest.view_count")
    delta_cols = (
        _view_delta(views, col("priors")[index]["view_count"]).alias(
            f"delta_views_{hours}h"
        )
        for index, hours in enumerate(horizons)
    )
    latest_at = col("latest.fetched_at").alias("latest_at")
    return anchors.select(
        "external_id", latest_at, views.alias("latest_views"), *delta_cols
    )


def latest_view_deltas(
    readings: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Compute each video's view delta over each of ``horizons`` (in hours), as of its latest reading."""
    series = view_series(readings)
    return deltas_from_anchors(
        anchor_readings(series, latest_reading_times(series), horizons), horizons
    )


def rolling_gains(readings: DataFrame, hours: int = 24) -> DataFrame:
    """Compute the view delta over the trailing ``hours`` for every video reading, with the baseline reading's id."""
    series = view_series(readings)
    with_prior = as_of_join(
        series,
        series,
        keys=["external_id"],
        at=shift("fetched_at", -hours, "hour"),
        history_time="fetched_at",
        tiebreak="id",
        value=struct("id", "view_count"),
        name="prior",
    )
    delta = _view_delta(col("view_count"), col("prior.view_count")).alias(
        f"delta_views_{hours}h"
    )
    return with_prior.select(
        "id", "external_id", "fetched_at", col("prior.id").alias("prior_id"), delta
    )


def find_view_drops(readings: DataFrame) -> DataFrame:
    """Find video readings whose view count is below the previous non-null count. Deltas across them are unreliable."""
    series = view_series(readings).filter(col("view_count").isNotNull())
    window = SlicedWindow(series, ["external_id"], ["fetched_at", "id"])
    with_previous = window.previous(series, struct("id", "view_count"), "before")
    views_lost = col("before.view_count") - col("view_count")
    return with_previous.filter(views_lost > 0).select(
        "id",
        "external_id",
        "fetched_at",
        "view_count",
        col("before.id").alias("previous_id"),
        views_lost.alias("views_lost"),
    )
