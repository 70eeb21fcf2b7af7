"""Great-circle distances between each channel's consecutive recording locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from reeltide.functions.geo import great_circle_distance, is_on_globe
from reeltide.functions.text import is_non_empty
from reeltide.operators.windows import SlicedWindow


def distances_between_recordings(records_df: DataFrame) -> DataFrame:
    """For each record with a channel and valid coordinates, compute the distance from the channel's previous one."""
    geotagged_df = records_df.select(
        "fetch_id",
        "fetched_at",
        col("snippet.channelId").alias("channel_id"),
        "recording_details.*",
    ).filter(is_non_empty("channel_id") & is_on_globe("latitude", "longitude"))
    window = SlicedWindow(geotagged_df, ["channel_id"], ["fetched_at", "fetch_id"])
    lagged_df = window.previous(
        geotagged_df, struct("fetch_id", "latitude", "longitude"), "before"
    )
    coordinate_columns = (
        "before.latitude",
        "before.longitude",
        "latitude",
        "longitude",
    )
    return lagged_df.select(
        "fetch_id",
        "channel_id",
        col("before.fetch_id").alias("previous_fetch_id"),
        great_circle_distance(*coordinate_columns, unit="mi").alias("distance_mi"),
        great_circle_distance(*coordinate_columns, unit="km").alias("distance_km"),
    )
