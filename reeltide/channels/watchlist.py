"""Handle resolution and upload lists for the competitor channel watchlist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    regexp_replace,
)

from reeltide.channels.lookups import latest_lookups
from reeltide.functions.columns import ColumnLike
from reeltide.functions.parsing import readable_time
from reeltide.functions.text import is_non_empty, null_if_empty, strip_white_space
from reeltide.operators.joins import lookup_join
from reeltide.operators.ranking import earliest_per_key, top_per_group
from reeltide.operators.values import collect_ordered_lists
from reeltide.sources.videos import get_latest_records, get_record_channels

# 10 pages of 50 results each.
UPLOADS_PER_CHANNEL = 500


def normalise_handle(handle: ColumnLike) -> Column:
    """Normalise a handle to lower case with a single leading ``@``. Return null if the name is empty."""
    name = lower(regexp_replace(strip_white_space(handle), r"\A@+", ""))
    return concat(lit("@"), null_if_empty(name))


def resolve_handles(watchlist_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Left join each distinct watchlist handle to the channel that currently owns it.

    Unmatched handles get null channel columns. If several channels share a handle, the smallest channel id is used.
    """
    handles_df = (
        watchlist_df.groupBy(normalise_handle("channel_handle").alias("handle"))
        .agg(count("*").alias("n_entries"))
        .filter(col("handle").isNotNull())
    )
    channels_df = latest_lookups(lookups_df, "handle", "title", "uploads_playlist")
    handle_owners_df = earliest_per_key(
        channels_df.withColumn("handle", normalise_handle("handle")),
        ["handle"],
        ["channel_id"],
    )
    return handles_df.join(handle_owners_df, "handle", "left")


def get_latest_uploads(
    resolved_df: DataFrame, records_df: DataFrame, limit: int = UPLOADS_PER_CHANNEL
) -> DataFrame:
    """Return the ids and titles of the latest ``limit`` videos for each handle in ``resolved_df``.

    The arrays are empty for unmatched handles and for channels without an uploads playlist.
    """
    playlist_channels_df = resolved_df.filter(is_non_empty("uploads_playlist")).select(
        "channel_id", "handle"
    )
    videos_df = get_latest_records(
        records_df,
        col("snippet.channelId").alias("channel_id"),
        "snippet.title",
        "snippet.publishedAt",
    )
    uploads_df = lookup_join(
        videos_df,
        playlist_channels_df,
        ["channel_id"],
        "inner",
        "video_id",
        skewed_like=get_record_channels(records_df),
    )
    latest_df = top_per_group(
        uploads_df,
        ["handle"],
        [readable_time("publishedAt").desc_nulls_last(), "video_id"],
        limit,
    )
    array_columns = {"video_ids": "video_id", "titles": "title"}
    joined_df = resolved_df.join(
        collect_ordered_lists(latest_df, ["handle"], ["place"], array_columns),
        "handle",
        "left",
    )
    return joined_df.select(
        "handle",
        "channel_id",
        *(coalesce(name, array()).alias(name) for name in array_columns),
    )
