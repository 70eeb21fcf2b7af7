"""Current channel attributes, taken from each channel's latest lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from reeltide.functions.parsing import integer_text
from reeltide.functions.text import is_non_empty
from reeltide.operators.joins import lookup_join
from reeltide.operators.ranking import latest_per_key
from reeltide.sources.videos import get_record_channels


def latest_lookups(lookups_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``channel_id`` and the given columns from each channel's latest lookup."""
    projected_df = lookups_df.filter(is_non_empty("channel_id")).select(
        "channel_id", "fetched_at", "lookup_id", *columns
    )
    return latest_per_key(
        projected_df, ["channel_id"], ["fetched_at", "lookup_id"]
    ).drop("fetched_at", "lookup_id")


def channel_stats(lookups_df: DataFrame) -> DataFrame:
    """Return each channel's current counts. An unparseable count is null, with no fallback to an older lookup."""
    return latest_lookups(
        lookups_df, "subscriber_count", "video_count", "hidden_subscriber_count"
    ).select(
        "channel_id",
        integer_text("subscriber_count").alias("subscriber_count"),
        integer_text("video_count").alias("video_count"),
        col("hidden_subscriber_count").alias("hidden_subscribers"),
    )


def with_channel_stats(
    df: DataFrame,
    stats_df: DataFrame,
    salt_column: str,
    records_df: DataFrame | None = None,
) -> DataFrame:
    """Left join :func:`channel_stats` on ``channel_id`` and add a ``matched`` flag. No row is dropped or duplicated.

    Skewed channels are salted by ``salt_column``. If ``df`` is expensive to compute, pass its source video records as
    ``records_df`` to detect skewed keys from those instead.
    """
    channel_keys_df = None if records_df is None else get_record_channels(records_df)
    flagged_stats_df = stats_df.select(lit(True).alias("matched"), "*")
    joined_df = lookup_join(
        df,
        flagged_stats_df,
        ["channel_id"],
        "left",
        salt_column,
        skewed_like=channel_keys_df,
    )
    return joined_df.withColumn("matched", col("matched").isNotNull())


def channel_metadata_struct() -> Column:
    """Build a payload's ``_channel_metadata`` struct from :func:`with_channel_stats` output; null if unmatched."""
    metadata = struct(
        col("channel_id").alias("channelId"),
        col("subscriber_count").alias("subscriberCount"),
        col("video_count").alias("videoCount"),
        col("hidden_subscribers").alias("hiddenSubscriberCount"),
    )
    return when(col("matched"), metadata)
