"""Aggregate the links in video descriptions by host and UTM campaign."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    inline,
    sort_array,
    struct,
    transform,
    when,
)

from reeltide.functions.columns import bind
from reeltide.functions.urls import links_in, url_host, url_parameter
from reeltide.mart.staging import parse_count, parse_video_documents

_UTM_PARAMETERS = ("utm_source", "utm_medium", "utm_campaign")


def _parse_campaign(link: Column) -> Column:
    return struct(
        url_host(link).alias("host"),
        *(url_parameter(link, name).alias(name) for name in _UTM_PARAMETERS),
    )


def aggregate_link_campaigns(raw: DataFrame) -> DataFrame:
    """Return the description link count, distinct video count and total views per host and UTM parameters.

    Each video's links are sorted so that duplicates are adjacent, and only the first occurrence counts the video. This
    turns the distinct count into a plain sum, allowing partial aggregation before the only shuffle.
    """
    videos = parse_video_documents(
        raw, "snippet struct<description string>, statistics struct<viewCount string>"
    )
    campaigns = sort_array(transform(links_in("snippet.description"), _parse_campaign))

    def flag_first_occurrences(sorted_campaigns: Column) -> Column:
        def flag_campaign(campaign: Column, index: Column) -> Column:
            is_duplicate = campaign.eqNullSafe(get(sorted_campaigns, index - 1))
            return struct(campaign.alias("campaign"), (~is_duplicate).alias("first"))

        return transform(sorted_campaigns, flag_campaign)

    links = videos.select(
        parse_count("viewCount").alias("views"),
        inline(bind(campaigns, flag_first_occurrences)),
    )
    return links.groupBy(
        "campaign.host", *(f"campaign.{name}" for name in _UTM_PARAMETERS)
    ).agg(
        count("*").alias("n_links"),
        count_if("first").alias("n_videos"),
        F.sum(when(col("first"), col("views"))).alias("total_views"),
    )
