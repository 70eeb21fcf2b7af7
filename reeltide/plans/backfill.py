"""Backfill channel statistics for stored videos that were ingested without them."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_json, when

from reeltide.channels.lookups import (
    channel_metadata_struct,
    channel_stats,
    with_channel_stats,
)
from reeltide.functions.parsing import set_json_field, with_json_object
from reeltide.functions.text import is_non_empty
from reeltide.operators.joins import bloom_filter_join
from reeltide.runtime.scratch import materialize
from reeltide.sources.catalog import Table, scans_split_by_size
from reeltide.sources.dataset import filter_videos

log = logging.getLogger(__name__)

_PAYLOAD_FIELDS = "snippet struct<channelId string>, _channel_metadata string"


class BackfillReport(NamedTuple):
    """The number of channels with videos missing statistics, the updated row count, and each updated row's ``id``."""

    channels_to_backfill: int
    rows_updated: int
    updated_ids: DataFrame


def backfill_channels(
    documents: Table, lookups_df: DataFrame, channel_limit: int | None = None
) -> BackfillReport:
    """Backfill missing ``_channel_metadata`` from each channel's latest lookup, leaving all other fields unchanged.

    ``channel_limit`` restricts the run to the first N channels that have a lookup; the next run continues with the
    rest. Payloads are parsed once into a narrow DataFrame of patches, which is joined on the table's unique id to
    avoid skew from large channels. Only date partitions with patched rows are overwritten, and a rerun picks up any
    rows left by an interrupted run.
    """
    parsed_df = with_json_object(
        filter_videos(documents.read()), "payload", _PAYLOAD_FIELDS
    )
    missing_df = parsed_df.filter(
        col("doc._channel_metadata").isNull() & is_non_empty("doc.snippet.channelId")
    )
    channel_id = col("doc.snippet.channelId").alias("channel_id")
    pending_df = materialize(
        missing_df.select("id", "source", "fetched_at", channel_id), "backfill"
    )

    patch = to_json(channel_metadata_struct(), {"ignoreNullFields": "false"})
    patches_df = (
        with_channel_stats(pending_df, channel_stats(lookups_df), "id")
        .filter("matched")
        .withColumn("patch", patch)
    )
    if channel_limit is not None:
        channels_df = (
            patches_df.select("channel_id")
            .distinct()
            .orderBy("channel_id")
            .limit(channel_limit)
        )
        patches_df = patches_df.filter(
            col("channel_id") <= channels_df.agg(F.max("channel_id")).scalar()
        )
    patches_df = materialize(
        patches_df.select("id", "source", "fetched_at", "patch"), "patches"
    )
    report = BackfillReport(
        pending_df.select("channel_id").distinct().count(),
        patches_df.count(),
        patches_df.select("id"),
    )

    if report.rows_updated:
        patched_payload = set_json_field("payload", "_channel_metadata", col("patch"))
        payload = when(col("patch").isNotNull(), patched_payload).otherwise(
            col("payload")
        )
        partitions = documents.partitions_of(patches_df)
        existing_df = documents.read(documents.within(partitions))
        updated_df = bloom_filter_join(
            existing_df, patches_df.select("id", "patch"), ["id"], "left"
        ).withColumn("payload", payload)
        with scans_split_by_size(existing_df.sparkSession):
            documents.replace_partitions(updated_df.select(*existing_df.columns))
    log.info(
        "%d channels to backfill, %d rows updated",
        report.channels_to_backfill,
        report.rows_updated,
    )
    return report
