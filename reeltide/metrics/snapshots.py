"""Metric snapshots that record one counter reading per stored video."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from reeltide.functions.columns import all_of
from reeltide.functions.parsing import integer_text
from reeltide.functions.times import to_utc, instant, format_path_timestamp
from reeltide.runtime.progress import ProgressTracker
from reeltide.runtime.scratch import working_tables
from reeltide.sources.catalog import Table
from reeltide.sources.dataset import VIDEO_SOURCE, filter_videos
from reeltide.sources.ids import get_max_id, assign_sequential_ids
from reeltide.sources.videos import get_latest_records

log = logging.getLogger(__name__)

_COUNTER_PATHS = {
    "view_count": "statistics.viewCount",
    "like_count": "statistics.likeCount",
    "comment_count": "statistics.commentCount",
}


def current_readings(
    raw_content: DataFrame, video_records: DataFrame, now: datetime
) -> DataFrame:
    """Build a reading at ``now`` from the latest API record of each stored video that has one.

    A hidden counter is null without affecting the others. A malformed counter makes the whole record unreliable, so
    all three are set to null.
    """
    tracked_ids = filter_videos(raw_content).select(
        col("external_id").alias("video_id")
    )
    latest_records = get_latest_records(video_records, "statistics").join(
        tracked_ids, "video_id", "left_semi"
    )
    is_valid = all_of(
        col(path).isNull() | integer_text(path).isNotNull()
        for path in _COUNTER_PATHS.values()
    )
    return latest_records.select(
        lit(VIDEO_SOURCE).alias("source"),
        col("video_id").alias("external_id"),
        instant(now).alias("fetched_at"),
        *(
            when(is_valid, integer_text(path)).alias(name)
            for name, path in _COUNTER_PATHS.items()
        ),
    )


def take_snapshot(
    snapshots: Table, raw_content: DataFrame, video_records: DataFrame, now: datetime
) -> DataFrame:
    """Append the readings for ``now`` in a single insert and return them. Idempotent for a given ``now``.

    Existing readings may share the timestamp, so the batch is identified by ids above the maximum id when it started.
    """
    progress = ProgressTracker(snapshots.spark, f"{snapshots.folder}/_batches")
    previous_max_id = progress.once(
        format_path_timestamp(now), lambda: get_max_id(snapshots.read())
    )
    partition_filter = snapshots.within(
        [(VIDEO_SOURCE, to_utc(now).date().isoformat())]
    )
    batch_filter = (
        partition_filter
        & (col("fetched_at") == instant(now))
        & (col("id") > previous_max_id)
    )
    with working_tables(raw_content.sparkSession, "snapshot") as materializer:
        new_readings = current_readings(raw_content, video_records, now).join(
            snapshots.read(batch_filter), "external_id", "left_anti"
        )
        snapshots.append(
            assign_sequential_ids(
                materializer(new_readings, "readings"), snapshots.read()
            )
        )
    batch = snapshots.read(batch_filter)
    log.info("the snapshot of %s holds %d readings", now, batch.count())
    return batch
