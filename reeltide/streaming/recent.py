"""Streaming deduplication of video records within a time window, using expiring state."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reeltide.functions.text import is_non_empty
from reeltide.functions.times import MICROS_PER_DAY, shift
from reeltide.runtime.shipping import ship_library
from reeltide.sources.dataset import filter_videos
from reeltide.streaming.feed import StreamJob, union_with_stateful_output, taken_apart

log = logging.getLogger(__name__)

DEDUP_WINDOW_DAYS = 7
WATERMARK_DELAY = "1 hour"

_OUTPUT_SCHEMA = "fetch_id bigint, judged_from bigint"
_STATE_SCHEMA = "video_ids array<string>, paused_until array<bigint>"


def _iter_sorted_records(
    arrivals: Iterable[pd.DataFrame],
) -> Iterator[tuple[str, int, int]]:
    """Yield (video id, event time, fetch id), sorted by time and fetch id. Each record is buffered as three integers."""
    code_by_video_id: dict[str, int] = {}
    chunks = []
    for pdf in arrivals:
        codes = [
            code_by_video_id.setdefault(video_id, len(code_by_video_id))
            for video_id in pdf["video_id"].tolist()
        ]
        chunks.append(np.column_stack([pdf["micros"], pdf["fetch_id"], codes]))
    records = np.concatenate(chunks)
    video_ids = list(code_by_video_id)
    for index in np.lexsort((records[:, 1], records[:, 0])):
        event_time, fetch_id, code = records[index].tolist()
        yield video_ids[code], event_time, fetch_id


def _deduplicate_group(
    _group: tuple[int], arrivals: Iterable[pd.DataFrame], state: GroupState, pause: int
) -> Iterator[pd.DataFrame]:
    """Yield a group's accepted fetch ids (one null if none), each with the group's earliest event time in the batch.

    An accepted record opens a deduplication window of ``pause`` microseconds. The state holds the inclusive window
    end for each video in the group. It times out when the watermark passes the earliest end, so expired videos are
    evicted even if the group receives no new records.
    """
    window_ends = dict(zip(*state.get, strict=True)) if state.exists else {}
    if not state.hasTimedOut:
        accepted_ids, min_event_time = [], None
        for video_id, event_time, fetch_id in _iter_sorted_records(arrivals):
            min_event_time = event_time if min_event_time is None else min_event_time
            if video_id not in window_ends or event_time > window_ends[video_id]:
                accepted_ids.append(fetch_id)
                window_ends[video_id] = event_time + pause
        yield pd.DataFrame(
            {"fetch_id": accepted_ids or [None], "judged_from": min_event_time},
            dtype=object,
        )
    watermark_ms = state.getCurrentWatermarkMs()
    if active_windows := {
        video_id: end
        for video_id, end in window_ends.items()
        if end // 1000 + 1 >= watermark_ms
    }:
        state.update((list(active_windows), list(active_windows.values())))
        state.setTimeoutTimestamp(
            max(min(active_windows.values()) // 1000, watermark_ms) + 1
        )
    else:
        state.remove()


def _find_late_records(records_df: DataFrame, deduped_df: DataFrame) -> DataFrame:
    """Return the records dropped by the watermark.

    The watermark is global, so late records are older than every record that reached the stateful operator.
    """
    (min_event_time,) = deduped_df.agg(F.min("judged_from")).first()
    return (
        records_df
        if min_event_time is None
        else records_df.where(unix_micros("fetched_at") < min_event_time)
    )


class FreshRecords(StreamJob):
    """Keeps the video records that have an id, unless their video was stored or accepted in the preceding ``days``.

    A dropped duplicate does not extend the deduplication window, so a recurring video is accepted again once the
    window ends. Within a batch, records are processed by event time and then by id. ``dropDuplicatesWithinWatermark``
    guarantees neither: it keeps an arbitrary duplicate from each batch, and evicts state only between batches.

    Batches should arrive in event-time order. A video is evicted once the stream is ``lateness`` past the end of its
    window, so records behind that watermark cannot be deduplicated and go to :meth:`late_records`. Only ids and
    timestamps are shuffled to the state store, so even a video that makes up a third of a batch causes little skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored_df: DataFrame,
        days: int = DEDUP_WINDOW_DAYS,
        lateness: str = WATERMARK_DELAY,
    ):
        super().__init__(spark, folder)
        ship_library(spark)
        self._stored = filter_videos(stored_df).select(
            "external_id", col("fetched_at").alias("stored_at")
        )
        self._days, self._lateness = days, lateness
        self._passed, self._late = self.batch_table("records"), self.batch_table(
            "late_records"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events_df = stream.select("video_id", "fetch_id", "fetched_at").withWatermark(
            "fetched_at", self._lateness
        )
        dedup_fn = partial(_deduplicate_group, pause=self._days * MICROS_PER_DAY)
        deduped_df = (
            self._candidates(events_df)
            .withColumns(
                {
                    "micros": unix_micros("fetched_at"),
                    "state_group": self.state_group("video_id"),
                }
            )
            .groupBy("state_group")
            .applyInPandasWithState(
                dedup_fn,
                _OUTPUT_SCHEMA,
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        return union_with_stateful_output(stream, deduped_df)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with taken_apart(batch) as (records_df, deduped_df):
            self.append_batch(
                self._passed,
                records_df.join(deduped_df, "fetch_id", "left_semi"),
                batch_id,
                ["fetch_id"],
            )
            late_df = self._candidates(_find_late_records(records_df, deduped_df))
            if n_late := late_df.count():
                self.append_batch(self._late, late_df, batch_id, ["fetch_id"])
                log.warning(
                    "%d records came too late to be judged; they are in %s",
                    n_late,
                    self._late.name,
                )

    def result(self) -> DataFrame:
        return self._passed.read().drop("batch_id")

    def late_records(self) -> DataFrame:
        """Return the late records that might otherwise have been accepted, for a batch job to reprocess."""
        return (
            self._late.read().drop("batch_id")
            if self._late.exists()
            else self.result().limit(0)
        )

    def _candidates(self, records_df: DataFrame) -> DataFrame:
        """Return the records that have an id and whose video was not stored within the deduplication window."""
        in_window = col("stored_at").between(
            shift("fetched_at", -self._days, "day"), col("fetched_at")
        )
        is_stored = (col("video_id") == col("external_id")) & in_window
        return records_df.where(is_non_empty("video_id")).join(
            self._stored, is_stored, "left_anti"
        )
