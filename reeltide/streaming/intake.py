"""Streaming ingestion jobs for landed documents and video records."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide.channels.lookups import channel_stats, with_channel_stats
from reeltide.functions.text import is_non_empty
from reeltide.gates.language import Detector, detect_by_stop_words
from reeltide.gates.rules import GateRules
from reeltide.gates.verdicts import with_verdicts
from reeltide.plans.documents import (
    DOCUMENT_KEY,
    build_documents,
    get_earliest_copies,
    filter_new_documents,
)
from reeltide.runtime.scratch import materialize, working_tables
from reeltide.runtime.sizing import fits_broadcast
from reeltide.sources.catalog import Table
from reeltide.sources.lake import landed_documents
from reeltide.streaming.feed import StreamJob, held


class NewDocuments(StreamJob):
    """Appends new landed documents to ``documents``, keeping the first copy of each to arrive.

    Duplicates can arrive arbitrarily late, so ids are checked against the target table instead of expiring state.
    The table is bucketed, so the lookup does not shuffle it. This also deduplicates against documents written by
    other jobs and makes batch retries idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, documents: Table):
        super().__init__(spark, folder)
        self._documents = documents
        self._origins = self.batch_table("origins")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        existing_df = self._documents.read()
        landed_df = landed_documents(batch).select(
            "source", "external_id", "object_key", "last_modified", "title"
        )
        with working_tables(self.spark, "new-documents") as materializer:
            new_df = materializer(
                filter_new_documents(get_earliest_copies(landed_df), existing_df),
                "chosen",
            )
            self.append_batch(self._origins, new_df, batch_id, DOCUMENT_KEY)
            self._documents.append(build_documents(new_df, batch, existing_df))

    def result(self) -> DataFrame:
        """Return the documents ingested by this stream, each with its source object."""
        return self._origins.read().drop("batch_id")


class RelevantVideos(StreamJob):
    """Stores the video records that have an id and pass the gates, enriched with channel statistics.

    The channel lookups are aggregated once at initialization rather than for every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: GateRules,
        lookups: DataFrame,
        detector: Detector = detect_by_stop_words,
    ):
        super().__init__(spark, folder)
        self._rules = rules
        self._detector = detector
        self._channels = materialize(channel_stats(lookups), "channel-stats")
        self._videos = self.batch_table("videos")

    def prepare(self, stream: DataFrame) -> DataFrame:
        evaluated_df = with_verdicts(
            stream.filter(is_non_empty("video_id")), self._rules, self._detector
        )
        channel_id = col("snippet.channelId").alias("channel_id")
        annotation_columns = ["detected_language", "category_name", "detected_topics"]
        return evaluated_df.filter("is_relevant").select(
            *stream.columns, channel_id, *annotation_columns
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # The join rescans the batch only when it has to detect skewed channel keys.
        with (
            nullcontext(batch) if fits_broadcast(self._channels) else held(batch)
        ) as relevant_df:
            enriched_df = with_channel_stats(relevant_df, self._channels, "fetch_id")
            self.append_batch(self._videos, enriched_df, batch_id, ["fetch_id"])

    def result(self) -> DataFrame:
        return self._videos.read().drop("batch_id")
