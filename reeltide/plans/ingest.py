"""Ingestion pipeline: deduplicate, filter and enrich landed API responses, then write new videos to table and lake."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    upper,
    when,
)

from reeltide.channels.lookups import (
    channel_metadata_struct,
    channel_stats,
    with_channel_stats,
)
from reeltide.channels.watchlist import normalise_handle
from reeltide.functions.parsing import readable_time
from reeltide.functions.times import instant
from reeltide.gates.language import Detector, detect_by_stop_words
from reeltide.gates.rules import GateRules
from reeltide.gates.verdicts import with_verdicts
from reeltide.operators.joins import lookup_join, bloom_filter_join
from reeltide.operators.ranking import earliest_per_key, top_per_group
from reeltide.plans.documents import DOCUMENT_KEY
from reeltide.runtime.scratch import materialize
from reeltide.runtime.sizing import repartition_across_cores
from reeltide.sources.catalog import Table
from reeltide.sources.dataset import VIDEO_SOURCE, load, filter_videos
from reeltide.sources.ids import assign_sequential_ids
from reeltide.sources.landing import land_missing_documents, find_landed_copies
from reeltide.sources.pages import (
    DEFAULT_PAGE_LIMIT,
    LISTING_KEY,
    PROGRAMS,
    deduplicate_listed_videos,
    extract_listed_videos,
    get_listing_queries,
)

SAMPLE_KEYS_PER_RUN = 5
DEFAULT_REGIONS = ("US", "IN", "AU")

_RECORD_KEY = ["video_id", "run_id"]
_GATE_COLUMNS = (
    "detected_language",
    "category_name",
    "detected_topics",
    "audio_language_ok",
)


class ApiResponses(NamedTuple):
    """Raw API responses fetched by the collectors: list pages, full video records and channel lookups."""

    pages: DataFrame
    videos: DataFrame
    channels: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> ApiResponses:
        """Load the API responses from a data directory."""
        return cls(
            *(
                load(spark, data_dir, name)
                for name in ("api_pages", "video_resources", "channel_resources")
            )
        )

    def of_runs(self, condition: Column) -> ApiResponses:
        """Filter pages and video records by a predicate on ``run_id``, which is pushed down to the scans."""
        return self._replace(
            pages=self.pages.filter(condition), videos=self.videos.filter(condition)
        )

    def run_sizes(self) -> DataFrame:
        """Count the pages and video records landed so far for each run. Only the ``run_id`` columns are read."""
        return (
            self.pages.select("run_id")
            .union(self.videos.select("run_id"))
            .groupBy("run_id")
            .count()
        )


class ListingPlan(NamedTuple):
    """The listings to ingest: search terms, watchlist channels and regional trending charts."""

    search_terms: Sequence[str]
    watchlist: DataFrame
    regions: Sequence[str] = DEFAULT_REGIONS

    def listings(self, pages: DataFrame) -> DataFrame:
        """Return the landed listings in this plan. Terms match exactly; handles and regions are case-insensitive."""
        program = col("program")
        query_text = col("query_text")
        handles_df = self.watchlist.select(
            normalise_handle("channel_handle"), lit(True)
        ).toDF("handle", "watched")
        queries_df = get_listing_queries(pages).withColumn(
            "handle", normalise_handle(query_text)
        )
        is_planned = (
            when(program == "keywords", query_text.isin(*self.search_terms))
            .when(program == "competitors", col("watched"))
            .when(
                program == "trending",
                upper(query_text).isin(*map(str.upper, self.regions)),
            )
        )
        return (
            lookup_join(queries_df, handles_df.distinct(), ["handle"], "left", "run_id")
            .filter(is_planned)
            .select(*LISTING_KEY)
        )


@dataclass(frozen=True)
class IngestSettings:
    """Settings for listing selection, page limits and relevance filtering.

    By default all listings are read. ``query_texts`` restricts them to exact matches, and ``plan`` to the planned
    listings. ``published_after`` limits keyword search results to videos with a known publish time at or after it.
    """

    rules: GateRules
    programs: Sequence[str] = PROGRAMS
    page_limit: int = DEFAULT_PAGE_LIMIT
    query_texts: Sequence[str] = ()
    detector: Detector = detect_by_stop_words
    plan: ListingPlan | None = None
    published_after: datetime | None = None


def _select_listed_videos(
    responses: ApiResponses, settings: IngestSettings
) -> DataFrame:
    query_filter = (
        col("query_text").isin(*settings.query_texts)
        if settings.query_texts
        else lit(True)
    )
    listed_df = extract_listed_videos(
        responses.pages.filter(query_filter), settings.page_limit, settings.programs
    )
    if settings.plan is not None:
        listed_df = listed_df.join(
            settings.plan.listings(responses.pages), list(LISTING_KEY), "left_semi"
        )
    if settings.published_after is not None:
        is_recent = max_by(readable_time("snippet.publishedAt"), "fetch_id") >= instant(
            settings.published_after
        )
        excluded_df = (
            responses.videos.groupBy(*_RECORD_KEY)
            .agg(is_recent.alias("recent"))
            .filter("recent IS NOT TRUE")
        )
        listed_df = listed_df.join(
            excluded_df.withColumn("program", lit("keywords")),
            [*_RECORD_KEY, "program"],
            "left_anti",
        )
    return listed_df


def judged_candidates(responses: ApiResponses, settings: IngestSettings) -> DataFrame:
    """Return the videos both listed and fetched in each run, with the latest ``fetch_id`` and its ``is_relevant`` flag.

    Relevance rules are evaluated during the scan to avoid shuffling text columns.
    """
    evaluated_df = with_verdicts(
        repartition_across_cores(responses.videos), settings.rules, settings.detector
    )
    latest_df = evaluated_df.groupBy(*_RECORD_KEY).agg(
        F.max("fetch_id").alias("fetch_id"),
        max_by("is_relevant", "fetch_id").alias("is_relevant"),
    )
    candidates_df = deduplicate_listed_videos(
        _select_listed_videos(responses, settings)
    ).join(latest_df, _RECORD_KEY)
    return candidates_df.select(
        *_RECORD_KEY,
        "program",
        "query_rank",
        "trending_seen",
        "fetch_id",
        "is_relevant",
    )


def _build_payload() -> Column:
    filter_metadata = struct(
        *_GATE_COLUMNS,
        col("snippet.defaultAudioLanguage").alias("default_audio_language"),
        col("fetched_at").alias("filtered_at"),
    )
    document = struct(
        col("video_id").alias("id"),
        "snippet",
        "statistics",
        col("content_details").alias("contentDetails"),
        col("topic_details").alias("topicDetails"),
        filter_metadata.alias("_filter_metadata"),
        channel_metadata_struct().alias("_channel_metadata"),
        when(col("trending_seen"), struct(lit(True).alias("youtube_trending"))).alias(
            "_source_flags"
        ),
    )
    return to_json(document, {"timeZone": "UTC", "ignoreNullFields": "true"})


def select_new_candidates(
    candidates_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the relevant videos not yet stored, keeping the earliest run in which each passed the filters."""
    earliest_df = earliest_per_key(
        candidates_df.filter("is_relevant").drop("is_relevant"),
        ["video_id"],
        ["run_id"],
    )
    existing_ids_df = filter_videos(existing_df).select(
        col("external_id").alias("video_id")
    )
    return earliest_df.join(existing_ids_df, "video_id", "left_anti")


def new_documents(
    selected_df: DataFrame, responses: ApiResponses, settings: IngestSettings
) -> DataFrame:
    """Build documents for the selected candidates. Only their records are read and re-evaluated for filter metadata."""
    records_df = bloom_filter_join(
        responses.videos.drop(*_RECORD_KEY), selected_df, ["fetch_id"]
    )
    evaluated_df = with_verdicts(records_df, settings.rules, settings.detector)
    videos_df = evaluated_df.withColumn("channel_id", col("snippet.channelId"))
    return with_channel_stats(
        videos_df, channel_stats(responses.channels), "video_id", responses.videos
    ).select(
        lit(VIDEO_SOURCE).alias("source"),
        col("video_id").alias("external_id"),
        "run_id",
        "program",
        "query_rank",
        "trending_seen",
        "fetched_at",
        readable_time("snippet.publishedAt").alias("published_at"),
        "snippet.title",
        "detected_language",
        "category_name",
        "detected_topics",
        "subscriber_count",
        _build_payload().alias("payload"),
    )


def _build_run_report(
    pages: DataFrame, candidates_df: DataFrame, lineage_df: DataFrame, seconds: float
) -> DataFrame:
    """Build one row per run with its funnel counts and a sample of the lake files containing its documents."""
    count_exprs = [
        count("*").alias("total_fetched"),
        *(
            count_if(col("program") == program).alias(f"from_{program}")
            for program in PROGRAMS
        ),
        count_if("is_relevant").alias("total_after_filters"),
    ]
    funnel_df = candidates_df.groupBy("run_id").agg(*count_exprs)
    insert_counts_df = lineage_df.groupBy("run_id").agg(
        count("*").alias("total_inserted")
    )
    files_df = lineage_df.select("run_id", "path").distinct()
    sample_files_df = top_per_group(files_df, ["run_id"], ["path"], SAMPLE_KEYS_PER_RUN)
    sample_keys_df = sample_files_df.groupBy("run_id").agg(
        sort_array(collect_list("path")).alias("sample_keys")
    )
    report_df = pages.select("run_id").distinct()
    for metrics_df in (funnel_df, insert_counts_df, sample_keys_df):
        report_df = report_df.join(metrics_df, "run_id", "left")
    return report_df.fillna(0).withColumns(
        {
            "sample_keys": coalesce("sample_keys", array()),
            "duration_seconds": lit(seconds),
        }
    )


class RunLog(NamedTuple):
    """Audit tables: ``reports`` has one row per run; ``credits`` maps each video to its inserting run and lake path."""

    reports: Table
    credits: Table

    def record(
        self,
        pages: DataFrame,
        candidates_df: DataFrame,
        new: DataFrame,
        lake_root: str,
        seconds: float,
    ) -> None:
        """Upsert a report for each run in ``pages``. Totals include the videos that the run inserted previously."""
        paths_df = (
            find_landed_copies(new, lake_root)
            .groupBy(*DOCUMENT_KEY)
            .agg(F.min("path").alias("path"))
        )
        lineage_df = new.join(paths_df, DOCUMENT_KEY).select(
            "external_id", "run_id", "path"
        )
        self.credits.append_missing(lineage_df, ["external_id"])
        self.reports.upsert(
            materialize(
                _build_run_report(pages, candidates_df, self.credits.read(), seconds),
                "runs",
            ),
            ["run_id"],
        )


def ingest(
    responses: ApiResponses,
    settings: IngestSettings,
    documents: Table,
    lake_root: str,
    runs: RunLog | None = None,
) -> DataFrame:
    """Write every new relevant video to the lake and to ``documents``, and return one row per video.

    If ``runs`` is given, a report is recorded for each run. All runs are processed together and share one duration.

    The append to ``documents`` happens last so that retries are idempotent. A restart before the append selects the
    same videos and writes only the missing lake documents and lineage rows; a restart after it finds no new videos.
    """
    start_time = time.monotonic()
    existing_df = documents.read()
    candidates_df = judged_candidates(responses, settings)
    if runs is not None:
        candidates_df = materialize(candidates_df, "judged-candidates")
    selected_df = materialize(
        select_new_candidates(candidates_df, existing_df), "chosen-candidates"
    )
    new_df = materialize(
        new_documents(selected_df, responses, settings), "new-documents"
    )
    land_missing_documents(new_df, lake_root)
    if runs is not None:
        runs.record(
            responses.pages,
            candidates_df,
            new_df,
            lake_root,
            time.monotonic() - start_time,
        )
    documents.append(
        assign_sequential_ids(new_df, existing_df).select(*existing_df.columns)
    )
    return new_df.drop("source", "payload").withColumnRenamed("external_id", "video_id")
