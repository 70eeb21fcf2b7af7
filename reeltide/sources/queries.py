"""Built-in queries that land, list, load and flatten raw data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce

from reeltide.functions.parsing import with_json_object
from reeltide.runtime.scratch import materialize, new_scratch_path
from reeltide.sources import csv_files, lake, landing, pages
from reeltide.sources.catalog import create_scratch_table
from reeltide.sources.dataset import load

log = logging.getLogger(__name__)

_TYPED_CHANNEL_LOOKUPS = """
    lookup_id bigint, channel_id string, fetched_at timestamp, handle string, title string, country string,
    subscriber_count bigint, video_count bigint, hidden_subscriber_count boolean, uploads_playlist string"""


def land_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all stored documents as JSON partitioned by source and date, then read them back."""
    lake_root = new_scratch_path(spark, "lake")
    landing.land_documents(load(spark, data_dir, "raw_content"), lake_root)
    records = landing.read_landed(spark, lake_root)
    parsed = with_json_object(
        records, "payload", "title string, snippet struct<title string>"
    )
    title = coalesce("doc.snippet.title", "doc.title").alias("title")
    return parsed.select("source", "external_id", "dt", "fetched_at", title, "payload")


def read_landed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's parseable documents with their object keys, and log the number of skipped objects."""
    observation = Observation()
    documents = lake.landed_documents(
        load(spark, data_dir, "lake_objects"), observation
    ).drop("body")
    documents = materialize(documents, "landed-documents")
    log.info(
        "skipped %(skipped)d unreadable of %(scanned)d landed objects", observation.get
    )
    return documents


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List object sizes and modification times for the raw video prefix, its direct children, and the archive."""
    listings = [
        lake.Listing("raw/youtube/"),
        lake.Listing("raw/youtube/", False),
        lake.Listing("archive/"),
    ]
    return lake.list_objects(
        lake.get_object_sizes(load(spark, data_dir, "lake_objects")), listings
    )


def load_channel_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the watchlist to its user-editable CSV format and read it back with cleaned handles."""
    path = new_scratch_path(spark, "watchlist-csv")
    csv_files.write_csv(load(spark, data_dir, "channel_watchlist"), path)
    return csv_files.read_watchlist(spark, path)


def load_typed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the channel lookups as CSV and load them into a typed table, quarantining rows with invalid counts."""
    path = new_scratch_path(spark, "channel-csv")
    csv_files.write_csv(load(spark, data_dir, "channel_resources"), path)
    result = csv_files.read_typed_csv(spark, path, _TYPED_CHANNEL_LOOKUPS)
    rejects_table = create_scratch_table(spark, "rejected_lookups")
    rejects_table.replace(result.rejected)
    log.info("rejected rows are in %s", rejects_table.name)
    return create_scratch_table(spark, "typed_lookups").replace(result.accepted)


def flatten_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's video IDs and positions, accounting for retries, the page limit and early termination."""
    return pages.extract_listed_videos(load(spark, data_dir, "api_pages"))


def dedupe_program_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listed videos per run, attributing each to the first program, query and page that found it."""
    return pages.deduplicate_listed_videos(flatten_api_pages(spark, data_dir))
