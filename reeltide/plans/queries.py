"""Preconfigured job entry points. Each runs in the scratch directory, on an overlay table or a new warehouse."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reeltide.functions.parsing import integer_text, with_json_object
from reeltide.gates.rule_files import (
    with_categories_file,
    with_topics_file,
    write_rule_files,
)
from reeltide.gates.rules import GateRules, load_rules
from reeltide.plans.archive import archive_non_english
from reeltide.plans.backfill import backfill_channels
from reeltide.plans.documents import insert_landed, exclude_recently_stored
from reeltide.plans.ingest import ApiResponses, IngestSettings, ListingPlan, ingest
from reeltide.plans.lifecycle import read_lake_contents, land_archive_and_restore
from reeltide.plans.provision import DAILY_VOLUMES, provision
from reeltide.plans.refresh import refresh
from reeltide.plans.warehouse import Warehouse, document_layout
from reeltide.runtime.scratch import new_scratch_path
from reeltide.sources.csv_files import read_watchlist, write_csv
from reeltide.sources.dataset import REPORTING_TIME, load
from reeltide.sources.ids import get_max_id
from reeltide.sources.pages import LISTING_KEY, get_listing_queries
from reeltide.sources.working_copy import OverlayTable

_TITLE_FIELD = "snippet struct<title string>"
_CHANNEL_FIELDS = """
    _channel_metadata struct<
        channelId string, subscriberCount string, videoCount string, hiddenSubscriberCount boolean>"""


def _load_ingest_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[ApiResponses, IngestSettings]:
    return ApiResponses.load(spark, data_dir), IngestSettings(
        load_rules(spark, data_dir)
    )


def _with_membership_flag(
    df: DataFrame, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column marking rows whose join key is in ``keys_df``, which must have no duplicates."""
    flagged_df = df.join(
        keys_df.withColumn(flag_col, lit(True)), keys_df.columns, "left"
    )
    return flagged_df.withColumn(flag_col, col(flag_col).isNotNull())


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingest into the document table and the lake, and return the inserted videos."""
    documents = OverlayTable(spark, data_dir, "raw_content")
    inserted_df = ingest(
        *_load_ingest_inputs(spark, data_dir),
        documents,
        new_scratch_path(spark, "lake"),
    )
    return inserted_df.drop("query_rank", "published_at")


def ingest_from_config_files(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Export the configuration to editable YAML and CSV files, then run the ingest from those files.

    The ingest covers niche topic searches with a 30-day lookback, watchlist channels and three regional charts.
    """
    warehouse = Warehouse(spark, data_dir)
    responses = ApiResponses.load(spark, data_dir)
    topics_path, categories_path, channels_path = (
        f"{warehouse.root}/{name}"
        for name in ("topics.yml", "categories.yml", "channels")
    )
    source_rules = load_rules(spark, data_dir)
    write_rule_files(source_rules, spark, topics_path, categories_path)
    write_csv(warehouse.input("channel_watchlist"), channels_path)

    base_rules = GateRules(topics=source_rules.topics)
    rules = with_categories_file(
        with_topics_file(base_rules, spark, topics_path), spark, categories_path
    )
    plan = ListingPlan(rules.niche_topics, read_watchlist(spark, channels_path))
    settings = IngestSettings(
        rules, plan=plan, published_after=now - timedelta(days=30)
    )
    inserted_df = ingest(
        responses, settings, warehouse.documents, warehouse.lake_root, warehouse.runs
    )
    return inserted_df.join(
        get_listing_queries(responses.pages), list(LISTING_KEY)
    ).select(
        "video_id",
        "run_id",
        "program",
        "query_text",
        "trending_seen",
        "published_at",
        "category_name",
        "detected_topics",
        "subscriber_count",
    )


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingest and return per-run video counts: fetched by program, passed by the gates and inserted."""
    warehouse = Warehouse(spark, data_dir)
    ingest(
        *_load_ingest_inputs(spark, data_dir),
        warehouse.documents,
        warehouse.lake_root,
        warehouse.runs,
    )
    return warehouse.runs.reports.read()


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert lake documents missing from the document table and return all rows, flagging the new ones."""
    documents = OverlayTable(spark, data_dir, "raw_content")
    max_id_before = get_max_id(documents.read())
    insert_landed(documents, load(spark, data_dir, "lake_objects"))
    is_inserted = (col("id") > max_id_before).alias("inserted")
    merged_df = with_json_object(documents.read(), "payload", _TITLE_FIELD)
    return merged_df.select(
        "source", "external_id", is_inserted, "fetched_at", "doc.snippet.title"
    )


def skip_recently_fetched(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return incoming video records that have an ID and were not stored in the last seven days."""
    incoming_df = load(spark, data_dir, "video_resources").select(
        "fetch_id", "video_id"
    )
    return exclude_recently_stored(
        incoming_df, load(spark, data_dir, "raw_content"), now
    )


def backfill_channel_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing channel statistics on stored videos and return the persisted values for every document."""
    documents = OverlayTable(spark, data_dir, "raw_content")
    report = backfill_channels(documents, load(spark, data_dir, "channel_resources"))
    metadata = col("doc._channel_metadata")
    fields = {
        "title": col("doc.snippet.title"),
        "channel_id": metadata["channelId"],
        "subscriber_count": integer_text(metadata["subscriberCount"]),
        "video_count": integer_text(metadata["videoCount"]),
        "hidden_subscribers": metadata["hiddenSubscriberCount"],
    }
    parsed_df = with_json_object(
        documents.read(), "payload", f"{_TITLE_FIELD}, {_CHANNEL_FIELDS}"
    ).withColumns(fields)
    flagged_df = _with_membership_flag(parsed_df, report.updated_ids, "updated")
    return flagged_df.select("id", "source", "external_id", "updated", *fields)


def archive_non_english_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive landed videos with non-English audio and return the decision for each scanned object."""
    return archive_non_english(OverlayTable(spark, data_dir, "lake_objects")).decisions


def lake_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, ingest and archive in one lake, rebuild the document table from it and return each document's status."""
    warehouse = Warehouse(spark, data_dir)
    key_cols = ["source", "external_id"]
    rebuilt_table = warehouse.raw.table(
        "rebuilt_documents", document_layout(), warehouse.input("raw_content").limit(0)
    )
    land_archive_and_restore(
        warehouse, *_load_ingest_inputs(spark, data_dir), rebuilt_table
    )
    payload_schema = "snippet struct<title string, defaultAudioLanguage string>"
    landed_df = with_json_object(
        read_lake_contents(spark, warehouse.lake_root), "payload", payload_schema
    )
    language = col("doc.snippet.defaultAudioLanguage").alias("audio_language")
    flagged_df = _with_membership_flag(
        landed_df, rebuilt_table.read().select(*key_cols), "restored"
    )
    return flagged_df.select(
        *key_cols, "dt", "fetched_at", "area", "restored", "doc.snippet.title", language
    )


def catalog_warehouse(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Provision a warehouse in the catalog and query its row counts by source and day from a new session."""
    relation_names = provision(Warehouse(spark, data_dir), now)
    return spark.newSession().sql(DAILY_VOLUMES.format(**relation_names))


def daily_refresh(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Run the daily pipeline and return ranking metrics for every video in the rebuilt mart, flagging the new ones."""
    result = refresh(
        Warehouse(spark, data_dir), *_load_ingest_inputs(spark, data_dir), now
    )
    return _with_membership_flag(
        result.mart,
        result.inserted.select(col("external_id").alias("video_id")),
        "is_new",
    ).select(
        "video_id",
        "is_new",
        "content_type",
        "channel_subscriber_count",
        "views_per_hour",
        "views_per_hour_per_1k_subs",
        "vph_pct_in_category",
        "vph_pct_in_channel",
        "is_trending",
        "trending_reason",
    )
