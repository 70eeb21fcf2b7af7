"""Load the document table incrementally, deduplicating by source and external id."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col

from reeltide.functions.text import is_non_empty
from reeltide.functions.times import instant
from reeltide.operators.joins import lookup_join, split_by_bloom_filter
from reeltide.operators.ranking import earliest_per_key
from reeltide.runtime.scratch import materialize
from reeltide.sources.catalog import Table
from reeltide.sources.dataset import filter_videos
from reeltide.sources.ids import assign_sequential_ids
from reeltide.sources.lake import landed_documents

log = logging.getLogger(__name__)

DOCUMENT_KEY = ["external_id", "source"]


def get_earliest_copies(landed_df: DataFrame) -> DataFrame:
    """Return the earliest landed copy of each document, dropping rows with a null external id."""
    return earliest_per_key(
        landed_df.dropna(subset="external_id"),
        DOCUMENT_KEY,
        ["last_modified", "object_key"],
    )


def filter_new_documents(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming documents whose source and external id are not in ``existing_df``.

    The only join key is the external id, which the document table is bucketed by, so that side needs no shuffle.
    Comparing sources with ``=`` would make Spark add them to the join key and shuffle both sides.
    """
    existing_keys_df = existing_df.select(
        col("external_id").alias("_id"), array("source").alias("_sources")
    )
    join_condition = (col("external_id") == col("_id")) & array_contains(
        "_sources", col("source")
    )
    return incoming_df.join(existing_keys_df, join_condition, "left_anti")


def build_documents(
    selected_df: DataFrame, objects_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Join the selected copies to their payloads and assign ids that continue from ``existing_df``.

    ``selected_df`` must be materialized.
    """
    payloads_df = split_by_bloom_filter(
        objects_df.select("object_key", col("body").alias("payload")),
        selected_df,
        ["object_key"],
    )[0]
    new_df = payloads_df.join(
        assign_sequential_ids(selected_df, existing_df), "object_key"
    )
    if "record" in objects_df.columns:
        # Unlike whole objects, records within a landed file can have duplicate keys.
        new_df = new_df.dropDuplicates(["object_key"])
    return new_df.select(
        "id",
        "source",
        "external_id",
        col("last_modified").alias("fetched_at"),
        "payload",
    )


def insert_landed(
    documents: Table, objects_df: DataFrame, observation: Observation | None = None
) -> int:
    """Insert lake documents that are missing from the table and return the count. Existing rows are never updated.

    Most of the lake is already loaded, so new documents are selected by key and only their bodies are fetched.
    ``observation`` is passed to :func:`landed_documents`.
    """
    existing_df = documents.read()
    landed_df = landed_documents(objects_df, observation).select(
        *DOCUMENT_KEY, "object_key", "last_modified"
    )
    selected_df = materialize(
        filter_new_documents(get_earliest_copies(landed_df), existing_df),
        "chosen-objects",
    )
    if n_inserted := selected_df.count():
        documents.append(build_documents(selected_df, objects_df, existing_df))
    log.info("inserted %d landed documents", n_inserted)
    return n_inserted


def exclude_recently_stored(
    records_df: DataFrame, raw_df: DataFrame, now: datetime, days: int = 7
) -> DataFrame:
    """Drop video records that have no id or were stored in the last ``days`` days.

    Adds ``stored_at``, the time of the latest stored copy, if there is one.
    """
    last_stored_df = (
        filter_videos(raw_df)
        .groupBy("external_id")
        .agg(F.max("fetched_at"))
        .toDF("video_id", "stored_at")
    )
    joined_df = lookup_join(
        records_df.filter(is_non_empty("video_id")),
        last_stored_df,
        ["video_id"],
        "left",
        spread_by="fetch_id",
    )
    return joined_df.filter(
        col("stored_at").isNull()
        | (col("stored_at") < instant(now - timedelta(days=days)))
    )
