"""Lifecycle of the JSON data lake: landing, archiving and restoring documents."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from reeltide.plans.archive import archive_folder
from reeltide.plans.documents import insert_landed
from reeltide.plans.ingest import ApiResponses, IngestSettings, ingest
from reeltide.plans.warehouse import Warehouse
from reeltide.sources.catalog import Table
from reeltide.sources.lake import read_folder_objects
from reeltide.sources.landing import archive_root, land_missing_documents, read_landed

log = logging.getLogger(__name__)


class LakeReport(NamedTuple):
    """Total documents in the lake, and the number this run archived, restored and skipped as unreadable."""

    landed: int
    archived: int
    restored: int
    skipped: int


def read_lake_contents(spark: SparkSession, lake_root: str) -> DataFrame:
    """Read all landed records, adding an ``area`` column set to ``raw`` or ``archive``."""
    raw_df = read_landed(spark, lake_root)
    archived_df = read_landed(spark, archive_root(lake_root))
    return raw_df.withColumn("area", lit("raw")).union(
        archived_df.withColumn("area", lit("archive"))
    )


def restore_missing_documents(
    documents: Table, objects_df: DataFrame
) -> tuple[int, int]:
    """Insert raw-area documents missing from the table and return the inserted and unreadable counts."""
    if objects_df.isEmpty():
        return 0, 0
    observation = Observation()
    return insert_landed(documents, objects_df, observation), observation.get["skipped"]


def land_archive_and_restore(
    warehouse: Warehouse,
    responses: ApiResponses,
    settings: IngestSettings,
    target_table: Table,
) -> LakeReport:
    """Land existing and newly ingested documents, archive non-English ones and restore the rest to ``target_table``.

    Every step is idempotent, so an interrupted job can safely be rerun.
    """
    spark = warehouse.spark
    lake_root = warehouse.lake_root
    land_missing_documents(warehouse.documents.read(), lake_root)
    ingest(responses, settings, warehouse.documents, lake_root)
    archived_count = archive_folder(spark, lake_root).non_english
    restored_count, skipped_count = restore_missing_documents(
        target_table, read_folder_objects(spark, lake_root)
    )
    report = LakeReport(
        read_lake_contents(spark, lake_root).count(),
        archived_count,
        restored_count,
        skipped_count,
    )
    log.info("%d documents landed, %d archived, %d restored, %d skipped", *report)
    return report
