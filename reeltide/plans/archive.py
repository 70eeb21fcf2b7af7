"""Move landed videos with non-English audio from the raw zone to the archive."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    substring_index,
    when,
)

from reeltide.functions.parsing import with_json_object
from reeltide.functions.text import is_english_audio
from reeltide.operators.joins import bloom_filter_join
from reeltide.runtime.scratch import materialize
from reeltide.sources.catalog import Table
from reeltide.sources.dataset import VIDEO_SOURCE
from reeltide.sources.lake import read_folder_objects
from reeltide.sources.landing import archive_root, land_documents
from reeltide.sources.moves import MoveJournal

log = logging.getLogger(__name__)

RAW_VIDEO_PREFIX = f"raw/{VIDEO_SOURCE}/"
ARCHIVE_PREFIX = "archive/"
N_EXAMPLES = 10


class ArchiveReport(NamedTuple):
    """Object counts, the first few ``(key, language)`` pairs to archive, and the outcome for each scanned object."""

    scanned: int
    non_english: int
    examples: list[tuple[str, str]]
    decisions: DataFrame


def archive_decisions(
    objects_df: DataFrame, prefix: str = RAW_VIDEO_PREFIX, scan_limit: int | None = None
) -> DataFrame:
    """Classify each object under ``prefix`` as ``kept``, ``archived`` or ``unreadable``.

    ``scan_limit`` restricts the scan to the first N objects in key order.
    """
    key = col("object_key")
    scanned_df = objects_df.filter(key.startswith(prefix))
    if scan_limit is not None:
        scanned_df = scanned_df.filter(
            key
            <= scanned_df.select(key)
            .orderBy(key)
            .limit(scan_limit)
            .agg(F.max(key))
            .scalar()
        )
    language = col("doc.snippet.defaultAudioLanguage")
    should_archive = ~is_english_audio(language, empty_is_english=True)
    return with_json_object(
        scanned_df, "body", "snippet struct<defaultAudioLanguage string>"
    ).select(
        key,
        language.alias("audio_language"),
        when(col("doc").isNull(), "unreadable")
        .when(should_archive, "archived")
        .otherwise("kept")
        .alias("outcome"),
        when(should_archive, concat(lit(ARCHIVE_PREFIX), key))
        .otherwise(key)
        .alias("final_key"),
    )


def _is_archived() -> Column:
    return col("outcome") == "archived"


def _plan_archive(
    objects_df: DataFrame, prefix: str, scan_limit: int | None
) -> ArchiveReport:
    decisions_df = materialize(
        archive_decisions(objects_df, prefix, scan_limit), "archive-decisions"
    )
    n_scanned, n_non_english = decisions_df.agg(
        count("*"), count_if(_is_archived())
    ).first()
    examples_df = (
        decisions_df.filter(_is_archived())
        .select("object_key", "audio_language")
        .orderBy("object_key")
    )
    log.info("%d of %d scanned objects are not English", n_non_english, n_scanned)
    return ArchiveReport(
        n_scanned,
        n_non_english,
        list(map(tuple, examples_df.take(N_EXAMPLES))),
        decisions_df,
    )


def archive_non_english(
    lake: Table,
    prefix: str = RAW_VIDEO_PREFIX,
    dry_run: bool = False,
    scan_limit: int | None = None,
) -> ArchiveReport:
    """Re-key non-English objects under ``archive/``, overwriting any copies archived by an earlier run.

    Only the affected partitions are overwritten. Objects stay in their partition, so an interruption cannot lose or
    duplicate them. A dry run returns the report without modifying the table.
    """
    objects_df = lake.read()
    report = _plan_archive(objects_df, prefix, scan_limit)
    if report.non_english and not dry_run:
        moves_df = report.decisions.filter(_is_archived())
        deletes_df = moves_df.select("final_key", lit(None), lit(True))
        changes_df = moves_df.select(
            "object_key", "final_key", lit(False).alias("displaced")
        ).union(deletes_df)
        partition_filter = lake.within(lake.partitions_of(moves_df))
        joined_df = bloom_filter_join(
            lake.read(partition_filter), changes_df, ["object_key"], "left"
        )
        retained_df = joined_df.filter(~col("displaced").eqNullSafe(True))
        rekeyed_df = retained_df.withColumn(
            "object_key", coalesce("final_key", "object_key")
        )
        lake.replace_partitions(rekeyed_df.select(*objects_df.columns))
    return report


def _split_landed_files(
    objects_df: DataFrame, to_archive_df: DataFrame, folder: str, journal: MoveJournal
) -> DataFrame:
    """Stage the raw and archived parts of each affected multi-document file, and return the moves that commit them."""
    spark = objects_df.sparkSession
    staging_dir = f"{folder}/{journal.staging}"
    files_df = to_archive_df.select("file").dropna().distinct()
    records_df = objects_df.select(
        "object_key",
        "record.*",
        col("last_modified").alias("fetched_at"),
        col("body").alias("payload"),
    )
    partition_dates = to_archive_df.agg(collect_set("dt")).first()[0]
    affected_df = records_df.filter(col("dt").isin(partition_dates)).join(
        files_df, "file", "left_semi"
    )
    for how, root in (
        ("left_anti", staging_dir),
        ("left_semi", archive_root(staging_dir)),
    ):
        land_documents(
            bloom_filter_join(
                affected_df, to_archive_df.select("object_key"), ["object_key"], how
            ),
            root,
        )

    staged_files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(staging_dir)
    )
    key = substring_index("path", f"/{journal.staging}/", -1)
    staged_moves_df = staged_files_df.select(
        concat(lit(f"{journal.staging}/"), key), key, lit(False)
    )
    return staged_moves_df.union(
        files_df.select("file", concat(lit(f"{journal.history}/"), "file"), lit(True))
    )


def archive_folder(
    spark: SparkSession,
    folder: str,
    prefix: str = RAW_VIDEO_PREFIX,
    dry_run: bool = False,
    scan_limit: int | None = None,
) -> ArchiveReport:
    """Archive non-English documents in a file-based lake, as :func:`archive_non_english` does for a table.

    Single-document files are moved. Multi-document files are split between the raw and archive zones, and the
    originals are moved to ``raw_history/``. Any interrupted run is completed first, so no document is lost or
    duplicated.
    """
    if not dry_run:
        MoveJournal.finish_all(spark, folder)
    objects_df = read_folder_objects(spark, folder)
    report = _plan_archive(objects_df, prefix, scan_limit)
    if report.non_english and not dry_run:
        journal = MoveJournal(spark, folder)
        moves_df = report.decisions.filter(_is_archived())
        locations_df = bloom_filter_join(
            objects_df.select("object_key", "record.file", "record.dt"),
            moves_df,
            ["object_key"],
        )
        to_archive_df = materialize(locations_df, "archive-moves")
        file_moves_df = to_archive_df.filter(col("file").isNull()).select(
            "object_key", "final_key", lit(False)
        )
        split_moves_df = _split_landed_files(objects_df, to_archive_df, folder, journal)
        journal.record(
            file_moves_df.union(split_moves_df).toDF("origin", "target", "waits")
        )
        journal.finish()
    return report
