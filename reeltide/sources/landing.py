"""Land documents as JSON Lines under ``raw/source=<source>/dt=<date>/``.

Each file holds many documents, because one file per document would make file listing too expensive at scale. The
payload is stored as a string field, so it round-trips unchanged even when it is not valid JSON.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from reeltide.functions.text import empty_if_null
from reeltide.functions.times import utc_date
from reeltide.runtime.files import glob_paths, path_exists
from reeltide.sources.dataset import create_empty_df

_RECORD_SCHEMA = (
    "external_id string, fetched_at timestamp, payload string, source string, dt date"
)
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _raw_zone_path(lake_root: str) -> str:
    return f"{lake_root}/raw"


def land_documents(documents: DataFrame, lake_root: str) -> None:
    """Append documents to the raw zone, partitioned by source and UTC fetch date. Existing files are not modified."""
    records = documents.select(
        "external_id",
        "fetched_at",
        "payload",
        "source",
        utc_date("fetched_at").alias("dt"),
    )
    (
        # Rebalance to write a few evenly sized files per partition and to split skewed partitions.
        records.hint("rebalance", "source", "dt")
        .write.mode("append")
        .partitionBy("source", "dt")
        .options(**_TIMESTAMP_OPTIONS)
        # With the default attempt ID, this job would also commit pending files left by a killed job.
        .option("mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30))
        .json(_raw_zone_path(lake_root))
    )


def archive_root(lake_root: str) -> str:
    """Return the root path of the archive, which has the same layout as the lake."""
    return f"{lake_root}/archive"


def read_landed(spark: SparkSession, lake_root: str) -> DataFrame:
    """Read all landed records, including the ``source`` and ``dt`` partition columns and the file ``path``."""
    source_glob = f"{_raw_zone_path(lake_root)}/source=*"
    if path_exists(spark, source_glob):
        reader = spark.read.schema(_RECORD_SCHEMA).options(
            mode="FAILFAST", basePath=_raw_zone_path(lake_root), **_TIMESTAMP_OPTIONS
        )
        records = reader.json(glob_paths(spark, source_glob)).withColumn(
            "path", col("_metadata.file_path")
        )
    else:
        records = create_empty_df(spark, f"{_RECORD_SCHEMA}, path string")
    # An empty source is written to the default partition, which Spark reads back as null.
    return records.select(
        empty_if_null("source").alias("source"),
        "external_id",
        "dt",
        "fetched_at",
        "payload",
        "path",
    )


def find_landed_copies(documents: DataFrame, lake_root: str) -> DataFrame:
    """Find the documents' landed records, including archived ones. Only their fetch date partitions are scanned."""
    spark = documents.sparkSession
    fetch_dates = documents.agg(collect_set(utc_date("fetched_at"))).first()[0]
    landed = read_landed(spark, lake_root).union(
        read_landed(spark, archive_root(lake_root))
    )
    candidates = landed.filter(col("dt").isin(fetch_dates))
    return candidates.join(documents, ["source", "external_id"], "left_semi")


def land_missing_documents(documents: DataFrame, lake_root: str) -> None:
    """Land only the documents not already in the lake, so an interrupted run can be resumed."""
    if path_exists(documents.sparkSession, _raw_zone_path(lake_root)):
        documents = documents.join(
            find_landed_copies(documents, lake_root),
            ["source", "external_id"],
            "left_anti",
        )
    land_documents(documents, lake_root)
