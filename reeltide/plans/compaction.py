"""Compact the small files that frequent appends create in a partitioned table.

A stream that appends every minute writes 1,440 files per bucket per day, and every query has to list and open them
all. Compaction rewrites these partitions with the same rows. Like any other write, it must not run concurrently with
another write to the table.
"""

from __future__ import annotations

import logging
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nvl,
    regexp_extract,
    transform,
)

from reeltide.sources.catalog import Partition, Table

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 8 << 20
# Minimum number of small files per bucket for a partition to be worth compacting.
MIN_SMALL_FILES = 4
PARTITIONS_PER_STEP = 64

_BUCKET_IN_FILE_NAME = r"_(\d+)\."


def count_files_per_partition(
    table: Table, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Return ``partition, n_files, n_small_files, n_buckets`` per non-empty partition, without reading data columns."""
    partition_values = array(
        *(col(name).cast("string") for name in table.partition_columns)
    )
    table.spark.catalog.refreshTable(table.name)
    df = table.spark.table(table.name)
    files_df = df.select(
        *table.partition_columns, "_metadata.file_name", "_metadata.file_size"
    ).distinct()
    return files_df.groupBy(
        transform(partition_values, lambda x: nvl(x, lit(""))).alias("partition")
    ).agg(
        count("*").alias("n_files"),
        count_if(col("file_size") < small_bytes).alias("n_small_files"),
        count_distinct(regexp_extract("file_name", _BUCKET_IN_FILE_NAME, 1)).alias(
            "n_buckets"
        ),
    )


def fragmented_partitions(
    table: Table,
    small_bytes: int = SMALL_FILE_BYTES,
    min_small_files: int = MIN_SMALL_FILES,
) -> list[Partition]:
    """Return partitions averaging at least ``min_small_files`` small files per bucket (none if unpartitioned)."""
    if min_small_files < 2:
        raise ValueError("it takes at least two files to merge")
    if not (table.partition_columns and table.exists()):
        return []
    is_fragmented = col("n_small_files") >= min_small_files * col("n_buckets")
    return sorted(
        tuple(row["partition"])
        for row in count_files_per_partition(table, small_bytes)
        .filter(is_fragmented)
        .collect()
    )


def compact(
    table: Table,
    small_bytes: int = SMALL_FILE_BYTES,
    min_small_files: int = MIN_SMALL_FILES,
    partitions_per_step: int = PARTITIONS_PER_STEP,
) -> list[Partition]:
    """Compact and return the partitions found by :func:`fragmented_partitions`. Other partitions are unchanged.

    Readers see the same rows throughout. An interruption loses at most one batch of work, and a rerun processes only
    the remaining partitions.
    """
    partitions = fragmented_partitions(table, small_bytes, min_small_files)
    for batch in batched(partitions, partitions_per_step):
        table.replace_partitions(table.read(table.within(batch)))
        log.info("compacted %d partitions of %s", len(batch), table.name)
    return partitions
