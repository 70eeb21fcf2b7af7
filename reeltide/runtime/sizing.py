"""Size estimates and heuristics that operators use to choose an execution strategy."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from reeltide.runtime.files import count_row_groups

ROWS_PER_SLICE_SETTING = "spark.reeltide.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 250_000
_BYTES_PER_NARROW_ROW = 16

BUCKETS_SETTING = "spark.reeltide.buckets"
_BYTES_PER_BUCKET = 64 << 20
_CORES_PER_BUCKET = 8
_MAX_BUCKETS = 1024

STATE_GROUPS_SETTING = "spark.reeltide.stateGroups"
_MIN_STATE_GROUPS = 1024
_STATE_GROUPS_PER_PARTITION = 16

# Processing this much compressed text takes longer than launching a task.
_MIN_BYTES_PER_TASK = 128 << 10
# A table with at least this many bytes per core is assumed to have enough row groups for all cores.
_TARGET_BYTES_PER_CORE = 16 << 20
_MAX_FOOTERS = 8


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows per key for one task. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def choose_bucket_count(initial_df: DataFrame) -> int:
    """Return the configured bucket count for a new table, or derive one from the data size and core count.

    A join on the bucket column runs one task per bucket, so each bucket should fit in one task. However, every write
    creates a file per bucket in each affected partition, so too many buckets produce many small files.
    """
    spark = initial_df.sparkSession
    n_cores = initial_df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        math.ceil(estimate_size_bytes(initial_df) / _BYTES_PER_BUCKET),
        n_cores // _CORES_PER_BUCKET,
    )
    return int(
        spark.conf.get(BUCKETS_SETTING, str(min(max(n_buckets, 1), _MAX_BUCKETS)))
    )


def choose_state_group_count(spark: SparkSession) -> int:
    """Return how many state groups a new stream's keys share, as configured or derived from shuffle partitions."""
    n_groups = _STATE_GROUPS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return int(
        spark.conf.get(STATE_GROUPS_SETTING, str(max(n_groups, _MIN_STATE_GROUPS)))
    )


def count_unless_tiny(df: DataFrame) -> int:
    """Count rows for slice sizing. Return 0 without running a job if the estimated size fits in one slice."""
    fits_one_slice = estimate_size_bytes(
        df
    ) <= _BYTES_PER_NARROW_ROW * get_rows_per_slice(df.sparkSession)
    return 0 if fits_one_slice else df.count()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small table before expensive per-row work if most cores would otherwise be idle.

    A Parquet table of a few megabytes often has a single row group, which limits processing to one task. Large
    tables, tables with enough row groups, and streaming DataFrames are not shuffled.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if n_tasks < 2 or size_bytes >= n_cores * _TARGET_BYTES_PER_CORE:
        return df
    files = df.inputFiles()
    if not 0 < len(files) <= _MAX_FOOTERS or not all(
        file.endswith(".parquet") for file in files
    ):
        return df
    return (
        df.repartition(n_tasks)
        if 2 * sum(count_row_groups(spark, file) for file in files) <= n_tasks
        else df
    )
