"""Parquet file streaming sources and utilities for running streaming jobs on them."""

from __future__ import annotations

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from reeltide.runtime.files import glob_paths, set_modification_time
from reeltide.runtime.progress import ProgressTracker
from reeltide.runtime.scratch import new_scratch_path, working_tables
from reeltide.runtime.sizing import estimate_size_bytes, choose_state_group_count
from reeltide.sources.catalog import Database, PartitionLayout, Table
from reeltide.sources.dataset import SCHEMAS, load, table_path

BYTES_PER_BATCH = 4 << 30
_MIN_REPLAY_FILE_BYTES = 256 << 10
_SORTED_FILE_BYTES = 256 << 20


def read_file_stream(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the declared schema of an input table.

    Each micro-batch reads as many whole files as fit in ``bytes_per_batch``, and at least one.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(str(folder))
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    only: Column | None = None,
    batches: int = 3,
) -> DataFrame:
    """Replay a stored table as a stream to backfill a new job, optionally filtered by the ``only`` predicate.

    Produces roughly ``batches`` micro-batches, or more if they would exceed :data:`BYTES_PER_BATCH`. Micro-batches
    consist of whole files, so a table with too few files is first rewritten into more files with the same data.
    """
    df = load(spark, data_dir, table)
    folder = table_path(data_dir, table)
    if only is not None or len(df.inputFiles()) < max(batches, 2):
        df = df if only is None else df.filter(only)
        folder = new_scratch_path(spark, f"replay-{table}")
        files_per_batch = math.ceil(
            estimate_size_bytes(df) / batches / _MIN_REPLAY_FILE_BYTES
        )
        n_files = batches * min(files_per_batch, spark.sparkContext.defaultParallelism)
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
            folder
        )
    return _stream_in_batches(spark, folder, table, batches)


def replay_table_in_order(
    spark: SparkSession,
    data_dir: str,
    table: str,
    order_by: Sequence[str],
    batches: int = 3,
) -> DataFrame:
    """Replay a table like :func:`replay_table`, with micro-batches in ascending order of the ``order_by`` columns.

    The file source reads the oldest files first, so the scratch file system must support setting modification times.
    """
    df = load(spark, data_dir, table)
    folder = new_scratch_path(spark, f"replay-{table}")
    df.repartitionByRange(
        max(batches, estimate_size_bytes(df) // _SORTED_FILE_BYTES), *order_by
    ).write.parquet(folder)
    files = sorted(
        glob_paths(spark, f"{folder}/part-*"), key=lambda file: (len(file), file)
    )
    now = time.time()
    for age_seconds, file in enumerate(reversed(files)):
        set_modification_time(spark, file, now - age_seconds)
    return _stream_in_batches(spark, folder, table, batches)


def _stream_in_batches(
    spark: SparkSession, folder: str, table: str, batches: int
) -> DataFrame:
    df = spark.read.schema(SCHEMAS[table]).parquet(folder)
    # Add half a file of headroom so that small differences in file size do not cause an extra micro-batch.
    batch_bytes = estimate_size_bytes(df) * (1 / batches + 0.5 / len(df.inputFiles()))
    return read_file_stream(
        spark, folder, table, min(math.ceil(batch_bytes), BYTES_PER_BATCH)
    )


class StreamJob(ABC):
    """Base class for micro-batch jobs. Processing must be idempotent, as the last batch is replayed on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.tables = Database(spark, self.folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to :meth:`handle`."""
        return stream

    @abstractmethod
    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` (e.g. ``'1 minute'``), or if unset, until caught up."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.handle)
        )
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the :meth:`result`."""
        self.start(stream).awaitTermination()
        return self.result()

    def state_group(self, key: str) -> Column:
        """Return the hash bucket that identifies a key's state store entry.

        Spark calls a stateful Python function once per entry, and the call overhead far exceeds the work for one key,
        so keys are hashed into shared groups. The group count is persisted on the first start because a key must
        always map to the same group.
        """
        n_groups = ProgressTracker(self.spark, self.folder).once(
            "state-groups", lambda: choose_state_group_count(self.spark)
        )
        return pmod(xxhash64(key), n_groups)

    def batch_table(self, name: str) -> Table:
        """Return a job table partitioned by ``batch_id``, for use with :meth:`append_batch`."""
        return self.tables.table(name, PartitionLayout(["batch_id"]))

    @staticmethod
    def append_batch(
        table: Table, rows: DataFrame, batch_id: int, keys: Sequence[str]
    ) -> None:
        """Append rows with their ``batch_id``, skipping any already written by a previous attempt at the batch."""
        table.append_missing(
            rows.withColumn("batch_id", lit(batch_id)),
            keys,
            col("batch_id") == batch_id,
        )


def union_with_stateful_output(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Union a stream with the output of a stateful operator applied to it, so that one checkpoint covers both."""
    left = inputs.select(struct("*").alias("arrival"))
    right = outputs.select(struct("*").alias("finding"))
    return left.unionByName(right, allowMissingColumns=True)


@contextmanager
def taken_apart(batch: DataFrame) -> Iterator[list[DataFrame]]:
    """Split a micro-batch from :func:`union_with_stateful_output` into its input rows and stateful output.

    The batch is materialized for the duration of the ``with`` block, so the state is updated only once.
    """
    with working_tables(batch.sparkSession, "batch") as materialize:
        materialized = materialize(batch, "rows")
        yield [
            materialized.filter(col(column).isNotNull()).select(f"{column}.*")
            for column in materialized.columns
        ]


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows while a micro-batch is processed, so they are computed once and Spark knows their size for joins.

    Caching preserves lineage, so losing an executor only requires recomputing its partitions. It also leaves no files
    behind.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
