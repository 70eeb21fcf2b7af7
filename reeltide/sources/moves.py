"""Resumable bulk file moves within a folder, run on the executors.

All moves are recorded in a write-ahead journal before any is executed. Files are never deleted: an existing file at
the target path is moved under ``raw_history/``.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide.functions.times import format_path_timestamp
from reeltide.runtime.files import locate_in_task, glob_paths, path_exists, write_file
from reeltide.runtime.shipping import ship_library
from reeltide.sources.lake import qualify_folder

_MOVE_SCHEMA = "origin string, target string, waits boolean"


def _move_files(
    moves: Iterator[pa.RecordBatch], root: str, history: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = locate_in_task(root)

    def file_exists(key: str) -> bool:
        return fs.get_file_info(f"{base_path}/{key}").is_file

    def get_checksum_key(key: str) -> str:
        return f"{posixpath.dirname(key)}/.{posixpath.basename(key)}.crc"

    def move_file(origin: str, target: str) -> None:
        fs.create_dir(posixpath.dirname(f"{base_path}/{target}"))
        for src, dst in [
            (get_checksum_key(origin), get_checksum_key(target)),
            (origin, target),
        ]:
            if file_exists(src):
                fs.move(f"{base_path}/{src}", f"{base_path}/{dst}")

    for batch in moves:
        for origin, target in zip(
            batch["origin"].to_pylist(), batch["target"].to_pylist(), strict=True
        ):
            if file_exists(origin):
                if file_exists(target):
                    move_file(target, f"{history}/{target}")
                move_file(origin, target)
        yield batch


class MoveJournal:
    """Journal for one set of file moves within a folder. All keys are relative to that folder.

    New files can be staged under the ``staging`` prefix, and superseded files belong under the ``history`` prefix.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        name = (
            name or f"{format_path_timestamp(datetime.now(UTC))}-{uuid.uuid4().hex[:8]}"
        )
        self._spark = spark
        self._root = qualify_folder(spark, folder)
        self._folder = f"{self._root}/journals/{name}"
        self.staging = f"journals/{name}/files"
        self.history = f"raw_history/{name}"

    @classmethod
    def finish_all(cls, spark: SparkSession, folder: str) -> None:
        """Complete the moves of every job that was interrupted after committing its journal."""
        for marker in glob_paths(spark, f"{folder}/journals/*/moves/_SUCCESS"):
            cls(spark, folder, marker.split("/")[-3]).finish()

    def record(self, moves: DataFrame) -> None:
        """Write ``origin, target, waits`` rows to the journal. Moves with ``waits`` set run after all others."""
        moves.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(f"{self._folder}/moves")

    def finish(self) -> None:
        """Execute the recorded moves that are still pending."""
        done_marker = f"{self._folder}/done"
        if path_exists(self._spark, done_marker):
            return
        ship_library(self._spark)
        moves = self._spark.read.schema(_MOVE_SCHEMA).parquet(f"{self._folder}/moves")
        for is_deferred in (False, True):
            pending = moves.filter(col("waits") == is_deferred).repartition(
                self._spark.sparkContext.defaultParallelism
            )
            moved = pending.mapInArrow(
                partial(_move_files, root=self._root, history=self.history),
                _MOVE_SCHEMA,
            )
            moved.write.format("noop").mode("append").save()
        write_file(self._spark, done_marker, b"")
