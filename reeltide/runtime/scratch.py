"""Shared scratch storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reeltide.runtime.files import own_folder
from reeltide.runtime.session import settings

Materializer = Callable[[DataFrame, str], DataFrame]

# Upstream shuffle files are not read again once a table is written, so Spark can clean them up immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reeltide-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/reeltide"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Like Spark's checkpoints, it is left there afterwards."""
    return f"{_get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to Parquet in the scratch folder and read them back, so they are computed only once.

    Unlike a checkpoint, the result is columnar and has a known size: later scans benefit from column pruning,
    and Spark can tell whether it is small enough to broadcast.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted on exit."""
    with own_folder(spark, _get_scratch_root(spark), purpose) as folder:
        yield lambda rows, name: _materialize_to_parquet(
            rows, f"{folder}/{name}-{uuid.uuid4().hex}"
        )
