"""File system operations that resolve paths using the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

import pyarrow.fs as arrow_fs
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths matching a path or glob pattern, or an empty list if none match."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the pattern."""
    return bool(glob_paths(spark, pattern))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def set_modification_time(spark: SparkSession, path: str, epoch_seconds: float) -> None:
    """Set a file's modification time, truncated to seconds. Raise ``OSError`` if unsupported, as on object stores."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, 1000 * int(epoch_seconds), -1)
    if fs.getFileStatus(hadoop_path).getModificationTime() != 1000 * int(epoch_seconds):
        raise OSError(f"the time of {path} cannot be set")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. The path must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Call :func:`write_file` on a temporary path and rename it, so a partial file never appears at ``path``."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_file(spark, temp_path, content)
    move(spark, temp_path, path)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def locate_in_task(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path, for Python tasks, which cannot access Hadoop's FileSystem."""
    return arrow_fs.FileSystem.from_uri(
        qualified_path.removeprefix("file:").replace("s3a://", "s3://", 1)
    )


@contextmanager
def own_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named temporary folder under ``parent`` and delete it on exit."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def count_row_groups(spark: SparkSession, file_uri: str) -> int:
    """Count a Parquet file's row groups, which limit its read parallelism. Only the footer is read."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file_uri))
    parquet = jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()
