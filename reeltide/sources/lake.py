"""Read the data lake written by the collectors: one JSON document per object, under ``raw/<source>/dt=<date>/``.

Jobs consume the lake as a DataFrame of ``object_key, last_modified, body``, read either from a table with one row per
object or from a folder via :func:`read_folder_objects`. In a folder, each document landed by this library
(:mod:`reeltide.sources.landing`) is also treated as an object, even though many such documents share a file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    replace,
    struct,
    substr,
    substring_index,
    timestamp_micros,
    unix_micros,
    url_decode,
    when,
)

from reeltide.functions.parsing import (
    integer_text,
    readable_time,
    variant_text,
    with_json_object,
)
from reeltide.functions.text import null_if_empty
from reeltide.operators.ranking import top_per_group
from reeltide.runtime.files import locate_in_task, glob_paths
from reeltide.runtime.scratch import materialize
from reeltide.runtime.shipping import ship_library
from reeltide.sources.landing import read_landed

_DOCUMENT_KEY_PATTERN = r"\Araw/([^/]+)/dt=(\d{4}-\d\d-\d\d)/[^/]+\.json\z"
_DOCUMENT_FIELDS_SCHEMA = """
    id variant, snippet struct<title string, channelId string, publishedAt string>,
    statistics struct<viewCount string>"""
_RECORD_SCHEMA = "struct<file: string, source: string, dt: date, external_id: string>"
_FOLDER_ENTRY_SCHEMA = (
    "key string, is_folder boolean, modified_micros bigint, size_bytes bigint"
)


def landed_documents(
    objects: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Parse the raw zone's documents, extracting source and date from the key and the main fields from the body.

    Bodies that are not a single complete JSON object are skipped. Once the result is computed, ``observation`` holds
    the ``scanned`` and ``skipped`` object counts, without an extra pass. Also supports streaming DataFrames.
    """
    record = (
        col("record") if "record" in objects.columns else lit(None).cast(_RECORD_SCHEMA)
    )
    source, date_str = (
        regexp_extract("object_key", _DOCUMENT_KEY_PATTERN, group) for group in (1, 2)
    )
    raw_objects = objects.withColumns(
        {
            "source": coalesce(record["source"], source),
            "dt": coalesce(record["dt"], null_if_empty(date_str).try_cast("date")),
        }
    ).filter(col("object_key").startswith("raw/") & col("dt").isNotNull())
    parsed = with_json_object(raw_objects, "body", _DOCUMENT_FIELDS_SCHEMA)
    is_malformed = col("doc").isNull()
    if observation is not None:
        parsed = parsed.observe(
            observation,
            count("*").alias("scanned"),
            count_if(is_malformed).alias("skipped"),
        )
    return parsed.filter(~is_malformed).select(
        "object_key",
        "last_modified",
        "source",
        "dt",
        coalesce(
            record["external_id"], null_if_empty(variant_text(col("doc.id")))
        ).alias("external_id"),
        col("doc.snippet.title").alias("title"),
        col("doc.snippet.channelId").alias("channel_id"),
        readable_time("doc.snippet.publishedAt").alias("published_at"),
        integer_text("doc.statistics.viewCount").alias("view_count"),
        "body",
    )


class Listing(NamedTuple):
    """Selects objects by key ``prefix``, either recursively or direct children only."""

    prefix: str
    is_recursive: bool = True

    def covers(self, key: Column) -> Column:
        """Return a predicate that is true if the object key belongs to this listing."""
        if self.is_recursive:
            return key.startswith(self.prefix)
        return key.startswith(self.prefix) & ~substr(
            key, lit(len(self.prefix) + 1)
        ).rlike("/[^/]")


def get_object_sizes(objects: DataFrame) -> DataFrame:
    """Return ``object_key, last_modified, size_bytes`` for every object in a lake table."""
    return objects.select(
        "object_key",
        "last_modified",
        octet_length("body").cast("bigint").alias("size_bytes"),
    )


def list_objects(
    sizes: DataFrame, listings: Sequence[Listing], limit: int | None = None
) -> DataFrame:
    """Return one row per listing and matching object, in a single scan of ``sizes``.

    ``sizes`` is the output of :func:`get_object_sizes` or :func:`list_file_sizes`. If ``limit`` is set, each listing
    is truncated to that many objects, ordered by key.
    """
    key = col("object_key")
    listing_matches = [
        when(
            listing.covers(key),
            struct(
                *(lit(value).alias(name) for name, value in listing._asdict().items())
            ),
        )
        for listing in listings
    ]
    matches_any_prefix = reduce(
        Column.__or__, (key.startswith(listing.prefix) for listing in listings)
    )
    listed = (
        sizes.filter(matches_any_prefix)
        .withColumn("listing", explode(array(*listing_matches)))
        .filter(col("listing").isNotNull())
        .select("listing.*", "object_key", "last_modified", "size_bytes")
    )
    return (
        listed
        if limit is None
        else top_per_group(listed, Listing._fields, [key], limit).drop("place")
    )


def qualify_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of an existing folder, including its file system scheme."""
    matches = glob_paths(spark, str(folder))
    if len(matches) != 1:
        raise FileNotFoundError(f"expected exactly one folder at {folder}")
    return matches[0]


def list_file_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's files in the :func:`get_object_sizes` schema, keyed by relative path, without opening them.

    Executors traverse the tree breadth-first, so no single process holds the entire listing. Spark's built-in file
    sources would also skip empty files.
    """
    root = qualify_folder(spark, folder)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = locate_in_task(root)
        for batch in batches:
            for parent in batch["key"].to_pylist():
                children = fs.get_file_info(
                    arrow_fs.FileSelector(f"{base_path}/{parent}")
                )
                yield pa.record_batch(
                    {
                        "key": pa.array(
                            [parent + child.base_name for child in children],
                            pa.string(),
                        ),
                        "is_folder": pa.array(
                            [not child.is_file for child in children], pa.bool_()
                        ),
                        "modified_micros": pa.array(
                            [(child.mtime_ns or 0) // 1000 for child in children],
                            pa.int64(),
                        ),
                        "size_bytes": pa.array(
                            [child.size for child in children], pa.int64()
                        ),
                    }
                )

    ship_library(spark)
    levels = []
    folders = spark.range(1).select(lit("").alias("key"))
    while not folders.isEmpty():
        repartitioned = folders.repartition(
            spark.sparkContext.defaultParallelism, "key"
        )
        levels.append(
            materialize(
                repartitioned.mapInArrow(list_children, _FOLDER_ENTRY_SCHEMA), "listing"
            )
        )
        folders = (
            levels[-1].filter("is_folder").select(concat("key", lit("/")).alias("key"))
        )
    files = reduce(DataFrame.union, levels).filter(~col("is_folder"))
    last_modified = timestamp_micros("modified_micros")
    return files.select(
        col("key").alias("object_key"),
        last_modified.alias("last_modified"),
        "size_bytes",
    )


def _read_landed_objects(spark: SparkSession, root: str) -> DataFrame:
    """Read landed records as objects with keys of the form ``raw/<source>/dt=<date>/<file>#<id>@<fetch time>``."""
    relative_path = url_decode(
        replace(substring_index("path", "/", -3), lit("+"), lit("%2B"))
    )
    key_path = substr(relative_path, lit(len("source=") + 1))
    return read_landed(spark, root).select(
        format_string(
            "raw/%s#%s@%s", key_path, "external_id", unix_micros("fetched_at")
        ).alias("object_key"),
        col("fetched_at").alias("last_modified"),
        col("payload").alias("body"),
        struct(
            concat(lit("raw/"), relative_path).alias("file"),
            "source",
            "dt",
            "external_id",
        ).alias("record"),
    )


def read_folder_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's raw zone in the lake table schema, skipping hidden files that start with ``.`` or ``_``.

    ``record`` is null for whole-file objects. For landed documents it holds the file, source, date and ID.
    """
    root = qualify_folder(spark, folder)
    landed = _read_landed_objects(spark, root)
    entries = glob_paths(spark, f"{root}/raw/*")
    collector_paths = [
        path
        for path in entries
        if not path.rpartition("/")[2].startswith(("source=", ".", "_"))
    ]
    if not collector_paths:
        return landed
    binary_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(collector_paths)
    )
    non_empty = binary_files.select(
        substr(col("path"), lit(len(root) + 2)).alias("object_key"),
        col("modificationTime").alias("last_modified"),
        col("content").cast("string").alias("body"),
    )
    sizes = list_file_sizes(spark, f"{root}/raw")
    empty = sizes.filter(
        (col("size_bytes") == 0) & ~col("object_key").rlike("^source=|(^|/)[._]")
    )
    files = non_empty.union(
        empty.select(concat(lit("raw/"), "object_key"), "last_modified", lit(""))
    )
    return landed.unionByName(files, allowMissingColumns=True)
