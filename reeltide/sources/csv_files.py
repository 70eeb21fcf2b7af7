"""Spreadsheet-style CSV reading and writing: UTF-8, a header row, doubled quotes, and multiline quoted fields."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from reeltide.functions.columns import top_level
from reeltide.functions.parsing import integer_text
from reeltide.functions.text import is_non_empty, null_if_empty, strip_white_space
from reeltide.runtime.files import path_exists

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so output files are kept small.
_ROWS_PER_FILE = 500_000


class TypedCsvResult(NamedTuple):
    """Accepted rows cast to the schema, and rejected rows as strings with their ``unreadable_columns``."""

    accepted: DataFrame
    rejected: DataFrame


def write_csv(df: DataFrame, path: str) -> None:
    """Export rows to a new folder of CSV files. Timestamps are written in UTC with microsecond precision."""
    df.write.options(
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timeZone="UTC",
        maxRecordsPerFile=_ROWS_PER_FILE,
        **_CSV_OPTIONS,
    ).csv(str(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read the given columns by header name as untrimmed strings. Empty fields and missing columns are null.

    All files must share the same header; a mismatch fails the job instead of misaligning values.
    """
    header = spark.read.options(multiLine=True, **_CSV_OPTIONS).csv(str(path)).columns
    string_schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = (
        spark.read.schema(string_schema)
        .options(multiLine=True, enforceSchema=False, **_CSV_OPTIONS)
        .csv(str(path))
    )
    null_string = lit(None).cast("string")
    return raw_df.select(
        *(
            (null_if_empty(top_level(n)) if n in header else null_string).alias(n)
            for n in columns
        )
    )


def _cast_field(field: StructField) -> Column:
    raw_column = top_level(field.name)
    return (
        integer_text(raw_column)
        if isinstance(field.dataType, IntegralType)
        else raw_column
    ).try_cast(field.dataType)


def read_typed_csv(spark: SparkSession, path: str, schema: str) -> TypedCsvResult:
    """Read CSV files and cast them to ``schema``. A row is rejected if any non-empty field fails to cast."""
    target_schema = StructType.fromDDL(schema)
    cast_failures = [
        when(
            top_level(field.name).isNotNull() & _cast_field(field).isNull(), field.name
        )
        for field in target_schema
        if not isinstance(field.dataType, StringType)
    ]
    raw_df = read_csv_text(spark, path, target_schema.names).withColumn(
        "unreadable_columns", concat_ws(",", *cast_failures)
    )
    is_valid = col("unreadable_columns") == ""
    accepted_df = raw_df.filter(is_valid).select(
        *(_cast_field(field).alias(field.name) for field in target_schema)
    )
    return TypedCsvResult(accepted_df, raw_df.filter(~is_valid))


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained list of competitor channels, trimming handles and dropping rows without one.

    The list is optional, so a missing file logs a warning and returns an empty DataFrame.
    """
    columns = ["channel_handle", "channel_name", "description"]
    if not path_exists(spark, str(path)):
        log.warning("there is no channel file at %s", path)
        return spark.range(0).select(
            *(lit(None).cast("string").alias(name) for name in columns)
        )
    watchlist_df = read_csv_text(spark, path, columns)
    return watchlist_df.withColumn(
        "channel_handle", strip_white_space("channel_handle")
    ).filter(is_non_empty("channel_handle"))
