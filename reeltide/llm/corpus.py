"""Corpus table schemas, and helpers for keying documents and splitting text into words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
)

from reeltide.functions.columns import ColumnLike, as_column, top_level
from reeltide.operators.joins import split_by_bloom_filter
from reeltide.runtime.sizing import fits_broadcast
from reeltide.sources.dataset import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Documents are keyed by id and text hash, so different texts that share an id do not get each other's results.
DOCUMENT_KEY = ["doc_id", "variant"]

# The six word separators, matching \s in Spark's regular expressions.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_if_null(text: ColumnLike) -> Column:
    """Replace null with the empty string."""
    return coalesce(as_column(text), lit(""))


def split_words(text: ColumnLike) -> Column:
    """Split text into words on whitespace. Null gives an empty array."""
    return regexp_extract_all(empty_if_null(text), lit(r"\S+"), 0)


def to_keyed_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, variant, text``, nesting all non-text columns in the ``others`` struct to avoid name clashes."""
    passthrough = [
        top_level(name) for name in documents.columns if name.lower() != "text"
    ]
    return documents.select(
        col("doc_id").cast("bigint"),
        F.hash("text").alias("variant"),
        "text",
        struct(*passthrough).alias("others"),
    )


def join_deduplicated(
    keyed_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join :func:`to_keyed_documents` rows to the materialized ``lookup_df``, returning one row per matching document.

    ``how`` is ``inner`` or ``left_semi``. Rows are deduplicated map-side before the shuffle, so no task receives every
    copy of a repeated row.
    """
    if fits_broadcast(lookup_df):
        return keyed_df.join(broadcast(lookup_df), DOCUMENT_KEY, how).dropDuplicates(
            DOCUMENT_KEY
        )
    return (
        split_by_bloom_filter(keyed_df, lookup_df, DOCUMENT_KEY)[0]
        .dropDuplicates(DOCUMENT_KEY)
        .join(lookup_df, DOCUMENT_KEY, how)
    )


def from_keyed_documents(
    keyed_df: DataFrame, columns: list[str], results: dict[str, Column] | None = None
) -> DataFrame:
    """Invert :func:`to_keyed_documents`: restore ``columns`` and add ``results``, replacing same-named columns."""
    originals = {name.lower(): col("others")[name].alias(name) for name in columns} | {
        "text": col("text")
    }
    return keyed_df.select(
        *(
            originals
            | {name: value.alias(name) for name, value in (results or {}).items()}
        ).values()
    )
