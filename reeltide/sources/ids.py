"""Sequential ID generation for new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def _aggregate_max_id(df: DataFrame) -> DataFrame:
    return df.agg(coalesce(F.max("id"), lit(0)))


def get_max_id(df: DataFrame) -> int:
    """Return the maximum ``id``, or 0 if there are no rows. IDs assigned later are always greater."""
    return _aggregate_max_id(df).first()[0]


def assign_sequential_ids(new_rows: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Assign consecutive ``id`` values to ``new_rows``, starting after the maximum in ``existing_rows``.

    ``new_rows`` must be read directly from Parquet files. Each ID is derived from the row's index in its file plus the
    row count of the preceding files, so IDs are deterministic across task retries.
    """
    indexed = new_rows.withColumns(
        {"_file": col("_metadata.file_path"), "_row": col("_metadata.row_index")}
    )
    file_offset = F.sum("count").over(
        Window.partitionBy(lit(0)).orderBy("_file")
    ) - col("count")
    offsets = (
        indexed.groupBy("_file").count().select("_file", file_offset.alias("_before"))
    )
    new_id = (
        _aggregate_max_id(existing_rows).scalar() + 1 + col("_before") + col("_row")
    )
    return (
        indexed.join(offsets, "_file")
        .withColumn("id", new_id)
        .drop("_file", "_row", "_before")
    )
