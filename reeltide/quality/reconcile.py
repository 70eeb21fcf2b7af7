"""Reconciliation rules for two relations. Where possible, both are unioned and aggregated in a single shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    nullif,
    struct,
    when,
)

from reeltide.functions.columns import ColumnLike, as_column, nested_literal
from reeltide.operators.joins import lookup_join
from reeltide.runtime.files import locate_in_task
from reeltide.runtime.shipping import ship_library


def _counts_per_side(
    a_df: DataFrame, b_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count each side's rows (``rows_a``, ``rows_b``) per combination of ``columns``. Nulls compare as equal."""
    union_df = a_df.select(*columns, lit(True).alias("_in_a")).union(
        b_df.select(*columns, lit(False))
    )
    return union_df.groupBy(*columns).agg(
        count_if("_in_a").alias("rows_a"), count_if(~col("_in_a")).alias("rows_b")
    )


def find_orphans(
    child_df: DataFrame,
    join_key: str,
    parent_df: DataFrame,
    parent_key: ColumnLike,
    child_filter: Column | str = "true",
    parent_filter: Column | str = "true",
    row_id: str | None = None,
) -> DataFrame:
    """Return child rows whose non-null join key has no matching parent, after filtering each side.

    Skewed keys are salted by ``row_id`` if given, otherwise by all columns.
    """
    parent_keys_df = (
        parent_df.filter(parent_filter)
        .select(as_column(parent_key).alias(join_key))
        .distinct()
    )
    filtered_df = child_df.filter(child_filter).dropna(subset=join_key)
    return lookup_join(
        filtered_df,
        parent_keys_df,
        [join_key],
        "left_anti",
        spread_by=row_id or struct(*filtered_df.columns),
    )


def symmetric_difference(
    a_df: DataFrame, b_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return distinct rows found on only one side, labelled ``a_minus_b`` or ``b_minus_a`` in ``which_diff``."""
    columns = list(columns or a_df.columns)
    unmatched_df = _counts_per_side(a_df, b_df, columns).filter(
        least("rows_a", "rows_b") == 0
    )
    diff_label = when(col("rows_b") == 0, "a_minus_b").otherwise("b_minus_a")
    return unmatched_df.select(diff_label.alias("which_diff"), *columns)


def find_cardinality_mismatches(
    a_df: DataFrame,
    column: str,
    b_df: DataFrame,
    b_column: ColumnLike,
    sides: tuple[str, str] = ("a", "b"),
) -> DataFrame:
    """Return values whose counts differ between the relations, with ``n_rows`` for each ``side`` they appear on."""
    counts_df = _counts_per_side(
        a_df, b_df.select(as_column(b_column).alias(column)), [column]
    )
    mismatches_df = counts_df.filter(col("rows_a") != col("rows_b")).toDF(
        column, *sides
    )
    unpivoted_df = mismatches_df.unpivot(column, list(sides), "side", "n_rows")
    return unpivoted_df.filter(col("n_rows") > 0).select("side", column, "n_rows")


def compare_row_counts(
    a_df: DataFrame, b_df: DataFrame, group_by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return ``rows_a`` and ``rows_b`` per group, plus two columns that each sum to a check's failure count.

    ``diff_count`` is the absolute difference. ``row_count_delta`` is positive when ``a_df`` has at least as many rows
    as ``b_df``. A group missing from one side has a null count and fails neither check, unless ``strict`` makes it 0.
    """
    counts_df = _counts_per_side(a_df, b_df, group_by)
    if group_by and not strict:
        counts_df = counts_df.withColumns(
            {side: nullif(side, lit(0)) for side in ("rows_a", "rows_b")}
        )
    count_diff = col("rows_a") - col("rows_b")
    row_count_delta = when(count_diff >= 0, greatest(count_diff, lit(1))).otherwise(0)
    return counts_df.withColumns(
        {"diff_count": F.abs(count_diff), "row_count_delta": row_count_delta}
    )


def _diff_column_names(
    actual: Iterable[str], expected: Iterable[str], normalise: Callable[[str], str]
) -> list[dict[str, str]]:
    expected_names = set(map(normalise, expected))
    mismatches = sorted(expected_names ^ set(map(normalise, actual)))
    return [
        {
            "column_name": name,
            "problem": "missing" if name in expected_names else "unexpected",
        }
        for name in mismatches
    ]


def find_column_drift(
    df: DataFrame, expected: Iterable[str], normalise: Callable[[str], str] = str.upper
) -> DataFrame:
    """Return column names that are ``missing`` from the DataFrame or ``unexpected`` in it."""
    drift = nested_literal(
        _diff_column_names(df.columns, expected, normalise),
        "array<struct<column_name string, problem string>>",
    )
    return df.sparkSession.range(1, numPartitions=1).select(inline(drift))


def find_file_column_drift(
    spark: SparkSession,
    path: str,
    expected: Sequence[str],
    normalise: Callable[[str], str] = str.upper,
) -> DataFrame:
    """Return missing or unexpected columns in any file of a Parquet table, like :func:`find_column_drift`.

    Footers are read on the executors. Data types are not compared.
    """

    def check_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fs, file_path in map(locate_in_task, batch["path"].to_pylist()):
                if drift := _diff_column_names(
                    pq.read_schema(file_path, filesystem=fs).names, expected, normalise
                ):
                    yield pa.RecordBatch.from_pylist(drift)

    ship_library(spark)
    paths_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path")
    )
    return paths_df.mapInArrow(
        check_footers, "column_name string, problem string"
    ).distinct()
