"""Aggregate a DataFrame into value counts, scalars or lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from reeltide.functions.columns import ColumnLike, as_column, as_comparable_struct
from reeltide.operators.windows import SlicedWindow
from reeltide.runtime.scratch import materialize


def values_by_frequency(
    df: DataFrame,
    column: ColumnLike,
    where: Column | str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Rank a column's distinct values by descending frequency, returning ``place, value, n_rows``.

    Null counts as a distinct value. Ties are broken by ascending value, nulls last. ``limit`` keeps only the top N.
    """
    grouped = (df if where is None else df.filter(where)).groupBy(
        as_column(column).alias("value")
    )
    counts_df = grouped.agg(count("*").alias("n_rows"))
    order_by = [-col("n_rows"), col("value").isNull(), col("value")]
    top_df = (
        materialize(counts_df, "value-counts")
        if limit is None
        else counts_df.orderBy(*order_by).limit(limit)
    )
    ranked_df = SlicedWindow(top_df, [], order_by, n_rows=limit).rank(
        top_df, "value", "_ahead", "_values"
    )
    return ranked_df.select((col("_ahead") + 1).alias("place"), "value", "n_rows")


def column_values(
    df: DataFrame,
    column: ColumnLike,
    limit: int,
    where: Column | str | None = None,
    order_by: Column | None = None,
    default: Sequence[object] = (),
) -> list[object]:
    """Collect up to ``limit`` distinct values into a Python list, for example to parameterise another job.

    Values are sorted descending by ``order_by``, an aggregate over each value's rows that defaults to the row count.
    Returns ``default`` if there are no values.
    """
    weight = (count("*") if order_by is None else order_by).alias("weight")
    weights_df = (
        (df if where is None else df.filter(where))
        .groupBy(as_column(column).alias("value"))
        .agg(weight)
    )
    top_rows = weights_df.orderBy(desc("weight"), asc_nulls_last("value")).take(limit)
    return [row["value"] for row in top_rows] or list(default)


def single_value(df: DataFrame, default: object = None) -> object:
    """Return the first column of the first row as a Python value, or ``default`` if the DataFrame is empty."""
    first_row = df.first()
    return default if first_row is None else first_row[0]


def aggregate_per_key(
    df: DataFrame,
    key: str,
    key_values: Sequence[object],
    agg_expr: Column,
    default: Column,
) -> DataFrame:
    """Aggregate one ``value`` for each of ``key_values`` in a single scan. ``used_default`` flags keys with no rows."""
    keys_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(key_values))).alias(key)
    )
    agg_df = (
        df.filter(col(key).isin(*key_values))
        .groupBy(key)
        .agg(struct(agg_expr.alias("value")).alias("found"))
    )
    is_missing = col("found").isNull()
    return keys_df.join(agg_df, key, "left").select(
        key,
        when(is_missing, default).otherwise(col("found.value")).alias("value"),
        is_missing.alias("used_default"),
    )


def collect_ordered_lists(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    columns: Mapping[str, ColumnLike],
) -> DataFrame:
    """Collect each of ``columns`` into one array per key. All arrays share the same order and preserve nulls.

    Each group is collected into a single row, so bound its size first, for example to one row per day.
    """
    entry = struct(
        as_comparable_struct(order_by).alias("_order"),
        *(as_column(value).alias(name) for name, value in columns.items()),
    )
    collected_df = df.groupBy(*keys).agg(
        sort_array(collect_list(entry)).alias("_entries")
    )
    return collected_df.select(
        *keys, *(col("_entries")[name].alias(name) for name in columns)
    )
