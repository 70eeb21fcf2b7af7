"""Top-N and deduplication operators. Each reduces the rows per group before the shuffle.

They sort by the keys, which is much faster when the highest-cardinality key is listed first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, pmod, struct, to_json, xxhash64

from reeltide.functions.columns import ColumnLike, as_comparable_struct, top_level

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    agg_func: Callable[..., Column],
) -> DataFrame:
    key_names = {key for key in keys if isinstance(key, str)}
    value_cols = [name for name in df.columns if name not in key_names]
    aggregated = df.groupBy(*keys).agg(
        agg_func(
            struct(*map(top_level, value_cols)), as_comparable_struct(order_by)
        ).alias("_row")
    )
    return aggregated.select(
        *(
            top_level(name) if name in key_names else col("_row")[name].alias(name)
            for name in df.columns
        )
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[ColumnLike], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return each key's row with the greatest ``order_by``. Uses an aggregation, so a task shuffles one row per key."""
    return _pick_row_per_key(df, keys, order_by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[ColumnLike], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return each key's row with the smallest ``order_by``."""
    return _pick_row_per_key(df, keys, order_by, min_by)


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group in the given sort order, numbered from 1 in ``rank_col``.

    A large group is never sent to a single task in full. For small limits Spark prunes it in each task before the
    shuffle (a partial ``WindowGroupLimit`` in the plan); for larger limits it is first ranked in salted partitions.
    """

    def take_top_n(
        candidates: DataFrame, partition_by: Sequence[ColumnLike]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        salt = pmod(
            xxhash64(to_json(struct("*"))),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        df = take_top_n(df.withColumn("_salt", salt), [*keys, "_salt"]).drop(
            "_salt", rank_col
        )
    return take_top_n(df, keys)


def deduplicate(
    df: DataFrame, keys: Sequence[ColumnLike], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Keep the first row per key in the given sort order, such as ``[F.desc("version"), F.asc_nulls_last("name")]``."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")
