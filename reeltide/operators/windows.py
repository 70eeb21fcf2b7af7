"""Exact ordered window functions for skewed data.

A standard window sends each group to one task, and adaptive query execution cannot split it. :class:`SlicedWindow`
range-partitions oversized groups into slices, as in a sample sort. The window is evaluated per slice and then
adjusted using aggregates of the group's other slices. The rows are still shuffled only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from reeltide.functions.columns import ColumnLike, as_column, as_comparable_struct
from reeltide.runtime.scratch import materialize
from reeltide.runtime.sizing import count_unless_tiny, get_rows_per_slice

# Bounds every broadcast in this module: at most this many cut points, and three summary rows per cut point.
MAX_CUT_POINTS = 50_000
_SAMPLES_PER_SLICE = 20


def materialize_if_large(df: DataFrame, n_rows: int) -> DataFrame:
    """Materialize an expensive DataFrame if it is large enough that :class:`SlicedWindow` would scan it repeatedly."""
    return (
        materialize(df, "window-input")
        if n_rows > get_rows_per_slice(df.sparkSession)
        else df
    )


def with_count_below(
    df: DataFrame,
    output_col: str,
    sorted_array: ColumnLike,
    value: ColumnLike,
    max_length: int,
) -> DataFrame:
    """Add the count of elements less than ``value`` in an ascending array of at most ``max_length`` elements.

    Uses a binary search with one projection per step, which stays in codegen and never copies the array.
    """
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(max_length.bit_length())):
        step = 1 << power
        should_advance = get(sorted_array, col(output_col) + (step - 1)) < as_column(
            value
        )
        df = df.withColumn(
            output_col, col(output_col) + when(should_advance, step).otherwise(0)
        )
    return df


class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order_by`` (ascending, nulls first) that splits skewed groups.

    Cut points (range boundaries) are sampled from ``df``. They only affect how work is distributed: results are exact
    for any cut points, so a window can be fitted on a table that is cheap to scan and applied to rows derived from
    it. Pass ``n_rows`` to skip the count when the row count, or a tight upper bound, is known.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[ColumnLike],
        order_by: Sequence[ColumnLike],
        n_rows: int | None = None,
    ):
        self._keys = [as_column(key) for key in keys] or [lit(0)]
        self._order = [as_column(column) for column in order_by]
        self._cuts, self._most_cuts = self._find_cuts(
            df, count_unless_tiny(df) if n_rows is None else n_rows
        )

    def rank(
        self,
        df: DataFrame,
        salt_by: ColumnLike,
        rank_col: str = "n_below",
        size_col: str = "n_rows",
    ) -> DataFrame:
        """Add each row's zero-based rank (the number of rows strictly before it in its group) and the group size.

        A heavily repeated value becomes a cut point and gets its own slice. All its rows have the same rank,
        so they are salted across tasks with a hash of ``salt_by``.
        """
        if not self._most_cuts:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {
                    rank_col: _count_rows_before(window),
                    size_col: _window_row_count(window),
                }
            )
        sliced_df = self._slice(df)
        offset_window = Window.partitionBy("_group").orderBy("_slice")
        offsets_df = self._summarise(sliced_df, count("*")).select(
            "_group",
            "_slice",
            (F.sum("_summary").over(offset_window) - col("_summary")).alias("_offset"),
            F.sum("_summary").over(Window.partitionBy("_group")).alias("_total"),
        )
        salt = when(
            col("_slice") % 2 == 1, pmod(xxhash64(salt_by), MAX_CUT_POINTS)
        ).otherwise(0)
        slice_window = Window.partitionBy(*self._keys, "_slice", "_salt").orderBy(
            *self._order
        )
        salted_df = sliced_df.join(
            broadcast(offsets_df), ["_group", "_slice"], "left"
        ).withColumn("_salt", salt)
        return salted_df.withColumns(
            {
                rank_col: coalesce("_offset", lit(0))
                + _count_rows_before(slice_window),
                size_col: coalesce("_total", _window_row_count(slice_window)),
            }
        ).drop("_group", "_slice", "_is_cut", "_offset", "_total", "_salt")

    def percent_rank(
        self, df: DataFrame, salt_by: ColumnLike, output_col: str
    ) -> DataFrame:
        """Add the fraction of the group's other rows that sort strictly before each row (0 for single-row groups)."""
        fraction = col("_below") / greatest(col("_size") - 1, lit(1))
        return (
            self.rank(df, salt_by, "_below", "_size")
            .withColumn(output_col, fraction)
            .drop("_below", "_size")
        )

    def previous(self, df: DataFrame, value: ColumnLike, output_col: str) -> DataFrame:
        """Add the last non-null ``value`` from the preceding rows of the group.

        Equivalent to ``lag`` for a value that is never null, such as a struct. The order of tied rows is undefined.
        """
        return self._nearest(df, as_column(value), output_col, backwards=False)

    def following(self, df: DataFrame, value: ColumnLike, output_col: str) -> DataFrame:
        """Add the first non-null ``value`` from the following rows of the group. The reverse of :meth:`previous`."""
        return self._nearest(df, as_column(value), output_col, backwards=True)

    def _nearest(
        self, df: DataFrame, value: Column, output_col: str, backwards: bool
    ) -> DataFrame:
        def get_last_non_null(
            column: Column,
            partition_by: Sequence[ColumnLike],
            order_by: Sequence[Column],
        ) -> Column:
            window = Window.partitionBy(*partition_by).orderBy(
                *(key.desc() if backwards else key for key in order_by)
            )
            return last(column, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        if not self._most_cuts:
            return df.withColumn(
                output_col, get_last_non_null(value, self._keys, self._order)
            )
        sliced_df = self._slice(df)
        boundary_value = (min_by if backwards else max_by)(
            value, when(value.isNotNull(), as_comparable_struct(self._order))
        )
        carryover_df = self._summarise(sliced_df, boundary_value).select(
            "_group",
            "_slice",
            get_last_non_null(col("_summary"), ["_group"], [col("_slice")]).alias(
                "_carried"
            ),
        )
        # Rebuild _group after the window to avoid shuffling it alongside the keys it duplicates.
        return (
            sliced_df.withColumn(
                output_col,
                get_last_non_null(value, [*self._keys, "_slice"], self._order),
            )
            .withColumn("_group", as_comparable_struct(self._keys))
            .join(broadcast(carryover_df), ["_group", "_slice"], "left")
            .withColumn(output_col, coalesce(output_col, "_carried"))
            .drop("_group", "_slice", "_is_cut", "_carried")
        )

    def _find_cuts(self, df: DataFrame, n_rows: int) -> tuple[DataFrame | None, int]:
        """Return the sorted cut points of each oversized group and the maximum number of cut points in any group."""
        spark = df.sparkSession
        max_slice_rows = get_rows_per_slice(spark)
        if n_rows <= max_slice_rows:
            return None, 0
        # Aim for several slices per core without exceeding MAX_CUT_POINTS.
        rows_per_task = n_rows // (4 * spark.sparkContext.defaultParallelism)
        slice_rows = max(
            min(max_slice_rows, rows_per_task),
            max_slice_rows // 10,
            2 * n_rows // MAX_CUT_POINTS,
            1,
        )
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        sort_keys_df = df.select(
            as_comparable_struct(self._keys).alias("_group"),
            as_comparable_struct(self._order).alias("_point"),
        )
        cuts_df = (
            sort_keys_df.sample(stride / slice_rows, seed=0)
            .withColumn(
                "_place",
                row_number().over(Window.partitionBy("_group").orderBy("_point")),
            )
            .filter(col("_place") % stride == 0)
            .limit(MAX_CUT_POINTS)
            .groupBy("_group")
            .agg(sort_array(collect_set("_point")).alias("_cuts"))
        )
        # Every pass must use the same cut points, so collect them to the driver to prevent resampling.
        cuts_arrow = cuts_df.toArrow()
        return spark.createDataFrame(cuts_arrow, cuts_df.schema), max(
            map(len, cuts_arrow["_cuts"]), default=0
        )

    def _slice(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice index: even between cut points, odd on a cut point, 0 if the group has none."""
        sort_key = as_comparable_struct(self._order)
        with_cuts_df = df.withColumn("_group", as_comparable_struct(self._keys)).join(
            broadcast(self._cuts), "_group", "left"
        )
        on_cut_point = when(get("_cuts", col("_passed")) == sort_key, 1).otherwise(0)
        return (
            with_count_below(
                with_cuts_df, "_passed", "_cuts", sort_key, self._most_cuts
            )
            .withColumns(
                {
                    "_slice": 2 * col("_passed") + on_cut_point,
                    "_is_cut": col("_cuts").isNotNull(),
                }
            )
            .drop("_cuts", "_passed")
        )

    @staticmethod
    def _summarise(sliced_df: DataFrame, agg_expr: Column) -> DataFrame:
        return (
            sliced_df.filter("_is_cut")
            .groupBy("_slice", "_group")
            .agg(agg_expr.alias("_summary"))
        )


def _count_rows_before(window: WindowSpec) -> Column:
    return F.rank().over(window).cast("bigint") - 1


def _window_row_count(window: WindowSpec) -> Column:
    return count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def median_of_ranked(
    value: ColumnLike, rank_col: str = "n_below", size_col: str = "n_rows"
) -> Column:
    """Build a constant-memory aggregate for the exact median of rows ranked by :meth:`SlicedWindow.rank`.

    The value at a given sorted position is the largest one whose zero-based rank does not exceed that position.
    """
    lower, upper = (
        F.max(when(2 * col(rank_col) <= col(size_col) - offset, as_column(value)))
        for offset in (1, 0)
    )
    return (lower + upper) / 2
