"""Data quality rules for values, groups and sequences. Each returns its violations; an empty result is a pass."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, try_divide
from pyspark.sql.types import DateType

from reeltide.functions.columns import ColumnLike, as_column
from reeltide.functions.times import instant, shift, start_of_date, utc_midnight
from reeltide.operators.windows import SlicedWindow

# How a range's end must compare with the next range's start under each gap rule.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def _count_occurrences(rows: DataFrame, columns: Sequence[ColumnLike]) -> DataFrame:
    return rows.groupBy(*columns).agg(count("*").alias("n_records"))


def unique_combination(rows: DataFrame, columns: Sequence[ColumnLike]) -> DataFrame:
    """Return duplicate combinations of ``columns`` with their count in ``n_records``. Nulls compare as equal."""
    return _count_occurrences(rows, columns).filter(col("n_records") > 1)


def unique(rows: DataFrame, column: ColumnLike) -> DataFrame:
    """Return duplicate non-null values with their count in ``n_records``."""
    return unique_combination(rows.filter(as_column(column).isNotNull()), [column])


def accepted_values(
    rows: DataFrame, column: ColumnLike, values: Collection[object]
) -> DataFrame:
    """Return the column's non-null values that are not in ``values``, with their count in ``n_records``."""
    value = as_column(column)
    return _count_occurrences(
        rows.filter(value.isNotNull() & ~value.isin(*values)), [column]
    )


def find_forbidden_values(
    rows: DataFrame, column: ColumnLike, values: Collection[object]
) -> DataFrame:
    """Return the forbidden ``values`` found in the column, with their count in ``n_records``."""
    return _count_occurrences(rows.filter(as_column(column).isin(*values)), [column])


def at_least_one(
    rows: DataFrame, column: ColumnLike, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return groups in which the column has no non-null values."""
    grouped_df = rows.groupBy(*group_by).agg(
        count("*").alias("n_rows"), count(column).alias("_filled")
    )
    return grouped_df.filter(col("_filled") == 0).drop("_filled")


def not_constant(
    rows: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return groups with exactly one distinct non-null value. Comparing min and max avoids a distinct count."""
    min_max = (F.min(column).alias(column), F.max(column).alias("_greatest"))
    grouped_df = rows.groupBy(*group_by).agg(*min_max, count("*").alias("n_rows"))
    return grouped_df.filter(col(column) == col("_greatest")).drop("_greatest")


def not_null_proportion(
    rows: DataFrame,
    column: ColumnLike,
    at_least: float,
    at_most: float = 1.0,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return groups whose proportion of non-null values is outside the inclusive bounds."""
    proportion = try_divide(count(column), count("*")).alias("not_null_proportion")
    grouped_df = rows.groupBy(*group_by).agg(count("*").alias("n_rows"), proportion)
    return grouped_df.filter(~col("not_null_proportion").between(at_least, at_most))


def recency(
    rows: DataFrame,
    column: ColumnLike,
    now: datetime,
    max_age: int,
    unit: str,
    group_by: Sequence[str] = (),
    whole_days: bool = False,
) -> DataFrame:
    """Return groups whose latest timestamp is more than ``max_age`` units before ``now``. Empty input passes.

    With ``whole_days``, the latest timestamp is truncated to UTC midnight before the comparison.
    """
    latest_ts = utc_midnight(F.max(column)) if whole_days else F.max(column)
    grouped_df = rows.groupBy(*group_by).agg(latest_ts.alias("most_recent"))
    with_threshold_df = grouped_df.withColumn(
        "threshold", shift(instant(now), -max_age, unit)
    )
    return with_threshold_df.filter(col("most_recent") < col("threshold"))


def sequential_values(
    rows: DataFrame,
    column: str,
    step: int = 1,
    unit: str | None = None,
    group_by: Sequence[str] = (),
    repeats_allowed: bool = False,
) -> DataFrame:
    """Return values that are not exactly one step after ``previous``, with the failing row count in ``n_records``.

    ``step`` is numeric, or a time interval if ``unit`` is set. A group's first value passes and nulls are ignored.
    Unless ``repeats_allowed`` is set, duplicates also fail and report their own value as ``previous``.
    """
    value = col(column)
    non_null_df = rows.filter(value.isNotNull())
    counts_df = _count_occurrences(non_null_df, [*group_by, column])
    is_date = isinstance(rows.schema[column].dataType, DateType)
    # Dates have bounded cardinality, so there is no need to detect oversized groups.
    window = SlicedWindow(
        non_null_df, group_by, [column], n_rows=0 if is_date else None
    )
    with_previous_df = window.previous(counts_df, value, "previous")
    if unit is None:
        is_sequential = value == col("previous") + step
    else:
        as_timestamp = start_of_date if is_date else as_column
        is_sequential = as_timestamp(value) == shift(
            as_timestamp("previous"), step, unit
        )
    violations_df = with_previous_df.filter(~is_sequential).withColumn(
        "n_records", lit(1).cast("bigint")
    )
    if repeats_allowed:
        return violations_df
    duplicates_df = counts_df.withColumns(
        {"n_records": col("n_records") - 1, "previous": value}
    )
    return violations_df.unionByName(duplicates_df.filter(col("n_records") > 0))


def find_range_violations(
    rows: DataFrame,
    start: ColumnLike,
    end: ColumnLike,
    gaps: str | Collection[str] = "allowed",
    zero_length_allowed: bool | Mapping[str, bool] = False,
    group_by: Sequence[str] = (),
    tiebreak: Sequence[ColumnLike] = (),
    ignore_copies: bool = False,
) -> DataFrame:
    """Return ranges that have invalid bounds (``bad_bounds``) or violate a rule in :data:`GAP_RULES` (``bad_gap``).

    Each range is compared with the ``next_start`` in its group; the last one skips the gap check. Several gap rules
    can be checked in one pass, each with its own ``zero_length_allowed``; the ``gaps`` column names the violated rule.
    With ``ignore_copies``, rows are deduplicated first so that exact duplicates do not count as overlaps.
    """
    rule_names = [gaps] if isinstance(gaps, str) else list(gaps)
    unknown_rules = set(rule_names) - set(GAP_RULES)
    if unknown_rules:
        raise ValueError(
            f"unknown gap rule {sorted(unknown_rules)}; use one of {', '.join(GAP_RULES)}"
        )
    start, end, next_range = as_column(start), as_column(end), col("_next")

    def evaluate_rule(name: str) -> Column:
        allow_empty = (
            zero_length_allowed.get(name)
            if isinstance(zero_length_allowed, Mapping)
            else zero_length_allowed
        )
        has_valid_bounds = start <= end if allow_empty else start < end
        has_valid_gap = GAP_RULES[name](end, next_range["start"])
        return struct(
            lit(name).alias("gaps"),
            next_range["start"].alias("next_start"),
            (~has_valid_bounds.eqNullSafe(True)).alias("bad_bounds"),
            (next_range.isNotNull() & ~has_valid_gap.eqNullSafe(True)).alias("bad_gap"),
        )

    window = SlicedWindow(
        rows, group_by, [start.isNull(), start, end.isNull(), end, *tiebreak]
    )
    with_next_df = window.following(
        rows.distinct() if ignore_copies else rows,
        struct(start.alias("start")),
        "_next",
    )
    evaluated_df = with_next_df.select(
        "*", inline(array(*map(evaluate_rule, rule_names)))
    ).drop("_next")
    return evaluated_df.filter(col("bad_bounds") | col("bad_gap"))
