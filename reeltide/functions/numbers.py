"""Arithmetic helpers that handle nulls and division by zero safely."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when, width_bucket

from reeltide.functions.columns import ColumnLike, as_column


def _nulls_as_zero(columns: Sequence[ColumnLike]) -> list[Column]:
    if isinstance(columns, (str, Column)) or not columns:
        raise ValueError("expected a non-empty list of columns")
    return [coalesce(column, lit(0)) for column in columns]


def safe_add(columns: Sequence[ColumnLike]) -> Column:
    """Sum the columns, treating nulls as 0."""
    return reduce(operator.add, _nulls_as_zero(columns))


def safe_subtract(columns: Sequence[ColumnLike]) -> Column:
    """Subtract the remaining columns from the first, treating nulls as 0."""
    return reduce(operator.sub, _nulls_as_zero(columns))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Perform true division, returning null when the denominator is zero."""
    return try_divide(numerator, denominator)


def to_wide_decimal(count: ColumnLike) -> Column:
    """Cast a bigint to decimal to avoid overflow in sums and products."""
    return as_column(count).cast("decimal(19,0)")


def exact_percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` to two decimal places, rounding halves away from zero.

    Requires integer-valued decimals and ``total > 0``. Uses remainder arithmetic to avoid double rounding, which can
    round a value close to a half in the wrong direction.
    """
    scaled_numerator = F.abs(part) * 20_000 + total
    magnitude = (
        (scaled_numerator - scaled_numerator % (total * 2)) / (total * 200)
    ).cast("decimal(24,2)")
    return when(part < 0, -magnitude).otherwise(magnitude)


def histogram_bucket(
    value: ColumnLike, low: float, high: float, n_buckets: int
) -> Column:
    """Return a value's 1-based equal-width bucket: 0 below ``low`` and ``n_buckets + 1`` at or above ``high``."""
    if n_buckets < 1 or low >= high:
        raise ValueError(
            "a histogram needs at least one bucket and a lower edge below its upper edge"
        )
    return width_bucket(value, lit(low), lit(high), lit(n_buckets)).cast("int")
