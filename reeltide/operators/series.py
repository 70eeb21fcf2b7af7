"""Contiguous series of integers and calendar periods."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import sequence, when

from reeltide.functions.columns import ColumnLike, as_column
from reeltide.functions.times import (
    validate_time_unit,
    to_utc,
    instant,
    floor_periods_between,
    ceil_periods_between,
    shift,
)


def integer_series(spark: SparkSession, last: int, name: str = "number") -> DataFrame:
    """Generate the integers from 1 to ``last``, inclusive."""
    if last < 1:
        raise ValueError("a series must reach at least 1")
    return spark.range(1, last + 1).toDF(name)


def integers_between(first: Column, last: Column) -> Column:
    """Return an array of the integers from ``first`` to ``last``, inclusive.

    Returns null instead of a descending sequence when ``first > last``.
    """
    return when(first <= last, sequence(first, last))


@dataclass(frozen=True)
class Calendar:
    """Zero-indexed UTC periods, each one ``unit`` long, whose start times fall in ``[start, end)``."""

    start: datetime
    end: datetime
    unit: str = "day"

    def __post_init__(self) -> None:
        validate_time_unit(self.unit)
        if to_utc(self.end) <= to_utc(self.start):
            raise ValueError("a calendar must end after it starts")

    def length(self) -> Column:
        """Return the number of periods."""
        return ceil_periods_between(instant(self.start), instant(self.end), self.unit)

    def number_of(self, timestamp: ColumnLike) -> Column:
        """Return a timestamp's period index: negative before the first period, at least ``length()`` after the last."""
        return floor_periods_between(instant(self.start), timestamp, self.unit)

    def start_of(self, period_index: ColumnLike) -> Column:
        """Return the start time of the period at ``period_index``."""
        return shift(instant(self.start), as_column(period_index), self.unit)

    def spine(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one row per period and its start time in the ``date_<unit>`` column."""
        n_periods = spark.range(1).select(self.length()).first()[0]
        return spark.range(n_periods).select(
            self.start_of("id").alias(f"date_{self.unit}")
        )
