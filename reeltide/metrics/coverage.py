"""Polling coverage, measured as the number of distinct items polled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from reeltide.functions.times import utc_date

# 2**14 registers give a standard error of about 0.8% in at most 16 KB per sketch.
_LOG2_REGISTERS = 14


def approx_distinct_items(readings: DataFrame) -> DataFrame:
    """Count readings and estimate daily and trailing 7-day distinct items, per source and UTC day.

    Readings are aggregated into one HyperLogLog sketch per day. The weekly estimate unions seven daily sketches.
    """
    sketch = hll_sketch_agg(xxhash64("external_id"), _LOG2_REGISTERS)
    daily_sketches = readings.groupBy("source", utc_date("fetched_at").alias("dt")).agg(
        count("*").alias("n_readings"), sketch.alias("items")
    )
    week_window = (
        Window.partitionBy("source").orderBy(unix_date("dt")).rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "source",
        "dt",
        "n_readings",
        hll_sketch_estimate("items").alias("items_day"),
        hll_sketch_estimate(hll_union_agg("items").over(week_window)).alias(
            "items_week"
        ),
    )
