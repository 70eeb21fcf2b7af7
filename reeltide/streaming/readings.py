"""Streaming jobs that aggregate metric readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    exists,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from reeltide.functions.times import shift, utc_date, utc_hour_start, utc_month
from reeltide.metrics.deltas import (
    DEFAULT_HORIZONS,
    anchor_readings,
    deltas_from_anchors,
    view_series,
)
from reeltide.runtime.files import make_folder
from reeltide.runtime.scratch import Materializer, working_tables
from reeltide.runtime.shipping import ship_library
from reeltide.sources.catalog import PartitionLayout, Table
from reeltide.streaming.feed import (
    StreamJob,
    union_with_stateful_output,
    held,
    taken_apart,
)
from reeltide.streaming.trails import (
    MAX_HISTORY_LENGTH,
    HISTORY_SCHEMA,
    ReadingHistories,
)

_ITEM_KEY = ["source", "external_id"]
_FILE_MTIME_COLUMN = "_metadata.file_modification_time"


def _monthly_layout(time_column: str) -> PartitionLayout:
    """Partition by UTC month, so rows that have not changed for a month or two are not rewritten."""
    return PartitionLayout(derived={"month": utc_month(time_column)})


class LatestMetrics(StreamJob):
    """Maintains each item's latest counters and reading count.

    A streaming aggregation holds one state entry per item and emits the items updated by each batch. The values are
    totals, not increments, so the upsert is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._current = self.tables.table("counters", _monthly_layout("latest_at"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        counter_columns = ["view_count", "like_count", "comment_count"]
        latest = F.max(
            struct(col("fetched_at").alias("latest_at"), "id", *counter_columns)
        )
        items_df = stream.groupBy("external_id", "source").agg(
            latest.alias("latest"), count("*").alias("n_readings")
        )
        return items_df.select(*_ITEM_KEY, "latest.*", "n_readings").drop("id")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with working_tables(self.spark, "latest-metrics") as materializer:
            self._current.upsert(materializer(batch, "changes"), _ITEM_KEY)

    def result(self) -> DataFrame:
        return self._current.read()


class HourlyActivity(StreamJob):
    """Counts readings, distinct items and null view counts per source and event-time hour.

    An exact distinct count with arbitrarily late data requires retaining every (item, hour) pair. Streaming state
    could never expire, so the pairs are stored in a date-partitioned table. Each batch reads only the partitions it
    affects.
    """

    _HOUR = ["source", "hour_start"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._item_hours = self.tables.table(
            "item_hours", PartitionLayout(derived={"dt": utc_date("hour_start")})
        )
        self._hours = self.tables.table("hours", _monthly_layout("hour_start"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *_ITEM_KEY, utc_hour_start("fetched_at").alias("hour_start"), "view_count"
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        item_hour_key = [*self._HOUR, "external_id"]
        counts_df = batch.groupBy(*item_hour_key).agg(
            count("*").alias("n_readings"),
            count_if(col("view_count").isNull()).alias("n_null_views"),
        )
        with held(counts_df) as cached_counts_df:
            date_filter = self._item_hours.within(
                self._item_hours.partitions_of(cached_counts_df)
            )
            tagged_df = cached_counts_df.withColumn("batch_id", lit(batch_id))
            self._item_hours.append_missing(
                tagged_df, item_hour_key, date_filter & (col("batch_id") == batch_id)
            )
            affected_hours_df = cached_counts_df.select(*self._HOUR).distinct()
            item_hours_df = self._item_hours.read(date_filter).join(
                affected_hours_df, self._HOUR, "left_semi"
            )
            hourly_df = item_hours_df.groupBy(*self._HOUR).agg(
                F.sum("n_readings").alias("n_readings"),
                count_distinct("external_id").alias("n_items"),
                F.sum("n_null_views").alias("n_null_views"),
            )
            with held(hourly_df) as cached_hourly_df:
                self._hours.upsert(cached_hourly_df, self._HOUR)

    def result(self) -> DataFrame:
        return self._hours.read()


class ViewGains(StreamJob):
    """Appends every reading to ``snapshots`` and maintains each video's view deltas over ``horizons`` hours.

    A stateful operator holds each video's recent history (:mod:`reeltide.streaming.trails`), so a batch falls back to
    the table only for videos with more than ``longest_trail`` readings within a horizon. On every start, the state is
    backfilled with readings that were already in the table or that other jobs have added since the last run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        snapshots: Table,
        horizons: Sequence[int] = DEFAULT_HORIZONS,
        longest_trail: int = MAX_HISTORY_LENGTH,
    ):
        super().__init__(spark, folder)
        ship_library(spark)
        self._snapshots = snapshots
        self._horizons = horizons
        self._trails = ReadingHistories(horizons, longest_trail)
        self._gains = self.tables.table("gains", _monthly_layout("latest_at"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        histories_df = self._trails.of(view_series(stream)).union(self._stored_trails())
        return union_with_stateful_output(
            stream, self._trails.anchors(histories_df, self.state_group("external_id"))
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with taken_apart(batch) as (readings_df, anchors_df), working_tables(
            self.spark, "view-gains"
        ) as materializer:
            self._store(readings_df)
            deltas_df = deltas_from_anchors(
                anchors_df.filter("NOT crowded"), self._horizons
            )
            if not (truncated_df := anchors_df.filter("crowded")).isEmpty():
                deltas_df = deltas_df.union(
                    deltas_from_anchors(
                        self._looked_up(truncated_df, materializer), self._horizons
                    )
                )
            self._gains.upsert(deltas_df, ["external_id"])

    def result(self) -> DataFrame:
        return self._gains.read()

    def readings_since(self, start_date: date) -> DataFrame:
        """Return the stored video readings on or after a UTC date. Earlier partitions are pruned."""
        return view_series(self._snapshots.read(col("dt") >= start_date))

    def _stored_trails(self) -> DataFrame:
        """Return a stream of histories built from the snapshot files written since this job last wrote its deltas."""
        backfill_dir = f"{self.folder}/stored_trails"
        is_unprocessed = lit(True)
        if self._gains.exists():
            last_write = (
                self._gains.read()
                .select(unix_micros(_FILE_MTIME_COLUMN).alias("at"))
                .agg(F.max("at"))
                .first()[0]
            )
            is_unprocessed = col(_FILE_MTIME_COLUMN) >= timestamp_micros(
                lit(last_write or 0)
            )
        readings_df = view_series(self._snapshots.read(is_unprocessed))
        make_folder(self.spark, backfill_dir)
        if not readings_df.isEmpty():
            self._trails.of(readings_df).write.mode("append").parquet(backfill_dir)
        return self.spark.readStream.schema(HISTORY_SCHEMA).parquet(backfill_dir)

    def _store(self, readings_df: DataFrame) -> None:
        """Append readings idempotently. Ids increase with arrival, so the duplicate check skips nearly all files."""
        min_id, max_id = readings_df.agg(F.min("id"), F.max("id")).first()
        in_range = self._snapshots.within(
            self._snapshots.partitions_of(readings_df)
        ) & col("id").between(min_id, max_id)
        self._snapshots.append_missing(
            readings_df, ["id", *_ITEM_KEY, "fetched_at"], in_range
        )

    def _looked_up(
        self, truncated_df: DataFrame, materializer: Materializer
    ) -> DataFrame:
        """Look up anchor readings for videos with truncated histories, using a salted aggregation.

        Scan the recent partitions first, and fall back to the full table if any prior reading is missing.
        """
        latest_df = truncated_df.select(
            "external_id", col("latest.fetched_at").alias("latest_at")
        )
        start_date = latest_df.agg(
            utc_date(shift(F.min("latest_at"), -max(self._horizons) - 1, "hour"))
        ).first()[0]
        recent_df = materializer(
            anchor_readings(self.readings_since(start_date), latest_df, self._horizons),
            "anchors",
        )
        if recent_df.filter(exists("priors", isnull)).isEmpty():
            return recent_df
        return materializer(
            anchor_readings(
                view_series(self._snapshots.read()), latest_df, self._horizons
            ),
            "anchors",
        )
