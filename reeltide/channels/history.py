"""Type 2 slowly changing dimension (SCD2) tracking each channel's handle and subscriber count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from reeltide.functions.parsing import integer_text
from reeltide.functions.text import is_non_empty
from reeltide.functions.times import utc_month
from reeltide.operators.joins import lookup_join
from reeltide.operators.ranking import latest_per_key
from reeltide.operators.windows import SlicedWindow, materialize_if_large
from reeltide.quality.reconcile import symmetric_difference
from reeltide.runtime.scratch import working_tables
from reeltide.runtime.sizing import count_unless_tiny
from reeltide.sources.catalog import Database, PartitionLayout


def _observations(lookups_df: DataFrame) -> DataFrame:
    subscriber_count = integer_text("subscriber_count").alias("subscriber_count")
    return lookups_df.filter(is_non_empty("channel_id")).select(
        "lookup_id", "channel_id", "fetched_at", "handle", subscriber_count
    )


def _build_scd2_versions(observations_df: DataFrame) -> DataFrame:
    """Return one version per run of consecutive channel observations with the same handle and subscriber count."""
    n_rows = count_unless_tiny(observations_df)
    window = SlicedWindow(observations_df, ["channel_id"], ["fetched_at"], n_rows)
    deduped_df = materialize_if_large(
        latest_per_key(observations_df, ["channel_id", "fetched_at"], ["lookup_id"]),
        n_rows,
    )
    tracked_values = struct("handle", "subscriber_count")
    changes_df = (
        window.previous(deduped_df, tracked_values, "before")
        .filter(~tracked_values.eqNullSafe(col("before")))
        .drop("before")
    )
    return window.following(
        materialize_if_large(changes_df, n_rows), "fetched_at", "valid_to"
    ).select(
        "channel_id",
        col("fetched_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        "handle",
        "subscriber_count",
    )


def _valid_to_month() -> Column:
    return coalesce(utc_month("valid_to").cast("string"), lit("current"))


class ChannelHistory:
    """SCD2 channel table that supports out-of-order and replayed batches of lookups.

    A late-arriving lookup can split a version in two, and the start of the second part can only be derived from the
    lookups within that version. Observations are therefore stored alongside the versions, and each batch rebuilds the
    channels it affects. Versions are partitioned by ``valid_to`` month, and only changed partitions are overwritten.
    A batch of new lookups thus rewrites only the current versions and those closed this month, regardless of history
    size.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        database = Database(spark, path, schema)
        self._observations = database.table(
            "observations", PartitionLayout(derived={"month": utc_month("fetched_at")})
        )
        self.versions = database.table(
            "versions", PartitionLayout(derived={"ended": _valid_to_month()})
        )

    def read(self) -> DataFrame:
        """Return one row per version, valid from its first lookup until the next version begins."""
        return self.versions.read()

    def merge(self, lookups_df: DataFrame) -> None:
        """Merge a batch of lookups. The merge is idempotent, and rerunning it completes an interrupted attempt."""
        batch_df = _observations(lookups_df)
        observations_table = self._observations
        versions_table = self.versions
        month_filter = observations_table.within(
            observations_table.partitions_of(batch_df)
        )
        observations_table.append_missing(
            batch_df.distinct(), ["lookup_id"], month_filter
        )
        affected_channels_df = batch_df.select("channel_id").distinct()
        rebuilt_df = _build_scd2_versions(
            lookup_join(
                observations_table.read(),
                affected_channels_df,
                ["channel_id"],
                "left_semi",
                "lookup_id",
            )
        )
        if not versions_table.exists():
            versions_table.replace(rebuilt_df)
            return
        with working_tables(
            versions_table.spark, "channel-history"
        ) as materialize_temp:
            rebuilt_df = materialize_temp(rebuilt_df, "versions")
            existing_df = lookup_join(
                versions_table.read(),
                affected_channels_df,
                ["channel_id"],
                "left_semi",
                "valid_from",
            )
            if changed_partitions := versions_table.partitions_of(
                symmetric_difference(existing_df, rebuilt_df)
            ):
                partition_filter = versions_table.within(changed_partitions)
                unaffected_df = lookup_join(
                    versions_table.read(partition_filter),
                    affected_channels_df,
                    ["channel_id"],
                    "left_anti",
                    "valid_from",
                )
                updated_df = (
                    rebuilt_df.withColumn("ended", _valid_to_month())
                    .filter(partition_filter)
                    .drop("ended")
                )
                versions_table.replace_partitions(
                    unaffected_df.unionByName(updated_df), changed_partitions
                )
