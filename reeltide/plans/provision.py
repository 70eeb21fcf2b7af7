"""Provision a warehouse so analysts can query its documents, readings, staging view and mart with plain SQL."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reeltide.functions.times import shift, start_of_date, utc_date
from reeltide.mart.build import build_mart
from reeltide.mart.view import define_staging_view
from reeltide.plans.backfill import backfill_channels
from reeltide.plans.documents import insert_landed
from reeltide.plans.warehouse import Warehouse
from reeltide.sources.catalog import Table

# Spark SQL template for row counts by source and day. Format it with the names of the four relations.
DAILY_VOLUMES = """
SELECT nvl(source, '') AS source, dt, sum(documents) AS n_documents, sum(readings) AS n_readings,
       sum(staged) AS n_staged, sum(subscribed) AS n_with_subscribers, sum(trending) AS n_trending
FROM (
    SELECT source, dt, count(*), 0, 0, 0, 0 FROM {documents} GROUP BY source, dt
    UNION ALL
    SELECT source, dt, 0, count(*), 0, 0, 0 FROM {readings} GROUP BY source, dt
    UNION ALL
    SELECT 'youtube', date_from_unix_date(int(unix_seconds(fetched_date) / 86400)), 0, 0, count(*),
           count(channel_subscriber_count), 0
    FROM {staging} GROUP BY fetched_date
    UNION ALL
    SELECT 'youtube', dt, 0, 0, 0, 0, count_if(is_trending) FROM {mart} GROUP BY dt
) AS counted(source, dt, documents, readings, staged, subscribed, trending)
GROUP BY ALL
"""


def reload_day(snapshots: Table, readings_df: DataFrame, day: date | None) -> None:
    """Overwrite one UTC day's partitions from ``readings_df``, clearing those of sources with no rows for that day."""
    midnight = start_of_date(lit(day).cast("date"))
    day_df = readings_df.filter(
        (col("fetched_at") >= midnight)
        & (col("fetched_at") < shift(midnight, 1, "day"))
    )
    snapshots.replace_partitions(
        day_df, snapshots.partitions_of(snapshots.read(col("dt") == day))
    )


def provision(warehouse: Warehouse, now: datetime) -> dict[str, str]:
    """Load or update the warehouse from its data directory and return the catalog names of its four main relations.

    An initial mart is built as soon as the tables are loaded. The job then merges landed documents, backfills channel
    statistics, reloads the latest day of readings to pick up any new rows, and rebuilds the mart. All four relations
    remain readable after each step, and an interrupted job can safely be rerun.
    """
    documents = warehouse.documents
    readings_df = warehouse.input("raw_metrics_snapshots")
    relation_names = {
        "documents": documents.name,
        "readings": warehouse.snapshots.name,
        "mart": warehouse.mart.name,
    }
    relation_names["staging"] = define_staging_view(
        warehouse.staging, documents.name, now
    )
    if not warehouse.mart.exists():
        build_mart(documents.read(), now, warehouse.mart)
    insert_landed(documents, warehouse.input("lake_objects"))
    backfill_channels(documents, warehouse.input("channel_resources"))
    reload_day(
        warehouse.snapshots,
        readings_df,
        readings_df.agg(utc_date(F.max("fetched_at"))).first()[0],
    )
    build_mart(documents.read(), now, warehouse.mart)
    return relation_names
