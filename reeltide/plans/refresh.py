"""Daily refresh pipeline: ingest, backfill, then build, validate and publish the mart."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from reeltide.functions.times import instant, format_path_timestamp
from reeltide.mart.build import build_mart, publish_days
from reeltide.mart.view import define_staging_view
from reeltide.plans.backfill import backfill_channels
from reeltide.plans.ingest import ApiResponses, IngestSettings, ingest
from reeltide.plans.warehouse import Warehouse
from reeltide.quality.check_files import CheckReport, CheckSuite
from reeltide.quality.declared import prepare_check_relations, standard_suite
from reeltide.runtime.progress import ProgressTracker
from reeltide.runtime.scratch import materialize
from reeltide.sources.catalog import scans_split_by_size
from reeltide.sources.dataset import SCHEMAS
from reeltide.sources.ids import get_max_id

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """The inserted documents, rebuilt mart and check outcomes from a refresh."""

    inserted: DataFrame
    mart: DataFrame
    outcomes: DataFrame


def warehouse_relations(
    warehouse: Warehouse, suite: CheckSuite, mart: DataFrame | None, now: datetime
) -> dict[str, DataFrame]:
    """Return a suite's non-catalog relations: ``raw``, ``staging``, ``mart`` and, if used, ``readings`` and inputs."""
    relations = {
        name: warehouse.input(name)
        for name in suite.mentioned(SCHEMAS)
        if warehouse.has_input(name)
    }
    if suite.mentioned(["readings"]):
        relations["readings"] = warehouse.snapshots.read()
    return relations | prepare_check_relations(
        suite, warehouse.documents.read(), mart, now
    )


def check_warehouse(
    warehouse: Warehouse,
    suite: CheckSuite,
    relations: dict[str, DataFrame],
    now: datetime,
) -> CheckReport:
    """Run a suite and upsert its outcomes into the warehouse, keyed by check name and timestamp."""
    with scans_split_by_size(warehouse.spark):
        report = suite.run(relations, now)
        outcomes_df = report.outcomes.withColumn("checked_at", instant(now))
        warehouse.check_outcomes.upsert(outcomes_df, ["check_name", "checked_at"])
    return report


def ingest_new_runs(
    warehouse: Warehouse, responses: ApiResponses, settings: IngestSettings
) -> None:
    """Ingest and report runs incrementally, starting at the earliest run that is new or has late-arriving data."""
    run_sizes_df = changed_df = materialize(responses.run_sizes(), "run-sizes")
    if warehouse.ingested_runs.exists():
        changed_df = run_sizes_df.subtract(warehouse.ingested_runs.read())
    pending_responses = responses.of_runs(
        col("run_id") >= lit(changed_df.agg(F.min("run_id")).first()[0])
    )
    ingest(
        pending_responses,
        settings,
        warehouse.documents,
        warehouse.lake_root,
        warehouse.runs,
    )
    warehouse.ingested_runs.replace(run_sizes_df)


def rebuild_mart(
    warehouse: Warehouse, now: datetime, strict: bool = False, quarantine: bool = False
) -> int:
    """Define the staging view, rebuild the mart as of ``now`` and return its video count."""
    define_staging_view(warehouse.staging, warehouse.documents.name, now)
    quarantine_table = warehouse.quarantine if quarantine else None
    return build_mart(
        warehouse.documents.read(), now, warehouse.mart, strict, quarantine_table
    ).count()


def _run_quality_checks(warehouse: Warehouse, now: datetime, suite: CheckSuite) -> None:
    relations = warehouse_relations(warehouse, suite, warehouse.mart.read(), now)
    if execution_errors := check_warehouse(warehouse, suite, relations, now).problems:
        raise ValueError(f"these checks could not run: {execution_errors}")


def _record_publication(warehouse: Warehouse, now: datetime) -> None:
    mart = warehouse.mart.read()
    publish_days(mart, warehouse.features)
    daily_counts_df = mart.groupBy("dt").agg(count("*").alias("n_videos"))
    warehouse.publications.append_missing(
        daily_counts_df.withColumn("built_for", instant(now)), ["dt", "built_for"]
    )


def refresh(
    warehouse: Warehouse,
    responses: ApiResponses,
    settings: IngestSettings,
    now: datetime,
    suite: CheckSuite | None = None,
) -> RefreshResult:
    """Run all stages as of ``now``. Failed checks are recorded but do not drop rows or stop the pipeline.

    A check stops the pipeline only if it cannot execute. Rerunning with the same ``now`` skips completed stages and
    resumes the interrupted one.
    """
    documents = warehouse.documents
    run_once = ProgressTracker(
        warehouse.spark, f"{warehouse.root}/refreshes/{format_path_timestamp(now)}"
    ).once
    max_id_before = run_once("ids-before", lambda: get_max_id(documents.read()))
    run_once("ingest", lambda: ingest_new_runs(warehouse, responses, settings))
    max_id_after = run_once("ids-after", lambda: get_max_id(documents.read()))
    run_once(
        "backfill",
        lambda: backfill_channels(documents, responses.channels).rows_updated,
    )
    run_once("build", lambda: rebuild_mart(warehouse, now))
    run_once(
        "check", lambda: _run_quality_checks(warehouse, now, suite or standard_suite())
    )
    run_once("publish", lambda: _record_publication(warehouse, now))
    log.info("refreshed %s for %s", warehouse.root, now)
    inserted_df = documents.read(col("id").between(max_id_before + 1, max_id_after))
    return RefreshResult(
        inserted_df,
        warehouse.mart.read(),
        warehouse.check_outcomes.read(col("checked_at") == instant(now)),
    )
