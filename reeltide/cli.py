"""Run a job on the input tables in --data and write its output to --warehouse."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import re
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from reeltide.functions.macros import install_macros
from reeltide.functions.times import to_utc
from reeltide.gates.language import Detector, detect_by_stop_words
from reeltide.gates.rule_files import with_categories_file, with_topics_file
from reeltide.gates.rules import LIST_NAMES, GateRules, load_rules
from reeltide.learning.entailment import load_pretrained_scorer
from reeltide.learning.label_names import LabelNameScorer
from reeltide.learning.language import LearnedDetector
from reeltide.learning.scorers import ClassifierScorer
from reeltide.learning.topics import DEFAULT_LABELS, DEFAULT_THRESHOLD, classify
from reeltide.mart.build import publish_days
from reeltide.mart.staging import staged_videos
from reeltide.mart.view import define_staging_view
from reeltide.metrics.deltas import DEFAULT_HORIZONS, latest_view_deltas
from reeltide.metrics.snapshots import take_snapshot
from reeltide.plans.archive import RAW_VIDEO_PREFIX, archive_folder, archive_non_english
from reeltide.plans.backfill import backfill_channels
from reeltide.plans.compaction import (
    MIN_SMALL_FILES,
    SMALL_FILE_BYTES,
    compact,
    fragmented_partitions,
)
from reeltide.plans.ingest import (
    DEFAULT_REGIONS,
    ApiResponses,
    IngestSettings,
    ListingPlan,
    ingest,
)
from reeltide.plans.lifecycle import restore_missing_documents
from reeltide.plans.provision import provision, reload_day
from reeltide.plans.refresh import (
    check_warehouse,
    rebuild_mart,
    refresh,
    warehouse_relations,
)
from reeltide.plans.warehouse import Warehouse
from reeltide.quality.check_files import CheckReport, CheckSuite
from reeltide.quality.declared import standard_suite
from reeltide.quality.profile import profile_payloads
from reeltide.runtime.session import build_session
from reeltide.sources import lake
from reeltide.sources.csv_files import read_typed_csv, read_watchlist
from reeltide.sources.pages import DEFAULT_PAGE_LIMIT, PROGRAMS
from reeltide.streaming.feed import BYTES_PER_BATCH, read_file_stream
from reeltide.streaming.intake import NewDocuments, RelevantVideos
from reeltide.streaming.readings import HourlyActivity, LatestMetrics, ViewGains
from reeltide.streaming.recent import WATERMARK_DELAY, DEDUP_WINDOW_DAYS, FreshRecords

_QUERY_PACKAGES = "channels functions gates learning mart metrics operators plans quality reports sources streaming"
_METRIC_STREAMS = {"latest-metrics": LatestMetrics, "hourly-activity": HourlyActivity}
_EXIT_CHECKS_FAILED = 1


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    modules = [
        importlib.import_module(f"reeltide.{package}.queries")
        for package in _QUERY_PACKAGES.split()
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _rules(house: Warehouse, args: Namespace) -> GateRules:
    if args.rules is None:
        rules = load_rules(house.spark, house.data_dir)
    else:
        rules = (
            GateRules.starter()
            if args.rules == "starter"
            else GateRules.from_file(args.rules)
        )
    if args.topics_file:
        rules = with_topics_file(rules, house.spark, args.topics_file)
    if args.categories_file:
        rules = with_categories_file(rules, house.spark, args.categories_file)
    return rules.with_lists(**{name: getattr(args, name) for name in LIST_NAMES})


def _detector(house: Warehouse, args: Namespace) -> Detector:
    return (
        LearnedDetector.load(house.spark, args.detector)
        if args.detector
        else detect_by_stop_words
    )


def _load_ingest_inputs(
    house: Warehouse, args: Namespace
) -> tuple[ApiResponses, IngestSettings]:
    rules = _rules(house, args)
    responses = ApiResponses.load(house.spark, house.data_dir)
    plan = None
    if args.channels_file or args.topics_file or args.regions:
        channels_file = args.channels_file
        watchlist_df = (
            read_watchlist(house.spark, channels_file)
            if channels_file
            else house.input("channel_watchlist")
        )
        plan = ListingPlan(
            rules.niche_topics, watchlist_df, args.regions or DEFAULT_REGIONS
        )
    settings = IngestSettings(
        rules,
        args.programs,
        args.page_limit,
        args.queries,
        _detector(house, args),
        plan,
        args.published_after,
    )
    return (
        responses.of_runs(col("run_id").isin(args.runs)) if args.runs else responses
    ), settings


def _load_check_suite(house: Warehouse, args: Namespace) -> CheckSuite:
    return (
        CheckSuite.read(house.spark, args.check_files)
        if args.check_files
        else standard_suite()
    )


def _get_exit_code(report: CheckReport) -> int:
    report.outcomes.orderBy("check_name").show(report.outcomes.count(), truncate=False)
    for name, reason in report.problems.items():
        print(f"{name} could not run: {reason}")
    return _EXIT_CHECKS_FAILED if report.failed else 0


def _ingest(house: Warehouse, args: Namespace) -> None:
    """Ingest new relevant videos from the landed API responses and report on each run."""
    inserted_df = ingest(
        *_load_ingest_inputs(house, args), house.documents, house.lake_root, house.runs
    )
    house.runs.reports.read().orderBy(desc("run_id")).show()
    print(f"inserted {inserted_df.count()} videos")


def _insert_landed(house: Warehouse, args: Namespace) -> None:
    """Insert landed documents that are missing from the document table."""
    objects_df = (
        lake.read_folder_objects(house.spark, args.folder)
        if args.folder
        else house.lake_objects.read()
    )
    n_inserted, n_skipped = restore_missing_documents(house.documents, objects_df)
    print(f"inserted {n_inserted} documents, skipped {n_skipped} unreadable objects")


def _snapshot(house: Warehouse, args: Namespace) -> None:
    """Append a metrics snapshot for every stored video."""
    snapshot_df = take_snapshot(
        house.snapshots,
        house.documents.read(),
        house.input("video_resources"),
        args.now,
    )
    print(f"the snapshot holds {snapshot_df.count()} readings")


def _deltas(house: Warehouse, args: Namespace) -> None:
    """Write each video's view count deltas, as of its latest snapshot, to the view_deltas table."""
    house.table("view_deltas").replace(
        latest_view_deltas(house.snapshots.read(), args.hours)
    ).show()


def _backfill(house: Warehouse, args: Namespace) -> None:
    """Backfill missing channel statistics on stored videos."""
    report = backfill_channels(
        house.documents, house.input("channel_resources"), args.channel_limit
    )
    print(
        f"{report.channels_to_backfill} channels to backfill, {report.rows_updated} rows updated"
    )


def _archive(house: Warehouse, args: Namespace) -> None:
    """Move landed videos with non-English audio to the archive."""
    options = (args.prefix, args.dry_run, args.scan_limit)
    if args.folder:
        report = archive_folder(house.spark, args.folder, *options)
    else:
        report = archive_non_english(house.lake_objects, *options)
    print(f"scanned {report.scanned} objects, {report.non_english} not English")
    for key, language in report.examples:
        print(f"  {key} ({language})")


def _build_mart(house: Warehouse, args: Namespace) -> None:
    """Stage the stored videos and rebuild the engagement mart."""
    print(
        f"the mart holds {rebuild_mart(house, args.now, args.strict, args.quarantine)} videos"
    )
    if args.quarantine:
        print(
            f"{house.quarantine.name} holds {house.quarantine.read().count()} documents"
        )


def _provision(house: Warehouse, args: Namespace) -> None:
    """Load or update documents and snapshots, define the staging view and build the mart, all as catalog relations."""
    for name in provision(house, args.now).values():
        print(name)


def _reload_day(house: Warehouse, args: Namespace) -> None:
    """Overwrite one day of stored metrics snapshots with that day's rows from --data."""
    reload_day(house.snapshots, house.input("raw_metrics_snapshots"), args.day)


def _sql(house: Warehouse, args: Namespace) -> None:
    """Run a SQL statement with the warehouse relations and macros registered."""
    house.register_tables()
    define_staging_view(house.staging, house.documents.name, args.now, replace=False)
    install_macros(house.spark)
    house.spark.sql(args.statement).show(args.show, truncate=False)


def _profile(house: Warehouse, args: Namespace) -> None:
    """Write the types and frequency of every JSON field in the stored payloads to the payload_fields table."""
    house.table("payload_fields").replace(
        profile_payloads(house.documents.read())
    ).orderBy("document_share").show()


def _check(house: Warehouse, args: Namespace) -> int:
    """Run the data quality checks declared in YAML files. Exits with 1 if any check errors or cannot run."""
    suite = _load_check_suite(house, args)
    table = house.features if args.published else house.mart
    relations = warehouse_relations(
        house,
        suite,
        table.read() if args.published or table.exists() else None,
        args.now,
    )
    for name in args.findings:
        if name not in suite.declarations:
            raise SystemExit(
                f"unknown check {name!r}; the checks are {', '.join(suite.declarations)}"
            )
        findings_df = suite.findings(
            name,
            relations | {"staging": staged_videos(relations["raw"], args.now)},
            args.now,
        )
        house.ops.table(re.sub(r"\W", "_", f"findings.{name}")).replace(
            findings_df
        ).show()
    return _get_exit_code(check_warehouse(house, suite, relations, args.now))


def _publish(house: Warehouse, args: Namespace) -> None:
    """Publish the mart as Parquet, partitioned by fetch date."""
    mart_df = house.mart.read()
    publish_days(
        mart_df.filter(col("dt").isin(args.days)) if args.days else mart_df,
        house.features,
    )


def _refresh(house: Warehouse, args: Namespace) -> int:
    """Ingest, backfill, build, check and publish. Resumes when given the same --now. Exits with 1 on check errors."""
    result = refresh(
        house,
        *_load_ingest_inputs(house, args),
        args.now,
        _load_check_suite(house, args),
    )
    return _get_exit_code(CheckReport(result.outcomes, {}))


def _inventory(house: Warehouse, args: Namespace) -> None:
    """Write the size and timestamp of each object under a prefix to the inventory table."""
    sizes_df = (
        lake.list_file_sizes(house.spark, args.folder)
        if args.folder
        else lake.get_object_sizes(house.lake_objects.read())
    )
    inventory_df = lake.list_objects(
        sizes_df, [lake.Listing(args.prefix, not args.direct_children)]
    )
    house.table("inventory").replace(inventory_df).orderBy("object_key").show(
        args.show, truncate=False
    )


def _obsolete(house: Warehouse, args: Namespace) -> None:
    """List folders superseded by later writes, so that a retention policy can expire them."""
    for folder in house.obsolete_folders():
        print(folder)


def _compact(house: Warehouse, args: Namespace) -> None:
    """Compact partitions that have many small files. Not safe to run while another job is writing."""
    action, status_label = (
        (fragmented_partitions, "to compact")
        if args.dry_run
        else (compact, "compacted")
    )
    for table in house.register_tables():
        if table.partition_columns:
            print(
                f"{table.name}: {len(action(table, args.small_bytes, args.min_small_files))} partitions {status_label}"
            )


def _load_csv(house: Warehouse, args: Namespace) -> None:
    """Load CSV files into a typed table, writing rows that do not match the schema to <table>_rejected."""
    result = read_typed_csv(house.spark, args.path, args.schema)
    n_rejected = house.table(f"{args.table}_rejected").replace(result.rejected).count()
    print(
        f"loaded {house.table(args.table).replace(result.accepted).count()} rows, rejected {n_rejected}"
    )


def _train_detector(house: Warehouse, args: Namespace) -> None:
    """Train a language detector on annotations made before --now, for use with the --detector option."""
    detector = LearnedDetector.train(
        house.input("video_resources"), house.input("video_annotations"), args.now
    )
    detector.save(house.spark, args.folder)


def _classify(house: Warehouse, args: Namespace) -> None:
    """Score video records against the niche topics and write them to the classified_videos table."""
    records_df = house.input("video_resources")
    labels = _rules(house, args).niche_topics or DEFAULT_LABELS
    if args.scorer == "annotations":
        scorer = ClassifierScorer.from_annotations(
            records_df, house.input("video_annotations"), args.now
        )
    elif args.scorer == "label-names":
        scorer = LabelNameScorer.fit(records_df, labels)
    else:
        scorer = load_pretrained_scorer(args.scorer)
    classified_df = house.table("classified_videos").replace(
        classify(records_df, scorer, labels, args.threshold)
    )
    classified_df.select(
        "video_id", "ml_classification.detected_topics", "text_sample"
    ).show()


def _stream(house: Warehouse, args: Namespace) -> None:
    """Run a streaming job on Parquet files arriving in a folder, resuming from its checkpoint."""
    spark = house.spark
    job_dir = f"{house.root}/streams/{args.job}"
    if args.job == "new-documents":
        job = NewDocuments(spark, job_dir, house.documents)
        source_table = "lake_objects"
    elif args.job == "view-gains":
        job = ViewGains(spark, job_dir, house.snapshots)
        source_table = "raw_metrics_snapshots"
    elif args.job == "fresh-records":
        job = FreshRecords(
            spark, job_dir, house.documents.read(), args.days, args.lateness
        )
        source_table = "video_resources"
    elif args.job == "relevant-videos":
        filter_args = (
            _rules(house, args),
            house.input("channel_resources"),
            _detector(house, args),
        )
        job = RelevantVideos(spark, job_dir, *filter_args)
        source_table = "video_resources"
    else:
        job = _METRIC_STREAMS[args.job](spark, job_dir)
        source_table = "raw_metrics_snapshots"
    job.start(
        read_file_stream(spark, args.input, source_table, args.bytes_per_batch),
        args.every,
    ).awaitTermination()


def _query(house: Warehouse, args: Namespace) -> None:
    """Run a predefined query on the input tables and write the result to a table of the same name."""
    house.table(args.name).replace(
        discover_queries()[args.name](house.spark, house.data_dir)
    ).show()


def _moment(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    common, rules, detector, listings, checks = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument(
        "--data", required=True, help="folder of the input tables; only read"
    )
    common.add_argument(
        "--warehouse", required=True, help="folder for the written tables and the lake"
    )
    common.add_argument(
        "--name",
        dest="schema_prefix",
        help="how the warehouse's schemas begin, as in NAME_raw",
    )
    checks.add_argument(
        "--check-files",
        nargs="+",
        help="YAML files of checks; by default the standard thirteen",
    )
    common.add_argument(
        "--now",
        type=_moment,
        default=datetime.now(UTC),
        help="ISO 8601 time to treat as now",
    )
    common.add_argument("--master", help="Spark master, if not set by spark-submit")
    rules.add_argument(
        "--rules",
        help="a TOML rule file, or 'starter'; by default the configuration tables",
    )
    rules.add_argument(
        "--topics-file",
        help="a YAML file of gate lists; an ingest searches for its niche_topics",
    )
    rules.add_argument("--categories-file", help="a YAML file of category names by id")
    for name in LIST_NAMES:
        rules.add_argument(
            f"--{name.replace('_', '-')}",
            nargs="*",
            help="replaces the configured list",
        )
    detector.add_argument(
        "--detector",
        help="folder of a learned language detector; by default stop words",
    )
    listings.add_argument("--programs", nargs="+", choices=PROGRAMS, default=PROGRAMS)
    listings.add_argument(
        "--page-limit",
        type=int,
        default=DEFAULT_PAGE_LIMIT,
        help="pages to read per listing",
    )
    listings.add_argument(
        "--queries",
        nargs="+",
        default=(),
        help="only these search terms, handles and regions",
    )
    listings.add_argument(
        "--channels-file", help="a CSV file of the competitor channels to read"
    )
    listings.add_argument("--regions", nargs="+", help="the trending charts to read")
    listings.add_argument(
        "--published-after",
        type=_moment,
        help="searches find only videos published from then on",
    )
    listings.add_argument("--runs", type=int, nargs="+", help="only these ingest runs")

    parser = argparse.ArgumentParser(prog="reeltide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., int | None], *parents: argparse.ArgumentParser
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name,
            parents=[common, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_command("refresh", _refresh, rules, detector, listings, checks)
    add_command("ingest", _ingest, rules, detector, listings)
    add_command("snapshot", _snapshot)
    add_command("provision", _provision)
    add_command("profile", _profile)
    add_command("obsolete", _obsolete)
    add_command("reload-day", _reload_day)("day", type=date.fromisoformat)

    add_argument = add_command("build-mart", _build_mart)
    add_argument(
        "--strict",
        action="store_true",
        help="stop at an unreadable count or publish time",
    )
    add_argument(
        "--quarantine",
        action="store_true",
        help="set such documents aside and build from the rest",
    )

    add_argument = add_command("sql", _sql)
    add_argument("statement")
    add_argument("--show", type=int, default=20, help="how many rows to print")

    add_argument = add_command("insert-landed", _insert_landed)
    add_argument("--folder", help="read a folder of files instead of the lake table")

    add_argument = add_command("deltas", _deltas)
    add_argument("--hours", type=int, nargs="+", default=DEFAULT_HORIZONS)

    add_argument = add_command("backfill", _backfill)
    add_argument("--channel-limit", type=int, help="handle only this many channels")

    add_argument = add_command("archive", _archive)
    add_argument("--folder", help="work on a folder of files instead of the lake table")
    add_argument("--dry-run", action="store_true", help="only report")
    add_argument("--scan-limit", type=int, help="scan only this many objects")
    add_argument("--prefix", default=RAW_VIDEO_PREFIX)

    add_argument = add_command("check", _check, checks)
    add_argument(
        "--published",
        action="store_true",
        help="check the published features rather than the mart table",
    )
    add_argument(
        "--findings",
        nargs="+",
        default=(),
        metavar="CHECK",
        help="also write what fails these checks",
    )

    add_argument = add_command("publish", _publish)
    add_argument(
        "--days", type=date.fromisoformat, nargs="+", help="replace only these days"
    )

    add_argument = add_command("inventory", _inventory)
    add_argument("--prefix", default="")
    add_argument(
        "--direct-children", action="store_true", help="do not descend below the prefix"
    )
    add_argument("--folder", help="list a folder of files instead of the lake table")
    add_argument("--show", type=int, default=20, help="how many objects to print")

    add_argument = add_command("compact", _compact)
    add_argument("--dry-run", action="store_true", help="only report")
    add_argument(
        "--small-bytes",
        type=int,
        default=SMALL_FILE_BYTES,
        help="a file below this size is small",
    )
    add_argument(
        "--min-small-files",
        type=int,
        default=MIN_SMALL_FILES,
        help="rewrite a day from so many per bucket",
    )

    add_argument = add_command("load-csv", _load_csv)
    add_argument("path")
    add_argument("--table", required=True)
    add_argument("--schema", required=True, help="such as 'id bigint, name string'")

    add_argument = add_command("train-detector", _train_detector)
    add_argument("folder", help="a new folder to save it in")

    add_argument = add_command("classify", _classify, rules)
    add_argument(
        "--scorer",
        default="annotations",
        help="'annotations', 'label-names' or a pretrained model's folder",
    )
    add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)

    add_argument = add_command("stream", _stream, rules, detector)
    add_argument(
        "job",
        choices=[
            "new-documents",
            "fresh-records",
            "relevant-videos",
            "view-gains",
            *_METRIC_STREAMS,
        ],
    )
    add_argument("--input", required=True, help="the folder in which files arrive")
    add_argument(
        "--days",
        type=int,
        default=DEDUP_WINDOW_DAYS,
        help="for how long fresh-records skips a video",
    )
    add_argument(
        "--lateness",
        default=WATERMARK_DELAY,
        help="fresh-records sets aside a record that lags by this much",
    )
    add_argument("--bytes-per-batch", type=int, default=BYTES_PER_BATCH)
    add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; by default stop when caught up",
    )

    add_argument = add_command("query", _query)
    add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    return (
        args.run(Warehouse(spark, args.data, args.warehouse, args.schema_prefix), args)
        or 0
    )
