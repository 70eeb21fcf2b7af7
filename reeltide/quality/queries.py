"""Predefined data quality checks on the input tables. Each returns only violations unless documented otherwise."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, substr

from reeltide.functions.numbers import to_wide_decimal
from reeltide.functions.parsing import parse_json_object
from reeltide.functions.times import utc_date
from reeltide.mart.staging import parse_video_documents
from reeltide.operators.union import union_by_name
from reeltide.quality import group_rules, reconcile
from reeltide.quality.check_files import CheckSuite
from reeltide.quality.declared import prepare_check_relations, standard_suite
from reeltide.quality.profile import profile_payloads
from reeltide.quality.row_rules import (
    equals,
    in_range,
    not_empty,
    not_null,
    find_violations,
)
from reeltide.quality.suite import Check, run_checks
from reeltide.runtime.scratch import materialize
from reeltide.sources.dataset import (
    REPORTING_TIME,
    VIDEO_SOURCE,
    load,
    table_path,
    filter_videos,
)
from reeltide.sources.lake import landed_documents

log = logging.getLogger(__name__)

_ITEM_KEY = ("source", "external_id")
_IS_VIDEO = f"source = '{VIDEO_SOURCE}'"


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_metrics_snapshots")


def _load_landed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_documents(load(spark, data_dir, "lake_objects"))


def _run_suite(
    suite: CheckSuite,
    spark: SparkSession,
    data_dir: str,
    now: datetime,
    **extra_dfs: DataFrame,
) -> DataFrame:
    report = suite.run(
        prepare_check_relations(suite, load(spark, data_dir, "raw_content"), None, now)
        | extra_dfs,
        now,
    )
    if report.problems:
        raise ValueError(f"these checks could not run: {report.problems}")
    return report.outcomes


def run_quality_suite(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the result of each of the thirteen declared checks on the documents, the staging view and the mart."""
    return _run_suite(standard_suite(), spark, data_dir, now).drop("status")


def checks_from_yaml(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return a pass, warn or error status for each of the eighteen checks in the library's two YAML files."""
    extra_dfs = {
        "readings": _load_readings(spark, data_dir),
        "video_categories": load(spark, data_dir, "video_categories"),
    }
    return _run_suite(
        standard_suite(with_monitoring=True), spark, data_dir, now, **extra_dfs
    )


def profile_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the types, frequency, and first and last seen times of every stored JSON payload field, at any depth."""
    return profile_payloads(load(spark, data_dir, "raw_content"))


def check_severity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pass, warn or error status for four checks on the readings, each with its own failure thresholds."""
    find_duplicates = partial(
        group_rules.unique_combination, columns=[*_ITEM_KEY, "fetched_at"]
    )
    count_expr = "sum(n_records)"
    checks = [
        Check(
            "views_present",
            "readings",
            not_null("view_count"),
            where=_IS_VIDEO,
            error_if="> 1000",
        ),
        Check(
            "likes_not_negative",
            "readings",
            in_range("like_count", low=0),
            severity="warn",
        ),
        Check(
            "readings_unique",
            "readings",
            find_duplicates,
            fail_calc=count_expr,
            warn_if="> 10",
            error_if="> 100000",
        ),
        # Some owners always hide their likes, so finding no nulls means that they are being lost upstream.
        Check(
            "hidden_likes_exist",
            "readings",
            not_null("like_count"),
            warn_if="< 1",
            error_if="< 1",
        ),
    ]
    return run_checks(checks, {"readings": _load_readings(spark, data_dir)})


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item and fetch time combinations that have duplicate readings."""
    return group_rules.unique_combination(
        _load_readings(spark, data_dir), [*_ITEM_KEY, "fetched_at"]
    )


def check_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel countries that are outside the supported markets or are known placeholders."""
    channels_df = load(spark, data_dir, "channel_resources")
    markets = ["US", "IN", "AU", "GB", "CA", "DE", "FR", "ES", "JP", "BR"]
    violations = {
        "accepted_values": group_rules.accepted_values(channels_df, "country", markets),
        "not_accepted_values": group_rules.find_forbidden_values(
            channels_df, "country", ["ZZ", "XX", "N/A", ""]
        ),
    }
    return union_by_name(violations, source_column="check_name")


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose view count is non-positive or overflows int32, or whose like count is out of range."""
    bounds = {
        "views_positive": ("view_count", {"low": 0, "inclusive": False}),
        "views_fit_32_bits": ("view_count", {"high": 2**31 - 1}),
        "likes_in_range": ("like_count", {"low": 0, "high": 100_000_000}),
    }
    rules = {
        name: in_range(column, **limits) for name, (column, limits) in bounds.items()
    }
    violations_df = find_violations(
        _load_readings(spark, data_dir),
        rules,
        {name: column for name, (column, _) in bounds.items()},
    )
    return violations_df.select("check_name", "id", "checked_value")


def check_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video readings whose likes plus comments exceed views, and channel lookups with a mismatched playlist."""
    reactions_rule = to_wide_decimal("like_count") + to_wide_decimal(
        "comment_count"
    ) <= to_wide_decimal("view_count")
    playlist_rule = equals(
        "uploads_playlist", concat(lit("UP"), substr(col("channel_id"), lit(3)))
    )
    invalid_readings_df = find_violations(
        filter_videos(_load_readings(spark, data_dir)),
        {"reactions_within_views": reactions_rule},
    )
    invalid_channels_df = find_violations(
        load(spark, data_dir, "channel_resources"),
        {"playlist_matches_channel": playlist_rule},
    )
    return invalid_readings_df.select("check_name", col("id").alias("row_id")).union(
        invalid_channels_df.select("check_name", "lookup_id")
    )


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel lookups whose title or handle is empty or contains only spaces."""
    rules = {
        "title_trimmed": not_empty("title"),
        "handle_trimmed": not_empty("handle"),
        "title_untrimmed": not_empty("title", trim=False),
    }
    value_columns = {
        "title_trimmed": "title",
        "handle_trimmed": "handle",
        "title_untrimmed": "title",
    }
    violations_df = find_violations(
        load(spark, data_dir, "channel_resources"), rules, value_columns
    )
    return violations_df.select("check_name", "lookup_id", "checked_value")


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose like count is null in every reading."""
    return group_rules.at_least_one(
        _load_readings(spark, data_dir), "like_count", _ITEM_KEY
    )


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose view count is constant across readings."""
    return group_rules.not_constant(
        _load_readings(spark, data_dir), "view_count", _ITEM_KEY
    )


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose comment count is non-null in less than 90% of readings."""
    return group_rules.not_null_proportion(
        _load_readings(spark, data_dir),
        "comment_count",
        at_least=0.9,
        group_by=_ITEM_KEY,
    )


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's reading dates that follow a gap of one or more missing days."""
    dates_df = _load_readings(spark, data_dir).select(
        *_ITEM_KEY, utc_date("fetched_at").alias("reading_date")
    )
    gaps_df = group_rules.sequential_values(
        dates_df, "reading_date", unit="day", group_by=_ITEM_KEY, repeats_allowed=True
    )
    return gaps_df.select(
        *_ITEM_KEY, "reading_date", col("previous").alias("previous_date")
    )


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API requests with invalid bounds or an invalid gap to the run's next request, for all three gap rules."""
    requests_df = load(spark, data_dir, "api_pages").select(
        "page_id", "run_id", "requested_at", "received_at"
    )
    violations_df = group_rules.find_range_violations(
        requests_df,
        "requested_at",
        "received_at",
        gaps=list(group_rules.GAP_RULES),
        zero_length_allowed={"required": True},
        group_by=["run_id"],
        tiebreak=["page_id"],
        ignore_copies=True,
    )
    next_requested_at = col("next_start").alias("next_requested_at")
    return violations_df.select(
        "gaps", "page_id", "run_id", next_requested_at, "bad_bounds", "bad_gap"
    )


def check_recency(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return items with no reading in the last 12 hours or 3 days, and sources with no document in 10 minutes."""
    latest_df = (
        _load_readings(spark, data_dir)
        .groupBy(*_ITEM_KEY)
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    readings_df = materialize(latest_df, "latest-readings")
    raw_df = load(spark, data_dir, "raw_content")
    violations = {
        "series_12_hours": group_rules.recency(
            readings_df, "fetched_at", now, 12, "hour", _ITEM_KEY
        ),
        "series_3_days": group_rules.recency(
            readings_df, "fetched_at", now, 3, "day", _ITEM_KEY, whole_days=True
        ),
        "source_freshness": group_rules.recency(
            raw_df, "fetched_at", now, 10, "minute", ["source"]
        ),
    }
    return union_by_name(violations, source_column="check_name")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video readings with no matching video in ``raw_content``."""
    readings_df = _load_readings(spark, data_dir)
    raw_df = load(spark, data_dir, "raw_content")
    orphans_df = reconcile.find_orphans(
        readings_df,
        "external_id",
        raw_df,
        "external_id",
        _IS_VIDEO,
        _IS_VIDEO,
        row_id="id",
    )
    return orphans_df.select("id", "external_id")


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channels whose video document counts differ between the table and the lake."""
    videos_df = parse_video_documents(
        load(spark, data_dir, "raw_content"), "snippet struct<channelId string>"
    )
    table_df = videos_df.select(col("snippet.channelId").alias("channel_id"))
    lake_df = filter_videos(_load_landed_documents(spark, data_dir))
    return reconcile.find_cardinality_mismatches(
        table_df, "channel_id", lake_df, "channel_id", sides=("table", "lake")
    )


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake and table row counts for every source and day, and log the failure totals of both count checks."""
    table_df = load(spark, data_dir, "raw_content").select(
        "source", utc_date("fetched_at").alias("dt")
    )
    counts_df = reconcile.compare_row_counts(
        _load_landed_documents(spark, data_dir), table_df, ["source", "dt"]
    )
    observation = Observation()
    failure_totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("diff_count", "row_count_delta")
    )
    counts_df = materialize(
        counts_df.observe(observation, *failure_totals), "row-counts"
    )
    log.info(
        "equal counts: %(diff_count)d failures; fewer in the lake: %(row_count_delta)d failures",
        observation.get,
    )
    return counts_df.withColumnsRenamed({"rows_a": "lake_rows", "rows_b": "table_rows"})


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents found only in the table (a) or only in the lake (b), compared by source, id and title."""
    title = parse_json_object("payload", "snippet struct<title string>")["snippet"][
        "title"
    ]
    table_df = load(spark, data_dir, "raw_content").select(
        *_ITEM_KEY, title.alias("title")
    )
    return reconcile.symmetric_difference(
        table_df, _load_landed_documents(spark, data_dir)
    )


def check_column_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return columns that are missing or unexpected in any file of a table, relative to what consumers expect."""
    expected_columns = {
        "raw_content": ["Payload", "id", "source", "external_id", "fetched_at"],
        "raw_metrics_snapshots": [
            *_ITEM_KEY,
            "fetched_at",
            "view_count",
            "like_count",
            "comment_count",
            "share_count",
        ],
        "channel_watchlist": ["channel_handle", "channel_id", "channel_name"],
    }
    drift_by_table = {
        table: reconcile.find_file_column_drift(
            spark, table_path(data_dir, table), columns
        )
        for table, columns in expected_columns.items()
    }
    return union_by_name(drift_by_table, source_column="table_name")
