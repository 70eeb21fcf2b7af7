"""API quota usage and ingestion yield reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    from_utc_timestamp,
    greatest,
    lit,
    min_by,
    struct,
    try_element_at,
    unix_seconds,
    when,
)

from reeltide.functions.columns import nested_literal
from reeltide.functions.numbers import safe_divide
from reeltide.functions.parsing import is_json
from reeltide.functions.times import utc_date
from reeltide.plans.ingest import ApiResponses, IngestSettings, judged_candidates
from reeltide.runtime.scratch import materialize
from reeltide.sources.pages import (
    DEFAULT_PAGE_LIMIT,
    LISTING_KEY,
    PROGRAMS,
    get_listing_queries,
)

# The daily API quota in units. It resets at midnight in QUOTA_TIME_ZONE.
DAILY_QUOTA = 10_000
QUOTA_TIME_ZONE = "Australia/Melbourne"
# Quota cost per call in units. All other endpoints cost one unit.
ENDPOINT_QUOTA_COSTS = {"search.list": 100, "captions.list": 50}


def _quota_day(timestamp_col: str, time_zone: str) -> Column:
    return utc_date(from_utc_timestamp(timestamp_col, time_zone)).alias("quota_day")


def _group_attempts_into_calls(
    attempts: DataFrame,
    key_cols: Sequence[str],
    endpoint: Column,
    is_valid: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per call, starting at its first attempt. Charge it once if any attempt succeeds, else refund it."""
    cost = coalesce(
        try_element_at(
            nested_literal(ENDPOINT_QUOTA_COSTS, "map<string,bigint>"), endpoint
        ),
        lit(1),
    )
    succeeded = bool_or(col("http_status").eqNullSafe(200) & is_valid)
    return attempts.groupBy(*key_cols).agg(
        *extra_aggs,
        F.min("requested_at").alias("started_at"),
        cost.alias("price"),
        when(succeeded, cost).otherwise(0).alias("units"),
    )


def _extract_page_calls(pages: DataFrame) -> DataFrame:
    """Group page requests into calls. A request only counts as successful if its response body is valid JSON."""
    endpoint = when(col("program") == "keywords", "search.list")
    return _group_attempts_into_calls(
        pages, [*LISTING_KEY, "page_no"], endpoint, is_json("body")
    )


def api_calls(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``run_id, started_at, price`` and the charged ``units`` for list page calls and all other API calls."""
    run_id, endpoint = (
        min_by(name, struct("requested_at", "request_id"))
        for name in ("run_id", "endpoint")
    )
    other_calls = _group_attempts_into_calls(
        requests, ["call_id"], endpoint, lit(True), run_id.alias("run_id")
    ).drop("call_id")
    return other_calls.union(_extract_page_calls(pages).select(*other_calls.columns))


def quota_by_day(
    calls: DataFrame, daily_quota: int = DAILY_QUOTA, time_zone: str = QUOTA_TIME_ZONE
) -> DataFrame:
    """Aggregate :func:`api_calls` by quota day into units used, units refunded for failed calls and units remaining."""
    return calls.groupBy(_quota_day("started_at", time_zone)).agg(
        count("*").alias("n_calls"),
        F.sum("units").alias("units_used"),
        F.sum(col("price") - col("units")).alias("units_refunded"),
        greatest(daily_quota - F.sum("units"), lit(0)).alias("units_left"),
    )


def _compute_prior_spend(calls: DataFrame, time_zone: str) -> DataFrame:
    """For each call start time, return the units ``spent`` earlier on the same quota day.

    The running total is computed within each second and then across a day's seconds, so both window partitions stay
    bounded as the log grows.
    """
    day = _quota_day("started_at", time_zone)
    second = unix_seconds("started_at").alias("second")
    units_by_timestamp = calls.groupBy(day, second, "started_at").agg(
        F.sum("units").alias("units")
    )

    def sum_prior_units(partition_col: str, order_col: str) -> Column:
        return F.sum("units").over(
            Window.partitionBy(partition_col).orderBy(order_col)
        ) - col("units")

    units_by_second = units_by_timestamp.groupBy("quota_day", "second").agg(
        F.sum("units").alias("units")
    )
    offsets = units_by_second.select(
        "second", sum_prior_units("quota_day", "second").alias("carried")
    )
    spent = col("carried") + sum_prior_units("second", "started_at")
    return units_by_timestamp.join(offsets, "second").select(
        "started_at", spent.alias("spent")
    )


def compute_run_budgets(
    pages: DataFrame,
    requests: DataFrame,
    page_limit: int = DEFAULT_PAGE_LIMIT,
    daily_quota: int = DAILY_QUOTA,
    time_zone: str = QUOTA_TIME_ZONE,
) -> DataFrame:
    """Return each ingest run's estimated cost, whether the quota remaining at its start covered it, and actual usage.

    The estimate assumes every listing reaches the page limit, with one lookup per handle and one record fetch per page.
    """
    calls = materialize(api_calls(pages, requests), "api-calls")
    n_searches, n_channels, n_charts = (
        count_if(col("program") == program) for program in PROGRAMS
    )
    listing_units = (
        page_limit
        * (ENDPOINT_QUOTA_COSTS["search.list"] * n_searches + n_channels + n_charts)
        + n_channels
    )
    fetch_units = greatest(page_limit * (n_searches + n_channels + n_charts), lit(1))
    listings = pages.groupBy(*LISTING_KEY).agg(
        F.min("requested_at").alias("started_at")
    )
    runs = listings.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        (listing_units + fetch_units).alias("estimated_units"),
    )
    usage_by_run = calls.groupBy("run_id").agg(F.sum("units").alias("units_used"))
    remaining_units = greatest(daily_quota - col("spent"), lit(0))
    runs_with_usage = runs.join(usage_by_run, "run_id").join(
        _compute_prior_spend(calls, time_zone), "started_at"
    )
    return runs_with_usage.select(
        "run_id",
        "started_at",
        "estimated_units",
        remaining_units.alias("units_left_before"),
        (remaining_units >= col("estimated_units")).alias("will_fit"),
        "units_used",
    )


def yield_by_query(responses: ApiResponses, settings: IngestSettings) -> DataFrame:
    """Return the quota spent on pages and the fetched and relevant video counts per search term, handle and region.

    A video counts once per run that lists it and is attributed to the first query that listed it.
    """
    candidates = judged_candidates(responses, settings).select(
        *LISTING_KEY, "is_relevant"
    )
    calls_and_candidates = _extract_page_calls(responses.pages).unionByName(
        candidates, allowMissingColumns=True
    )
    metrics = {
        "units": coalesce(F.sum("units"), lit(0)),
        "n_fetched": count("is_relevant"),
        "n_relevant": count_if("is_relevant"),
    }
    return (
        calls_and_candidates.groupBy(*LISTING_KEY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(get_listing_queries(responses.pages), list(LISTING_KEY))
        .groupBy("program", "query_text")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn("units_per_relevant", safe_divide("units", "n_relevant"))
    )
