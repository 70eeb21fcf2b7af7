from __future__ import annotations

import json
import math
import random
from bisect import bisect_left
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, lit, pmod, sqrt, when

from reeltide.mart.queries import cohort_percentiles
from reeltide.reports import queries, velocity
from reeltide.reports import sql as statements
from reeltide.reports.charts import compute_chart_streaks
from reeltide.reports.collection import api_calls, quota_by_day, compute_run_budgets
from reeltide.reports.links import aggregate_link_campaigns
from reeltide.reports.niches import cluster_tags_into_niches
from reeltide.reports.search import search
from reeltide.sources.dataset import load
from tests.awkward import write_table
from tests.support import (
    assert_matches_sql,
    jan,
    collect_rows,
    parametrize_with_sql,
    make_document_row,
    table,
)


@parametrize_with_sql(queries, statements)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, str(data_dir)), sql, data_dir)


def test_approx_frequent_tags_matches_exact_counts(spark, data_dir):
    assert_matches_sql(
        queries.approx_frequent_tags(spark, data_dir),
        statements.FREQUENT_TAGS,
        data_dir,
    )


def make_snippets_df(spark, snippets: list[dict], **payload: object):
    rows = [
        make_document_row(n, f"v{n}", snippet=snippet, **payload)
        for n, snippet in enumerate(snippets)
    ]
    return table(spark, "raw_content", rows)


def test_search_does_not_truncate_long_descriptions(spark):
    snippets = [
        {"description": "x" * 5000 + " C++", "publishedAt": jan(5).isoformat()},
        {"title": "c++", "publishedAt": jan(4).isoformat()},
        {"title": "c++", "publishedAt": jan(3).isoformat()},
        {"title": "ccc", "publishedAt": jan(9).isoformat()},
    ]
    raw = make_snippets_df(
        spark, snippets, _filter_metadata={"detected_language": "en"}
    )
    results = search(raw, ["C++", "C++", ""], "en", published_from=jan(1), limit=2)
    assert collect_rows(results, "query_text", "result_no", "video_id") == [
        ("C++", 1, "v0"),
        ("C++", 2, "v1"),
    ]


def test_campaign_counts_video_once_despite_multiple_links(spark):
    description = "http://a.example/1?utm_source=x https://b.example https://a.example/2?utm_source=x&y"
    raw = make_snippets_df(
        spark, [{"description": description}] * 2, statistics={"viewCount": "10"}
    )
    assert collect_rows(aggregate_link_campaigns(raw)) == [
        ("a.example", "x", None, None, 4, 2, 20),
        ("b.example", None, None, None, 2, 2, 20),
    ]


def test_niches_are_connected_components_of_strong_edges(spark):
    chain = [["A ", "b"]] * 2 + [["b", "c", "c"]] * 2
    at_threshold = [["p", "q"]] * 2 + [["q"]] * 8
    below_threshold = [["x", "y"]] * 2 + [["y"]] * 9 + [["once", "only"]]
    niches = cluster_tags_into_niches(
        make_snippets_df(
            spark, [{"tags": tags} for tags in chain + at_threshold + below_threshold]
        )
    )
    assert collect_rows(niches.filter("niche_size > 1"), "tag", "niche") == list(
        zip("abcpq", "aaapp", strict=True)
    )
    assert collect_rows(niches.filter("niche_size = 1 AND niche = tag"), "tag") == [
        ("once",),
        ("only",),
        ("x",),
        ("y",),
    ]


@pytest.mark.parametrize("long_set", [0, 3, 6])
def test_long_tag_list_threshold_does_not_change_niches(spark, tmp_path, long_set):
    rng = random.Random(long_set)
    tag_lists = []
    for _ in range(700):
        base = rng.randrange(900)
        tag_lists += [
            [f"t{base + rng.randrange(14)}" for _ in range(rng.randrange(1, 10))]
        ] * rng.choice([1] * 12 + [2])
    write_table(
        tmp_path,
        "raw_content",
        [
            make_document_row(n, f"v{n}", snippet={"tags": t})
            for n, t in enumerate(tag_lists)
        ],
    )
    assert_matches_sql(
        cluster_tags_into_niches(load(spark, tmp_path, "raw_content"), long_set),
        statements.TAG_NICHES,
        tmp_path,
    )


def test_tag_stuffing_does_not_cause_pair_explosion(spark):
    spam_tags = [f"s{n:05}" for n in range(40_000)]
    reused_tags = [f"b{n}" for n in range(20_000)]
    tag_lists = [
        [*spam_tags, "one"],
        [*spam_tags, "other"],
        reused_tags,
        *([tag] for tag in reused_tags),
    ]
    niches = cluster_tags_into_niches(
        make_snippets_df(spark, [{"tags": tags} for tags in tag_lists])
    )
    assert collect_rows(niches.groupBy("niche_size").count()) == [
        (1, 20_002),
        (40_000, 40_000),
    ]


def test_overlapping_long_tag_lists_do_not_cause_pair_explosion(spark):
    rng = random.Random(1)
    tag_pool = [f"t{n}" for n in range(8000)]
    niches = cluster_tags_into_niches(
        make_snippets_df(
            spark, [{"tags": rng.sample(tag_pool, 4000)} for _ in range(20)]
        )
    )
    assert collect_rows(niches.filter("n_videos > 1").select("niche").distinct()) == [
        ("t0",)
    ]


def test_chart_streak_ends_only_when_non_empty_poll_omits_video(spark, as_if_huge):
    polls = [
        ("us", "ab"),
        ("US", None),
        ("US", ""),
        ("IN", "c"),
        ("US", "bba"),
        ("US", "b"),
        *[("US", "ab")] * 60,
    ]
    bodies = (
        (
            None
            if ids is None
            else json.dumps({"items": [{"id": video_id} for video_id in ids]})
        )
        for _, ids in polls
    )
    pages = [
        (n, n, "trending", 1, polls[n][0], 1, jan(1, n), None, 200, body)
        for n, body in enumerate(bodies)
    ]
    assert collect_rows(compute_chart_streaks(table(spark, "api_pages", pages))) == [
        ("IN", "c", 1, jan(1, 3), jan(1, 3), None, 1, 1),
        ("US", "a", 1, jan(1, 0), jan(1, 4), jan(1, 5), 2, 1),
        ("US", "a", 2, jan(1, 6), jan(1, 65), None, 60, 1),
        ("US", "b", 1, jan(1, 0), jan(1, 65), None, 63, 1),
    ]


def test_call_with_response_is_charged_once_on_its_starting_quota_day(spark):
    # The daily quota resets at 13:00 UTC.
    attempts = [
        (1, 1, "keywords", 1, "a", 1, jan(1, 12), None, 500, None),
        (2, 1, "keywords", 1, "a", 1, jan(1, 13), None, 200, "{}"),
        (3, 2, "keywords", 1, "a", 1, jan(1, 14), None, None, None),
        (4, 2, "competitors", 1, "@b", 1, jan(1, 15), None, 200, "[]"),
        (5, 3, "trending", 1, "US", 1, jan(1, 16), None, 200, "{}"),
        (6, 2, "keywords", 1, "a", 1, jan(1, 17), None, 200, '{"cut off for this test'),
    ]
    columns = (
        "request_id",
        "call_id",
        "run_id",
        "endpoint",
        "requested_at",
        "http_status",
    )
    request_rows = [
        (1, 1, 9, "captions.list", jan(1, 13), 200),
        (2, 1, 9, "captions.list", jan(1, 13), 200),
    ]
    request_rows += [
        (3, 2, 2, None, jan(1, 14), 200),
        (4, 3, 9, "search.list", jan(1, 15), 200),
    ]
    pages = table(spark, "api_pages", attempts * 2)
    requests = table(
        spark,
        "api_requests",
        [dict(zip(columns, row, strict=True)) for row in request_rows],
    )
    usage = quota_by_day(api_calls(pages, requests), daily_quota=150)
    assert collect_rows(usage) == [
        (jan(1).date(), 1, 100, 0, 50),
        (jan(2).date(), 6, 153, 100, 0),
    ]
    assert collect_rows(
        compute_run_budgets(pages, requests, page_limit=1, daily_quota=153)
    ) == [
        (1, jan(1, 12), 101, 153, True, 100),
        (2, jan(1, 14), 104, 103, False, 2),
        (3, jan(1, 16), 2, 1, False, 1),
    ]


@pytest.fixture(scope="module", params=["sample", "generated"])
def velocities(request, spark):
    """Return sample velocities, or synthetic cohorts of 1 to 60,000 videos with a third tied on one value."""
    if request.param == "sample":
        return cohort_percentiles(
            spark, request.getfixturevalue("data_root") / "sf0.01"
        )
    n = col("id")
    return spark.range(120_000, numPartitions=8).select(
        n.cast("string").alias("video_id"),
        when(n % 2 == 0, floor(sqrt(n)).cast("string")).alias("category_id"),
        lit("7d_plus").alias("age_bucket"),
        when(n % 3 == 0, 50.0)
        .otherwise(exp(pmod(F.hash(n), 100_000) / 10_000))
        .alias("views_per_hour"),
    )


def sorted_cohorts(velocities) -> dict[tuple, list[float]]:
    cohorts = defaultdict(list)
    for category, bucket, value in collect_rows(
        velocities, "category_id", "age_bucket", "views_per_hour"
    ):
        cohorts[category, bucket].append(value)
    return cohorts


def test_estimated_percentiles_are_within_tolerance_and_monotonic(velocities):
    cohorts = sorted_cohorts(velocities)
    estimates = collect_rows(velocity.estimate_percentiles(velocities).drop("video_id"))
    assert len(estimates) == sum(map(len, cohorts.values()))
    for category, bucket, value, estimate in estimates:
        cohort_values = cohorts[category, bucket]
        assert 0 <= estimate <= 1
        assert estimate == pytest.approx(
            bisect_left(cohort_values, value) / max(len(cohort_values) - 1, 1),
            abs=0.005,
        )
    for row, next_row in zip(estimates, estimates[1:], strict=False):
        assert row[:2] != next_row[:2] or row[3] <= next_row[3]
        assert row[:3] != next_row[:3] or row[3] == next_row[3]


def test_cutoffs_are_cohort_values_within_quantile_tolerance(velocities):
    cohorts = sorted_cohorts(velocities)
    cutoffs = collect_rows(velocity.compute_velocity_cutoffs(velocities))
    assert {row[:2]: row[2] for row in cutoffs} == {
        cohort: len(values) for cohort, values in cohorts.items()
    }
    for category, bucket, size, *estimates in cutoffs:
        for quantile, estimate in zip((0.5, 0.9, 0.95), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * size), 1)
            max_rank = math.ceil((quantile + 0.01) * size)
            assert estimate in cohorts[category, bucket][min_rank - 1 : max_rank]
