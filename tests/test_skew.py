"""Test that skew-aware operators match their standard equivalents and balance partitions when there is a hot key."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    lag,
    last,
    lead,
    lit,
    percent_rank,
    pmod,
    rank,
    spark_partition_id,
    when,
)

from reeltide.channels import queries as channels
from reeltide.channels import sql as channels_sql
from reeltide.mart import queries as mart
from reeltide.mart import sql as mart_sql
from reeltide.metrics import queries as metrics
from reeltide.metrics import sql as metrics_sql
from reeltide.operators.asof import as_of_join
from reeltide.operators.joins import (
    lookup_join,
    split_by_bloom_filter,
    bloom_filter_join,
)
from reeltide.operators.ranking import top_per_group
from reeltide.operators.windows import MAX_CUT_POINTS, SlicedWindow, median_of_ranked
from reeltide.plans import queries as plans
from reeltide.plans import sql as plans_sql
from reeltide.quality import queries as quality
from reeltide.quality import sql as quality_sql
from reeltide.reports import queries as reports
from reeltide.reports import sql as reports_sql
from reeltide.runtime.session import settings
from reeltide.runtime.sizing import ROWS_PER_SLICE_SETTING
from reeltide.streaming import queries as streaming
from reeltide.streaming import sql as streaming_sql
from tests.support import assert_matches_sql, get_final_plan, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_huge")

N_ROWS = 6000


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return skewed rows: half share a hot key (two thirds of those tied on value) and a quarter have a null key."""
    n = col("id")
    return spark.range(N_ROWS).select(
        "id",
        when(n % 2 == 0, "hot")
        .when(n % 4 == 1, concat(lit("k"), n % 997))
        .alias("key"),
        when(n % 3 > 0, 7.0).when(n % 11 > 0, pmod(F.hash(n), 500) / 10).alias("value"),
    )


def largest_task_share(spark, df: DataFrame) -> float:
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 16,
        },
    ):
        partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_percent_rank_is_exact_and_balanced(spark, rows, keys):
    sliced = SlicedWindow(rows, keys, ["value"]).percent_rank(rows, "id", "pct")
    assert collect_rows(sliced) == collect_rows(
        rows, "*", percent_rank().over(Window.partitionBy(*keys).orderBy("value"))
    )
    assert largest_task_share(spark, sliced) < 0.15


def test_large_lookup_join_uses_more_partitions_than_session_default(spark):
    large_df = spark.range(N_ROWS).withColumn("key", col("id") % 1500)
    joined = lookup_join(
        large_df, spark.range(1500).toDF("key"), ["key"], "inner", "id"
    )
    partition_ids = joined.withColumn("task", spark_partition_id()).toPandas()["task"]
    assert len(partition_ids) == N_ROWS and partition_ids.value_counts().max() < 250


def test_lag_and_lead_cross_slice_boundaries(spark, rows):
    sliced = SlicedWindow(rows, ["key"], ["value", "id"])
    window = Window.partitionBy("key").orderBy("value", "id")
    lagged = sliced.previous(rows, "id", "before")
    assert collect_rows(lagged) == collect_rows(rows, "*", lag("id").over(window))
    assert collect_rows(sliced.following(rows, "id", "after")) == collect_rows(
        rows, "*", lead("id").over(window)
    )
    assert largest_task_share(spark, lagged) < 0.15


def test_forward_fills_across_all_null_slices(rows):
    sparse_col = when(col("id") % 1000 < 2, col("id"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filled = SlicedWindow(rows, ["key"], ["id"]).previous(rows, sparse_col, "rare")
    assert collect_rows(filled) == collect_rows(
        rows, "*", last(sparse_col, ignorenulls=True).over(preceding_window)
    )


def test_rank_is_exact_with_cut_points_from_different_data(rows):
    other_df = rows.withColumn("value", col("value") / 3).where("id < 900")
    ranked = SlicedWindow(other_df, ["key"], ["value"]).rank(rows, "id")
    expected_rank = rank().over(Window.partitionBy("key").orderBy("value")) - 1
    assert collect_rows(ranked, "id", "n_below") == collect_rows(
        rows, "id", expected_rank
    )


def test_rank_can_be_planned_and_is_exact_at_max_cut_points(spark):
    with settings(spark, {ROWS_PER_SLICE_SETTING: 1}):
        df = spark.range(MAX_CUT_POINTS - 1)
        ranked = SlicedWindow(df, [], ["id"]).rank(df, "id")
        assert ranked.where("n_below = id").count() == MAX_CUT_POINTS - 1


def test_median_of_ranked_rows_is_exact(rows):
    df = rows.withColumn("value", pmod(F.hash("id"), 40).cast("double"))
    groups = defaultdict(list)
    for _, key, value in collect_rows(df):
        groups[key].append(value)
    medians = (
        SlicedWindow(df, ["key"], ["value"])
        .rank(df, "id")
        .groupBy("key")
        .agg(median_of_ranked("value"))
    )
    assert dict(collect_rows(medians)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_as_of_join_matches_brute_force_search(rows):
    history = rows.where("id < 500").withColumnRenamed("value", "time")
    events = rows.where("id >= 5500").withColumnRenamed("value", "at")
    records = collect_rows(history.dropna(subset="time"), "key", "time", "id")

    def find_latest_id(key: str | None, at: float | None) -> int | None:
        matches = [
            (ts, row_id)
            for row_key, ts, row_id in records
            if row_key == key and at is not None and ts <= at
        ]
        return max(matches)[1] if matches else None

    joined = as_of_join(events, history, ["key"], "at", "time", "id", "id", "found")
    assert collect_rows(joined) == [
        (row_id, key, at, find_latest_id(key, at))
        for row_id, key, at in collect_rows(events)
    ]


@pytest.fixture
def lookup(spark) -> DataFrame:
    return spark.createDataFrame(
        [("hot", 1), ("k5", 2), (None, 3), ("unused", 4)], "key string, found int"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_is_exact_and_balanced(spark, rows, lookup, how):
    salted = lookup_join(rows, lookup, ["key"], how, spread_by="id")
    assert collect_rows(salted) == collect_rows(
        rows.join(lookup, "key", how), *salted.columns
    )
    assert largest_task_share(spark, salted) < 0.15


def test_salted_join_supports_null_safe_equality(rows, lookup):
    joined = lookup_join(
        rows, lookup, ["key"], "inner", spread_by="id", nulls_match=True
    )
    assert collect_rows(joined.where("key IS NULL").groupBy("found").count()) == [
        (3, N_ROWS // 4)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_bloom_filter_join_is_exact_and_filter_has_few_false_positives(
    spark, rows, how
):
    lookup_df = spark.range(0, 2 * N_ROWS, 10).withColumn("found", lit(1))
    assert collect_rows(
        bloom_filter_join(rows, lookup_df, ["id"], how)
    ) == collect_rows(rows.join(lookup_df, "id", how))
    assert split_by_bloom_filter(rows, lookup_df, ["id"])[0].count() < N_ROWS / 9


def test_top_per_group_applies_limit_before_shuffle(rows):
    pre_shuffle_plan = get_final_plan(top_per_group(rows, ["key"], ["id"], 3)).split(
        "Exchange"
    )[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_per_group_is_salted_above_window_group_limit_threshold(rows):
    top = top_per_group(rows, ["key"], [desc("id")], 1200)
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    assert collect_rows(top) == collect_rows(
        rows.withColumn("place", row_number).where("place <= 1200")
    )
    assert "_salt" in get_final_plan(top)


SKEW_HANDLING_QUERIES = {
    mart.build_engagement_mart: mart_sql.BUILD_ENGAGEMENT_MART,
    mart.publish_feature_days: mart_sql.PUBLISH_FEATURE_DAYS,
    mart.trending_history: mart_sql.TRENDING_HISTORY,
    metrics.view_deltas: metrics_sql.VIEW_DELTAS,
    metrics.rolling_view_deltas: metrics_sql.ROLLING_VIEW_DELTAS,
    metrics.view_count_drops: metrics_sql.VIEW_COUNT_DROPS,
    metrics.view_growth_curve: metrics_sql.VIEW_GROWTH_CURVE,
    channels.attach_channel_stats: channels_sql.ATTACH_CHANNEL_STATS,
    channels.channel_history_merge: channels_sql.CHANNEL_HISTORY_MERGE,
    channels.competitor_upload_lists: channels_sql.COMPETITOR_UPLOAD_LISTS,
    channels.recording_distances: channels_sql.RECORDING_DISTANCES,
    plans.backfill_channel_metadata: plans_sql.BACKFILL_CHANNEL_METADATA,
    plans.ingest_run: plans_sql.INGEST_RUN,
    plans.skip_recently_fetched: plans_sql.SKIP_RECENTLY_FETCHED,
    quality.check_exclusive_ranges: quality_sql.CHECK_EXCLUSIVE_RANGES,
    quality.check_relationships: quality_sql.CHECK_RELATIONSHIPS,
    quality.check_sequential_values: quality_sql.CHECK_SEQUENTIAL_VALUES,
    reports.competitor_scorecard: reports_sql.COMPETITOR_SCORECARD,
    reports.posting_time_performance: reports_sql.POSTING_TIME_PERFORMANCE,
    reports.tag_niches: reports_sql.TAG_NICHES,
    streaming.stream_gate_videos: streaming_sql.STREAM_GATE_VIDEOS,
    streaming.stream_view_deltas: streaming_sql.STREAM_VIEW_DELTAS,
}


@pytest.mark.parametrize(
    "query", SKEW_HANDLING_QUERIES, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql_with_skew_handling(spark, awkward_data, query):
    assert_matches_sql(
        query(spark, str(awkward_data)), SKEW_HANDLING_QUERIES[query], awkward_data
    )
