"""Tests for strict validation and quarantine, using synthetic malformed values."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from reeltide.mart.build import build_mart, build_mart_rows
from reeltide.mart.staging import find_malformed_videos
from reeltide.sources.catalog import create_scratch_table
from tests.support import jan, collect_rows, make_document_row, table

VALID_ROWS = [
    make_document_row(1, "bare"),
    make_document_row(
        2,
        "odd",
        statistics={"viewCount": " -5", "likeCount": 7, "commentCount": None},
        snippet=3,
    ),
    (3, "forum", "post", jan(1), "not a video, and not JSON"),
]
MALFORMED_ROW = make_document_row(
    9, "v9", statistics={"viewCount": "900", "likeCount": "1.2K"}
)


def test_strict_build_reports_malformed_value_and_preserves_previous_mart(spark):
    mart = create_scratch_table(spark, "mart")
    raw_df = table(spark, "raw_content", [*VALID_ROWS, MALFORMED_ROW])
    build_mart(table(spark, "raw_content", VALID_ROWS), jan(31), mart, strict=True)
    with pytest.raises(
        PySparkException,
        match=r"video v9 has an unreadable statistics\.likeCount: '1\.2K'",
    ):
        build_mart(raw_df, jan(31), mart, strict=True)
    assert collect_rows(
        spark.newSession().table(mart.name), "video_id", "view_count"
    ) == [("bare", 0), ("odd", -5)]
    assert collect_rows(
        build_mart(raw_df, jan(31), mart).filter("video_id = 'v9'"),
        "view_count",
        "like_count",
    ) == [(900, 0)]


def test_strict_mode_validates_unselected_fields(spark):
    with pytest.raises(PySparkException, match="video v9"):
        build_mart_rows(
            table(spark, "raw_content", [MALFORMED_ROW]),
            jan(31),
            ["video_id"],
            strict=True,
        ).count()


def test_quarantined_documents_are_unchanged_and_excluded_from_cohorts(
    spark, as_if_huge
):
    quarantine = create_scratch_table(spark, "quarantine")
    raw_df = table(spark, "raw_content", [*VALID_ROWS, MALFORMED_ROW])
    mart_df = build_mart(
        raw_df,
        jan(31),
        create_scratch_table(spark, "mart"),
        strict=True,
        quarantine=quarantine,
    )
    assert collect_rows(mart_df, "video_id", "vph_pct_in_category") == [
        ("bare", 1.0),
        ("odd", 0.0),
    ]
    assert collect_rows(quarantine.read()) == [
        (*MALFORMED_ROW, ["statistics.likeCount"])
    ]


def test_all_malformed_fields_are_listed_in_order(spark):
    fields = {
        "snippet": {"publishedAt": "2024-01-02 03:04"},
        "_channel_metadata": {"videoCount": {}, "subscriberCount": True},
        "statistics": {"commentCount": 2**63, "likeCount": 1.5, "viewCount": ""},
    }
    invalid_payload_rows = [
        (n, "youtube", f"v{n}", jan(1), payload)
        for n, payload in enumerate(["", "[]", "null", "{} x"], 1)
    ]
    actual = collect_rows(
        find_malformed_videos(
            table(
                spark,
                "raw_content",
                [make_document_row(0, "v", **fields), *invalid_payload_rows],
            )
        )
    )
    statistics_fields = [
        f"statistics.{name}Count" for name in ("view", "like", "comment")
    ]
    other_fields = [
        "_channel_metadata.subscriberCount",
        "_channel_metadata.videoCount",
        "snippet.publishedAt",
    ]
    assert [row[-1] for row in actual] == [statistics_fields + other_fields] + [
        ["payload"]
    ] * 4
