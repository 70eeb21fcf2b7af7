"""Test built-in queries against hand-computed results on synthetic rows, covering ties, nulls and boundary values."""

from __future__ import annotations

import json
import math
from datetime import timedelta

import pytest

from reeltide.channels.queries import recording_distances
from reeltide.functions.times import EPOCH
from reeltide.gates.queries import gate_statistics, keyword_audit, regate_stored_videos
from reeltide.mart.queries import title_features, trending_backtest
from reeltide.metrics.queries import (
    latest_load_time,
    snapshot_series_lists,
    view_count_drops,
)
from reeltide.plans.queries import skip_recently_fetched
from reeltide.reports import queries as reports
from reeltide.sources.dataset import SCHEMAS
from tests.awkward import write_table
from tests.support import jan, collect_rows, make_document_row, make_video_record

RULES = {
    "video_categories": [("1", "Tech"), ("2", "Music")],
    "topic_keywords": [
        ("Robots", 1, ["robot", "arm", "arm", " "]),
        ("Baking", 2, ["rye"]),
    ],
    "gate_lists": [
        ("allowed_categories", "Tech"),
        ("required_topics", "Robots"),
        ("niche_topics", "Robots"),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and collect its rows. All other tables are empty."""

    def run_query(query, *columns, **tables):
        for name in SCHEMAS:
            write_table(tmp_path, name, tables.get(name, []))
        return collect_rows(query(spark, str(tmp_path)), *columns)

    return run_query


def video(
    video_id: str,
    views: int,
    likes: int = 0,
    hours_old: float = 10,
    topics: tuple = (),
    **snippet: object,
) -> dict:
    return {
        "video_id": video_id,
        "snippet": {"publishedAt": jan(31, -hours_old).isoformat(), **snippet},
        "statistics": {"viewCount": views, "likeCount": likes},
        "_filter_metadata": {"detected_topics": topics},
    }


def make_document_rows(*videos: dict) -> list[tuple]:
    return [make_document_row(row_id, **fields) for row_id, fields in enumerate(videos)]


def crowd(n_videos: int) -> list[dict]:
    return [video(f"slow{n}", 1) for n in range(n_videos)]


def readings(*points: tuple[str, float, int | None]) -> list[tuple]:
    """Build snapshot rows from (video_id, hours since the start of January, views) tuples."""
    return [
        (n, "youtube", video_id, jan(1, hours), views, None, 0)
        for n, (video_id, hours, views) in enumerate(points)
    ]


def test_top_trending_per_category(run):
    top_videos = [video(video_id, 5000, 50) for video_id in "kjihgfedcba"] + [
        video("z", 6000, 60),
        video("dull", 9000, 89),
    ]
    columns = ("category_id", "place", "video_id")
    actual = run(
        reports.top_trending_per_category,
        *columns,
        raw_content=make_document_rows(*top_videos, *crowd(120)),
    )
    assert actual == [
        (None, rank, video_id) for rank, video_id in enumerate("zabcdefghi", start=1)
    ]


def test_topic_momentum(run):
    videos = make_document_rows(
        video("a", 1, topics=("X", "X", None)),
        video("b", 9000, 900, topics=("X",)),
        video("c", 1, topics=("X", "Y")),
        video("untracked", 1, topics=("x",)),
    )
    series = readings(
        ("a", 0, 1),
        ("a", 24, 5),
        ("a", 48, 12),
        ("b", 0, 3),
        ("b", 24, 10),
        ("c", 0, 9),
        ("c", 48, 7),
    )
    assert run(
        reports.topic_momentum, raw_content=videos, raw_metrics_snapshots=series
    ) == [
        ("X", 3, 1, 3, 7 + 7 - 2, 11 + 0 - 2, "a"),
        ("Y", 1, 0, 1, -2, -2, "c"),
        ("x", 1, 0, 0, 0, 0, None),
    ]


def test_posting_time_performance(run):
    tuesday_videos = [
        video("a", 0),
        video("b", 100, 10),
        video("c", 300),
        video("d", 9000, 2700),
    ]
    videos = make_document_rows(
        *tuesday_videos,
        video("sunday", 720, hours_old=72),
        video("undated", 5, publishedAt=None),
    )
    assert run(reports.posting_time_performance, raw_content=videos) == [
        ("regular", 0, 0, 1, 0, 10, 0),
        ("regular", 2, 14, 4, pytest.approx((0.1 + 0.3) / 4), (10 + 30) / 2, 1 / 4),
    ]


def test_title_signal_lift(run):
    videos = [
        video("a", 10, 6, title="1?"),
        video("b", 10, 2, title="?"),
        video("c", 10),
        video("d", 0, 9, title="9"),
    ]
    actual = {
        signal: tuple(metrics)
        for _, signal, *metrics in run(
            reports.title_signal_lift, raw_content=make_document_rows(*videos)
        )
    }
    assert len(actual) == 7
    assert actual["title_has_numbers"] == pytest.approx((1, 2, 0.6, 0.1, 6))
    assert actual["has_question_mark"] == (2, 1, pytest.approx(0.4), 0, None)
    assert actual["has_urgency_words"] == (0, 3, None, pytest.approx(0.8 / 3), None)


def test_competitor_scorecard(run):
    videos = make_document_rows(
        video("a", 9000, 900, channelId="one"),
        video("b", 1000, 100, hours_old=20, channelId="one", title="#shorts"),
        video("c", 0, 5, channelId="two"),
        video("ownerless", 7),
    )
    lookups = [
        (n, channel_id, jan(1), f"@{channel_id}", *[None] * 6)
        for n, channel_id in enumerate(("one", "two"))
    ]
    assert run(
        reports.competitor_scorecard,
        raw_content=videos,
        channel_resources=lookups,
        channel_watchlist=[
            {"channel_handle": handle} for handle in ("ONE", "@one", "two", "gone")
        ],
        raw_metrics_snapshots=readings(
            ("a", 0, 1), ("a", 24, 5), ("b", 0, 1), ("b", 24, None)
        ),
    ) == [
        ("@gone", None, 0, 0, 0, 0, None, 0, None),
        ("@one", "one", 2, 1, 1, 10_000, 0.1, 4, jan(31, -10)),
        ("@two", "two", 1, 0, 0, 0, None, 0, jan(31, -10)),
    ]


def test_title_features(run):
    titles = [
        None,
        "You bestow top_10 🙂",
        "we DON'T hurry!",
        "Must-See: the truth about it",
        "don\u2019t \uff13",
    ]
    actual = run(
        title_features,
        raw_content=make_document_rows(
            *(video(str(n), 1, title=title) for n, title in enumerate(titles))
        ),
    )
    assert [
        (length, "".join("-x"[flag] for flag in flags)) for _, length, *flags in actual
    ] == [
        (None, "-------"),
        (19, "x------"),
        (15, "-xx-xx-"),
        (28, "---x--x"),
        (7, "-------"),
    ]


def test_trending_backtest(run):
    videos = [
        video(video_id, 0, hours_old=500) | {"fetched_at": jan(30)}
        for video_id in ("a", "b", "c", "fast")
    ]
    day_before = 28 * 24
    cutoff = 29 * 24
    day_after = 30 * 24
    points = [
        ("a", cutoff, 10),
        ("a", day_after, 7),
        ("b", day_before + 1, 10),
        ("b", day_after, 20),
        ("c", day_before, 1),
        ("c", day_after, 99),
    ]
    series = [*readings(*points), (9, "youtube", "fast", jan(30), 10**6, 10**5, 0)]
    assert run(
        trending_backtest,
        raw_content=make_document_rows(*videos),
        raw_metrics_snapshots=series,
    ) == [
        (jan(30), "7d_plus", False, 3, 0, 2, -3 + 10, 3.5),
        (jan(30), "7d_plus", True, 1, 1, 0, 0, None),
    ]


def test_gate_statistics(run):
    records = [
        make_video_record(1, "the robot", categoryId="1"),
        make_video_record(2, "le seigle", categoryId="2"),
        make_video_record(3, "the robot", categoryId="1", defaultAudioLanguage="hi"),
        make_video_record(4, "", "le seigle"),
        make_video_record(5, "the rye", categoryId="1") | {"run_id": 2},
    ]
    assert run(gate_statistics, video_resources=records, **RULES) == [
        (1, 4, 1, 1, 1, 1, 25),
        (2, 1, 0, 0, 1, 0, 0),
    ]


def test_regate_stored_videos(run):
    videos = make_document_rows(
        video("a", 1, topics=("Robots", None), title="the robot", categoryId="1"),
        video("b", 1, topics=("Robots",), title="the rye", categoryId="2"),
    )
    assert run(regate_stored_videos, raw_content=videos, **RULES) == [
        ("a", True, [], [], []),
        ("b", False, ["category_ok", "topics_ok"], ["Baking"], ["Robots"]),
    ]


def test_keyword_audit(run):
    records = [
        make_video_record(1, "ROBOT arm"),
        make_video_record(2, "warm"),
        make_video_record(3, "farm"),
        make_video_record(5, "arm"),
    ]
    records.append(make_video_record(4, "rye") | {"video_id": "v5"})
    labels = [
        ("v1", "Robots"),
        ("v1", "Robots"),
        ("v1", "Baking"),
        ("v2", None),
        ("v3", "Baking"),
    ]
    annotations = [(video_id, jan(1), "en", topic) for video_id, topic in labels]
    assert run(
        keyword_audit, video_resources=records, video_annotations=annotations, **RULES
    ) == [
        ("Baking", "rye", 0, 0, 0, 0, None),
        ("Robots", "arm", 4, 3, 3, 1, 1 / 3),
        ("Robots", "robot", 1, 0, 1, 1, 1),
    ]


def test_query_yield(run):
    def make_page(
        page_id: int, program: str, query_text: str, status: int, *video_ids: str
    ) -> tuple:
        body = json.dumps(
            {"items": [{"id": {"videoId": video_id}} for video_id in video_ids]}
        )
        return page_id, 1, program, 1, query_text, 1, jan(1), jan(1), status, body

    pages = [
        make_page(1, "keywords", "robots", 500),
        make_page(
            2,
            "keywords",
            "retried under another text",
            200,
            "v1",
            "v2",
            "v3",
            "unfetched",
        ),
        make_page(3, "trending", "US", 200, "v1"),
        make_page(4, "competitors", "@gone", 404),
    ]
    records = [
        make_video_record(n, title, categoryId="1")
        for n, title in enumerate(["the arm", "the robot", "rye"], 1)
    ]
    assert run(
        reports.query_yield, api_pages=pages, video_resources=records, **RULES
    ) == [
        ("competitors", "@gone", 0, 0, 0, None),
        ("keywords", "robots", 100, 3, 2, 50),
        ("trending", "US", 1, 0, 0, None),
    ]


def test_skip_recently_fetched(run):
    just_before_cutoff = jan(24) - timedelta(microseconds=1)
    documents = [
        make_document_row(1, "v1", jan(24)),
        make_document_row(2, "v2", just_before_cutoff),
        (3, "forum", "v3", jan(30), "{}"),
    ]
    video_ids = ["v1", "v2", "v2", "v3", "V1", "", None]
    records = [
        make_video_record(n, None) | {"video_id": video_id}
        for n, video_id in enumerate(video_ids)
    ]
    assert run(
        skip_recently_fetched, raw_content=documents, video_resources=records
    ) == [
        (1, "v2", just_before_cutoff),
        (2, "v2", just_before_cutoff),
        (3, "v3", None),
        (4, "V1", None),
    ]


def test_recording_distances(run):
    coordinates = [
        (0, 179),
        (0, -179),
        (91, 0),
        (math.nan, 0),
        (0, None),
        (0, -179),
        (90, 180),
    ]
    records = [
        make_video_record(n, None, channelId="c")
        | {"recording_details": {"latitude": lat, "longitude": lon}}
        for n, (lat, lon) in enumerate(coordinates)
    ]

    def arc_miles_and_km(degrees: float) -> tuple:
        return pytest.approx(3961 * math.radians(degrees)), pytest.approx(
            1.60934 * 3961 * math.radians(degrees)
        )

    expected = [
        (0, "c", None, None, None),
        (1, "c", 0, *arc_miles_and_km(2)),
        (5, "c", 1, 0, 0),
        (6, "c", 5, *arc_miles_and_km(90)),
    ]
    assert run(recording_distances, video_resources=records) == expected


def test_snapshot_series_lists(run):
    series = readings(
        ("a", 72, 5), ("a", 23.9, 1), ("a", 23.9, 5), ("a", 3, 9), ("a", 24, None)
    )
    assert run(
        snapshot_series_lists,
        raw_metrics_snapshots=[*series, (9, "forum", "a", jan(1), 1, 2, 3)],
    ) == [
        ("forum", "a", [jan(1).date()], [1], [2], [3]),
        (
            "youtube",
            "a",
            [jan(day).date() for day in (1, 2, 4)],
            [5, None, 5],
            [None] * 3,
            [0] * 3,
        ),
    ]


def test_latest_load_time(run):
    series = [
        *readings(("a", 7, None), ("b", 5, 1)),
        (9, "Forum", "a", jan(9), 1, 1, 1),
    ]
    expected = [
        ("forum", EPOCH, True),
        ("podcast", EPOCH, True),
        ("youtube", jan(1, 7), False),
    ]
    assert run(latest_load_time, raw_metrics_snapshots=series) == expected


def test_view_count_drops(run):
    series = readings(
        ("a", 1, 10),
        ("a", 2, None),
        ("a", 3, 8),
        ("a", 3, 0),
        ("a", 4, 0),
        ("b", 5, -1),
    )
    expected = [(2, "a", jan(1, 3), 8, 0, 2), (3, "a", jan(1, 3), 0, 2, 8)]
    assert run(view_count_drops, raw_metrics_snapshots=series) == expected
