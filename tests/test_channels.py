from __future__ import annotations

from reeltide.channels import queries
from reeltide.channels import sql as statements
from reeltide.channels.history import ChannelHistory
from reeltide.channels.lookups import channel_stats
from reeltide.channels.watchlist import resolve_handles, get_latest_uploads
from tests.support import (
    assert_matches_sql,
    jan,
    collect_rows,
    parametrize_with_sql,
    table,
    make_video_record,
)


@parametrize_with_sql(queries, statements)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, str(data_dir)), sql, data_dir)


def make_channel_lookup(
    lookup_id: int, channel_id: str, day: int, **fields: object
) -> dict:
    return {
        "lookup_id": lookup_id,
        "channel_id": channel_id,
        "fetched_at": jan(day),
        **fields,
    }


def test_unparseable_count_does_not_fall_back_to_older_lookup(spark):
    lookups = [
        make_channel_lookup(2, "c", 1, subscriber_count="10"),
        make_channel_lookup(1, "c", 2, subscriber_count="1.2K", video_count=" 3"),
    ]
    assert collect_rows(channel_stats(table(spark, "channel_resources", lookups))) == [
        ("c", None, 3, None)
    ]


def test_handles_resolve_to_current_channel(spark):
    lookups = [
        make_channel_lookup(1, "a", 1, handle="@Old"),
        make_channel_lookup(2, "a", 2, handle="@New"),
        make_channel_lookup(3, "b", 2, handle="@NEW"),
    ]
    watchlist = [
        {"channel_handle": handle} for handle in [" @@new\t", "NEW", "@old", "@", None]
    ]
    resolved_df = resolve_handles(
        table(spark, "channel_watchlist", watchlist),
        table(spark, "channel_resources", lookups),
    )
    assert collect_rows(resolved_df, "handle", "n_entries", "channel_id") == [
        ("@new", 2, "a"),
        ("@old", 1, None),
    ]


def test_latest_uploads_returns_newest_videos_and_requires_playlist(spark):
    channels = [("@a", "a", "UPa"), ("@b", "b", ""), ("@c", None, None)]
    resolved_df = spark.createDataFrame(
        channels, "handle string, channel_id string, uploads_playlist string"
    )
    records = [
        make_video_record(1, "unreadable", channelId="a", publishedAt="soon"),
        make_video_record(
            2, "earlier", channelId="a", publishedAt="2024-01-02T05:00:00+05:00"
        ),
        make_video_record(3, None, channelId="a", publishedAt="2024-01-02T01:00:00Z"),
        make_video_record(4, "unlisted", channelId="b"),
    ]
    assert collect_rows(
        get_latest_uploads(
            resolved_df, table(spark, "video_resources", records), limit=2
        )
    ) == [
        ("@a", "a", ["v3", "v2"], [None, "earlier"]),
        ("@b", "b", [], []),
        ("@c", None, [], []),
    ]


def test_late_arriving_lookup_splits_version_and_merge_is_idempotent(spark, tmp_path):
    initial_lookups = [
        make_channel_lookup(1, "a", 1, subscriber_count="5"),
        make_channel_lookup(2, "a", 3, subscriber_count="5"),
        make_channel_lookup(3, "b", 1),
    ]
    late_df = table(
        spark,
        "channel_resources",
        [make_channel_lookup(4, "a", 2, subscriber_count="9")],
    )
    ChannelHistory(spark, tmp_path).merge(
        table(spark, "channel_resources", initial_lookups)
    )
    history = ChannelHistory(spark, tmp_path)
    assert collect_rows(history.read(), "channel_id", "valid_from", "valid_to") == [
        ("a", jan(1), None),
        ("b", jan(1), None),
    ]
    for _ in range(2):
        history.merge(late_df)
        assert collect_rows(history.read()) == [
            ("a", jan(1), jan(2), False, None, 5),
            ("a", jan(2), jan(3), False, None, 9),
            ("a", jan(3), None, True, None, 5),
            ("b", jan(1), None, True, None, None),
        ]
    assert [
        len(list(write_dir.glob("ended=*")))
        for write_dir in sorted(tmp_path.glob("versions/*"))
    ] == [1, 2]


def test_merge_does_not_rewrite_versions_closed_in_earlier_months(spark, tmp_path):
    lookups = [
        {
            "lookup_id": day,
            "channel_id": "c",
            "fetched_at": jan(day),
            "handle": f"@{day}",
        }
        for day in (1, 9, 40)
    ]
    history = ChannelHistory(spark, tmp_path)
    for batch in (lookups[:2], lookups[2:], lookups):
        history.merge(table(spark, "channel_resources", batch))
    assert collect_rows(history.read(), "valid_from", "valid_to") == [
        (jan(1), jan(9)),
        (jan(9), jan(40)),
        (jan(40), None),
    ]
    assert [
        folder.rpartition("/")[2] for folder in history.versions.obsolete_folders()
    ] == ["ended=current"]
