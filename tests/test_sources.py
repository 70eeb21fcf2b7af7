from __future__ import annotations

import json
import logging
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Observation

from reeltide.sources import csv_files, lake, landing, pages, queries
from reeltide.sources import sql as statements
from tests.awkward import write_table
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    jan,
    collect_rows,
    parametrize_with_sql,
    make_document_row,
    table,
)


@parametrize_with_sql(queries, statements)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, str(data_dir)), sql, data_dir)


def test_lake_without_raw_documents_logs_zero_skipped(spark, tmp_path, caplog):
    rng = random.Random(1)
    write_table(
        tmp_path,
        "lake_objects",
        [(f"tmp/{n}", jan(1), rng.randbytes(1000).hex()) for n in range(500)],
    )
    with caplog.at_level(logging.INFO, "reeltide"):
        assert collect_rows(queries.read_landed_json(spark, tmp_path)) == []
    assert "skipped 0 unreadable of 0" in caplog.text


class TestLanding:
    def test_documents_round_trip_unchanged(self, spark, tmp_path):
        just_before_midnight = jan(3) - timedelta(microseconds=1)
        # The second payload is deliberately malformed JSON.
        rows = [
            (1, "youtube", "a", just_before_midnight, '{\n "t": "é🙂\\"" }'),
            (2, "forum", "a", jan(3), '{"cut\r\n'),
        ]
        landing.land_documents(table(spark, "raw_content", rows), tmp_path)
        landed = landing.read_landed(spark, tmp_path)
        assert collect_rows(
            landed, "source", "external_id", "fetched_at", "payload"
        ) == sorted(row[1:] for row in rows)
        partition_dirs = sorted(
            str(path.relative_to(tmp_path)) for path in tmp_path.glob("raw/*/*")
        )
        assert partition_dirs == [
            "raw/source=forum/dt=2024-01-03",
            "raw/source=youtube/dt=2024-01-02",
        ]

    def test_incremental_landing_appends_only_missing_documents(self, spark, tmp_path):
        first = make_document_row(1, "a")
        second = make_document_row(2, "b")
        landing.land_missing_documents(table(spark, "raw_content", [first]), tmp_path)
        mtimes_before = get_file_mtimes(tmp_path / "raw" / "source=youtube")
        landing.land_missing_documents(
            table(spark, "raw_content", [first, second]), tmp_path
        )
        assert collect_rows(landing.read_landed(spark, tmp_path), "external_id") == [
            ("a",),
            ("b",),
        ]
        assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()

    def test_temporary_files_from_killed_job_are_not_committed(self, spark, tmp_path):
        staging_dir = (
            tmp_path
            / "raw/_temporary/0/task_1_0001_m_000000/source=youtube/dt=2024-01-30"
        )
        staging_dir.mkdir(parents=True)
        (staging_dir / "part-00000.json").write_text('{"external_id": "a"}\n')
        landing.land_missing_documents(
            table(spark, "raw_content", [make_document_row(1, "a")]), tmp_path
        )
        assert collect_rows(landing.read_landed(spark, tmp_path), "external_id") == [
            ("a",)
        ]


class TestFolderOfFiles:
    # The truncated and empty bodies are synthetic test data.
    FILES = {
        "raw/youtube/dt=2024-01-02/page 1%.json": json.dumps(
            {"id": "a", "snippet": {"title": "é"}}, indent=2
        ),
        "raw/youtube/dt=2024-01-02/page_2.json": '{\n  "id": "cut',
        "raw/youtube/dt=2024-01-03/page_3.json": "",
        "raw/youtube/upload.log": "résumé",
        "tmp/x.json": "{}",
    }

    @pytest.fixture
    def folder(self, tmp_path):
        root = tmp_path / "the lake"
        for key, body in self.FILES.items():
            (root / key).parent.mkdir(parents=True, exist_ok=True)
            (root / key).write_text(body, encoding="utf-8")
        return root

    def test_reads_documents_and_counts_skipped_files(self, spark, folder):
        observation = Observation()
        documents = lake.landed_documents(
            lake.read_folder_objects(spark, folder), observation
        )
        assert collect_rows(
            documents, "object_key", "source", "dt", "external_id", "title"
        ) == [
            (
                "raw/youtube/dt=2024-01-02/page 1%.json",
                "youtube",
                date(2024, 1, 2),
                "a",
                "é",
            )
        ]
        assert observation.get == {"scanned": 3, "skipped": 2}

    def test_file_listing_matches_table_listing(self, spark, folder):
        objects = table(
            spark,
            "lake_objects",
            [(key, jan(1), body) for key, body in self.FILES.items()],
        )
        specs = [lake.Listing("raw/"), lake.Listing("raw/youtube/", is_recursive=False)]
        from_files = collect_rows(
            lake.list_objects(lake.list_file_sizes(spark, folder), specs).drop(
                "last_modified"
            )
        )
        assert from_files == collect_rows(
            lake.list_objects(lake.get_object_sizes(objects), specs).drop(
                "last_modified"
            )
        )
        assert from_files[-1] == ("raw/youtube/", False, "raw/youtube/upload.log", 8)
        assert len(from_files) == 5
        limited_listing = lake.list_objects(
            lake.get_object_sizes(objects), specs, limit=1
        )
        assert collect_rows(limited_listing.drop("last_modified")) == [
            from_files[0],
            from_files[-1],
        ]


class TestCsv:
    def test_resolves_columns_by_name_in_spreadsheet_export(self, spark, tmp_path):
        csv_text = '\ufeffdescription,extra,channel_handle\r\n"a, ""b""",x, @One \r\nno handle,y,\r\nNULL,z,@Two\r\n'
        (tmp_path / "list.csv").write_bytes(csv_text.encode())
        watchlist = csv_files.read_watchlist(spark, tmp_path / "list.csv")
        assert collect_rows(watchlist) == [
            ("@One", None, 'a, "b"'),
            ("@Two", None, "NULL"),
        ]

    def test_missing_watchlist_returns_empty_dataframe(self, spark, tmp_path):
        watchlist = csv_files.read_watchlist(spark, tmp_path / "absent.csv")
        assert (watchlist.columns, collect_rows(watchlist)) == (
            ["channel_handle", "channel_name", "description"],
            [],
        )

    def test_rejects_rows_with_type_mismatches(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text(
            "n,day,ok,note\n1,2024-01-02,true, x \n,,,\n1.5,2024-01-02,maybe,y\n"
        )
        result = csv_files.read_typed_csv(
            spark, tmp_path, "n int, day date, ok boolean, note string"
        )
        assert collect_rows(result.accepted) == [
            (None,) * 4,
            (1, date(2024, 1, 2), True, " x "),
        ]
        assert collect_rows(result.rejected) == [
            ("1.5", "2024-01-02", "maybe", "y", "n,ok")
        ]


def page(
    page_id: int,
    page_no: int,
    ids: list,
    token: str = "more",
    status: int = 200,
    program: str = "trending",
):
    body = json.dumps(
        {
            "items": [{"id": {"videoId": video_id}} for video_id in ids],
            "nextPageToken": token,
        }
    )
    return page_id, 1, program, 1, "US", page_no, jan(1), jan(1), status, body


class TestPages:
    @pytest.mark.parametrize(
        ("attempts", "expected"),
        [
            (
                [
                    page(1, 1, ["a"]),
                    page(2, 2, ["b"]),
                    page(3, 3, ["c"]),
                    page(4, 4, ["d"], status=500),
                ],
                "abc",
            ),
            (
                [
                    page(1, 1, ["a"], status=500),
                    page(2, 1, ["b"], token=""),
                    page(3, 2, ["c"], status=500),
                ],
                "b",
            ),
            ([page(1, 1, ["a"]), page(2, 2, ["b"]), page(3, 2, ["b"], status=500)], ""),
            ([page(1, 1, ["a"]), page(3, 3, ["c"])], "a"),
            ([page(1, 1, []), page(2, 2, ["b"])], ""),
        ],
        ids=[
            "page limit",
            "retry and last page",
            "failed retry",
            "missing page",
            "empty page",
        ],
    )
    def test_pagination_stop_conditions(self, spark, attempts, expected):
        videos = pages.extract_listed_videos(
            table(spark, "api_pages", attempts), page_limit=3
        )
        assert (
            "".join(video_id for (video_id,) in collect_rows(videos, "video_id"))
            == expected
        )

    def test_deduplication_keeps_earliest_program_and_preserves_trending_flag(
        self, spark
    ):
        attempts = table(
            spark,
            "api_pages",
            [page(1, 1, ["a"]), page(2, 1, ["", "a", "a"], program="keywords")],
        )
        assert collect_rows(
            pages.deduplicate_listed_videos(pages.extract_listed_videos(attempts))
        ) == [(1, "a", "keywords", 1, 1, 2, 3, True)]
        assert collect_rows(
            pages.extract_listed_videos(attempts, programs=["trending"]), "program"
        ) == [("trending",)]
        with pytest.raises(ValueError, match="programs"):
            pages.extract_listed_videos(attempts, programs=["random"])
