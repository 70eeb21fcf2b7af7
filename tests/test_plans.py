from __future__ import annotations

import json
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from reeltide.gates.rules import load_rules
from reeltide.plans import ingest as ingest_module
from reeltide.plans import queries
from reeltide.plans import refresh as refresh_module
from reeltide.plans import sql as statements
from reeltide.plans.archive import archive_folder, archive_non_english
from reeltide.plans.backfill import backfill_channels
from reeltide.plans.documents import insert_landed
from reeltide.plans.ingest import (
    ApiResponses,
    IngestSettings,
    select_new_candidates,
    ingest,
    judged_candidates,
)
from reeltide.plans.lifecycle import read_lake_contents, land_archive_and_restore
from reeltide.plans.refresh import refresh
from reeltide.plans.warehouse import Warehouse, document_layout, object_layout
from reeltide.sources.catalog import Database, Table, create_scratch_table
from reeltide.sources.landing import land_documents, read_landed
from reeltide.sources.moves import MoveJournal
from tests.support import (
    Stopped,
    assert_matches_sql,
    get_file_mtimes,
    jan,
    collect_rows,
    collect_sql_rows,
    parametrize_with_sql,
    stop,
    stop_at_statement,
    make_document_row,
    table,
)


@parametrize_with_sql(queries, statements)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, str(data_dir)), sql, data_dir)


@pytest.fixture
def house(spark, awkward_data, tmp_path) -> Warehouse:
    return Warehouse(spark, awkward_data, tmp_path)


@pytest.fixture(scope="module")
def inputs(spark, awkward_data) -> tuple[ApiResponses, IngestSettings]:
    return ApiResponses.load(spark, awkward_data), IngestSettings(
        load_rules(spark, awkward_data)
    )


class TestIngest:
    def test_report_has_counts_and_sample_files_for_each_run(self, spark, data_dir):
        report = queries.ingest_run_report(spark, data_dir)
        assert_matches_sql(
            report.drop("sample_keys", "duration_seconds"),
            statements.INGEST_RUN_COUNTS,
            data_dir,
        )
        run_by_video = {
            video_id: run_id
            for video_id, run_id, *_ in collect_sql_rows(
                statements.INGEST_RUN, data_dir
            )
        }
        for run_id, *_, n_inserted, paths, seconds in collect_rows(report):
            assert bool(paths) == bool(n_inserted) and len(paths) <= 5 and seconds >= 0
            for path in paths:
                lines = Path(urlparse(path).path).read_bytes().splitlines()
                assert run_id in {
                    run_by_video[json.loads(line)["external_id"]] for line in lines
                }

    def test_table_and_lake_payloads_match_inserted_rows(self, spark, house, inputs):
        inserted = ingest(*inputs, house.documents, house.lake_root).collect()
        landed = dict(
            collect_rows(read_landed(spark, house.lake_root), "external_id", "payload")
        )
        assert sorted(landed) == sorted(row.video_id for row in inserted) != []
        assert set(landed.items()) <= set(
            collect_rows(house.documents.read(), "external_id", "payload")
        )
        for row in inserted:
            payload = json.loads(landed[row.video_id])
            assert (payload["id"], payload["snippet"]["title"]) == (
                row.video_id,
                row.title,
            )
            assert payload["_filter_metadata"]["detected_topics"] == row.detected_topics
            assert (
                payload.get("_channel_metadata", {}).get("subscriberCount")
                == row.subscriber_count
            )
            assert payload.get("_source_flags") == (
                {"youtube_trending": True} if row.trending_seen else None
            )

    def test_candidate_selection_does_not_shuffle_text_columns(
        self, house, inputs, capsys
    ):
        select_new_candidates(
            judged_candidates(*inputs), house.documents.read()
        ).explain("formatted")
        shuffled = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
        assert shuffled and not any(
            name in columns
            for columns in shuffled
            for name in ("snippet", "payload", "body")
        )

    def test_restart_completes_table_lake_and_report_without_duplicates(
        self, spark, house, inputs, monkeypatch
    ):
        def run_ingest() -> list[tuple]:
            return collect_rows(
                ingest(*inputs, house.documents, house.lake_root, house.runs),
                "video_id",
            )

        def fail_after_partial_landing(documents, lake_root):
            land_documents(documents.limit(2), lake_root)
            stop()

        n_existing = house.documents.read().count()
        for target, step, stub in [
            (ingest_module, "land_missing_documents", fail_after_partial_landing),
            (house.documents, "append", stop),
        ]:
            with monkeypatch.context() as patch, pytest.raises(Stopped):
                patch.setattr(target, step, stub)
                run_ingest()
        inserted = run_ingest()
        assert run_ingest() == []
        assert (
            collect_rows(read_landed(spark, house.lake_root), "external_id") == inserted
        )
        ids = collect_rows(house.documents.read(), "id")
        assert len(set(ids)) == len(ids) == n_existing + len(inserted)
        counts = house.runs.reports.read().drop("sample_keys", "duration_seconds")
        assert_matches_sql(counts, statements.INGEST_RUN_COUNTS, house.data_dir)


class TestRefresh:
    def test_recovers_from_failure_at_each_stage(
        self, spark, house, inputs, monkeypatch
    ):
        for step in (
            "backfill_channels",
            "build_mart",
            "check_warehouse",
            "publish_days",
        ):
            with monkeypatch.context() as patch, pytest.raises(Stopped):
                patch.setattr(refresh_module, step, stop)
                refresh(house, *inputs, jan(31))
        result = refresh(house, *inputs, jan(31))

        expected = collect_sql_rows(statements.DAILY_REFRESH, house.data_dir)
        assert collect_rows(result.inserted, "external_id") == [
            (row[0],) for row in expected if row[1]
        ]
        published = spark.newSession().table(house.features.name)
        assert collect_rows(published, "video_id", "vph_pct_in_category") == [
            (row[0], row[6]) for row in expected
        ]
        assert house.check_outcomes.read().count() == 13
        assert len(list(Path(house.root).glob("raw/documents/*"))) == 2
        counts = house.runs.reports.read().drop("sample_keys", "duration_seconds")
        assert_matches_sql(counts, statements.INGEST_RUN_COUNTS, house.data_dir)
        assert (
            house.mart.read().count() == len(expected)
            and house.mart.obsolete_folders() == []
        )

        mtimes_before = get_file_mtimes(house.root)
        refresh(Warehouse(spark, house.data_dir, house.root), *inputs, jan(31))
        assert get_file_mtimes(house.root) == mtimes_before

    def test_incremental_ingest_reads_only_runs_with_new_data(
        self, house, inputs, monkeypatch
    ):
        (responses, settings), batches = inputs, []
        monkeypatch.setattr(
            refresh_module,
            "ingest",
            lambda pending, *_: batches.append(collect_rows(pending.run_sizes())),
        )
        partial_responses = responses._replace(
            pages=responses.pages.filter("run_id < 4 OR page_no > 1")
        )
        for landed_responses in (
            partial_responses.of_runs(col("run_id") <= 4),
            responses,
            responses,
        ):
            refresh_module.ingest_new_runs(house, landed_responses, settings)
        assert [
            min((run_id for run_id, _ in sizes), default=None) for sizes in batches
        ] == [1, 4, None]

    def test_late_arriving_data_updates_run_report(self, house, inputs):
        responses, settings = inputs
        for predicate in ("false", "run_id <= 3", "true"):
            landed_responses = responses._replace(
                videos=responses.videos.filter(predicate)
            )
            refresh_module.ingest_new_runs(house, landed_responses, settings)
        ingest(responses, settings, house.documents, house.lake_root, house.runs)
        counts = house.runs.reports.read().drop("sample_keys", "duration_seconds")
        assert_matches_sql(counts, statements.INGEST_RUN_COUNTS, house.data_dir)


def make_document_table(spark, rows: list[tuple]) -> Table:
    return create_scratch_table(
        spark, "documents", document_layout(), table(spark, "raw_content", rows)
    )


def make_landed_object(key: str, day: int, **document: object) -> tuple:
    return key, jan(day), json.dumps(document, indent=2)


def test_insert_landed_inserts_earliest_copy_once_and_preserves_existing_rows(spark):
    documents = make_document_table(spark, [make_document_row(7, "a", jan(9))])
    objects = [
        make_landed_object("raw/youtube/dt=2024-01-01/1.json", 1, id="a"),
        make_landed_object("raw/forum/dt=2024-01-03/2.json", 3, id="a", copy=2),
        make_landed_object("raw/forum/dt=2024-01-02/3.json", 2, id="a", copy=1),
        make_landed_object("raw/forum/dt=2024-01-02/4.json", 2, id=""),
    ]
    incoming = table(spark, "lake_objects", objects)
    assert [insert_landed(documents, incoming) for _ in range(2)] == [1, 0]
    existing, inserted = collect_rows(documents.read())
    assert existing == make_document_row(7, "a", jan(9))
    assert inserted[1:] == ("forum", "a", jan(2), objects[2][2])


class TestBackfill:
    def test_updates_only_channel_metadata_and_is_idempotent(self, house):
        before = dict(collect_rows(house.documents.read(), "id", "payload"))
        report = backfill_channels(house.documents, house.input("channel_resources"))
        after = dict(collect_rows(house.documents.read(), "id", "payload"))
        changed_ids = sorted(
            row_id for row_id in before if before[row_id] != after[row_id]
        )
        assert [(row_id,) for row_id in changed_ids] == collect_rows(report.updated_ids)
        assert report.rows_updated == len(changed_ids) > 0 and len(after) == len(before)
        for row_id in changed_ids:
            old = json.loads(before[row_id])
            new = json.loads(after[row_id])
            assert old.pop("_channel_metadata", None) is None
            assert (
                new.pop("_channel_metadata")["channelId"] == old["snippet"]["channelId"]
            )
            assert new == old
        assert (
            backfill_channels(
                house.documents, house.input("channel_resources")
            ).rows_updated
            == 0
        )

    def test_channel_limit_counts_only_channels_with_lookup_data(self, spark):
        videos = [
            make_document_row(n, f"v{n}", snippet={"channelId": channel})
            for n, channel in enumerate("abbcd")
        ]
        documents = make_document_table(spark, videos)
        rows = [
            {"lookup_id": n, "channel_id": channel, "fetched_at": jan(1)}
            for n, channel in enumerate("bcd")
        ]
        lookups = table(spark, "channel_resources", rows)
        reports = [
            backfill_channels(documents, lookups, channel_limit=2) for _ in range(3)
        ]
        assert [
            (report.channels_to_backfill, report.rows_updated) for report in reports
        ] == [(4, 3), (2, 1), (1, 0)]

    def test_single_row_update_rewrites_one_partition(self, spark):
        videos = [
            make_document_row(
                n, f"v{n}", jan(1 + n // 2), snippet={"channelId": f"c{n}"}
            )
            for n in range(6)
        ]
        documents = make_document_table(spark, videos)
        lookups = table(
            spark,
            "channel_resources",
            [{"lookup_id": 1, "channel_id": "c3", "fetched_at": jan(1)}],
        )
        backfill_channels(documents, lookups)
        (replaced,) = documents.obsolete_folders()
        assert replaced.endswith("dt=2024-01-02") and collect_rows(
            spark.read.parquet(replaced), "id"
        ) == [(2,), (3,)]
        assert [row[0] for row in collect_rows(documents.read()) if row in videos] == [
            0,
            1,
            2,
            4,
            5,
        ]


class TestArchive:
    # The truncated body is synthetic test data.
    OBJECTS = [
        make_landed_object("archive/raw/youtube/2.json", 9, stale=True),
        make_landed_object(
            "raw/forum/5.json", 5, snippet={"defaultAudioLanguage": "hi"}
        ),
        make_landed_object(
            "raw/youtube/1.json", 1, snippet={"defaultAudioLanguage": "EN-gb"}
        ),
        make_landed_object(
            "raw/youtube/2.json", 2, snippet={"defaultAudioLanguage": "hi"}
        ),
        make_landed_object(
            "raw/youtube/3.json", 3, snippet={"defaultAudioLanguage": "fr"}
        ),
        ("raw/youtube/4.json", jan(4), '{"snippet": {"defaultAudioLanguage": "hi"}'),
    ]

    @pytest.fixture
    def lake(self, spark, tmp_path) -> Table:
        return Database(spark, tmp_path).table(
            "lake", object_layout(), table(spark, "lake_objects", self.OBJECTS)
        )

    def test_moves_objects_unchanged_and_overwrites_stale_copies(self, lake):
        assert archive_non_english(lake)[:2] == (4, 2)
        archived = [(f"archive/{key}", *rest) for key, *rest in self.OBJECTS[3:5]]
        assert collect_rows(lake.read()) == [
            *archived,
            *self.OBJECTS[1:3],
            self.OBJECTS[5],
        ]
        assert archive_non_english(lake)[:2] == (2, 0)

    def test_rewrites_only_affected_partitions_and_recovers_without_loss_or_duplicates(
        self, spark, monkeypatch
    ):
        keys = [f"raw/youtube/dt=2024-01-0{day}/a.json" for day in (1, 2, 3)]
        snippets = [
            {"defaultAudioLanguage": language} for language in ("hi", "en", "fr")
        ]
        objects = [
            make_landed_object(key, 5, snippet=snippet)
            for key, snippet in zip(keys, snippets, strict=True)
        ]
        stale = [
            make_landed_object(f"archive/{key}", 9, stale=True) for key in keys[::2]
        ]
        lake = create_scratch_table(
            spark,
            "lake",
            object_layout(),
            table(spark, "lake_objects", objects + stale),
        )
        archived = [(f"archive/{key}", *rest) for key, *rest in objects[::2]]
        with stop_at_statement(monkeypatch, "SET LOCATION", after=1):
            archive_non_english(lake)
        assert collect_rows(lake.read()) == [archived[0], stale[1], *objects[1:]]
        archive_non_english(lake)
        assert collect_rows(lake.read()) == [*archived, objects[1]]
        assert {Path(folder).name for folder in lake.obsolete_folders()} == {
            "dt=2024-01-01",
            "dt=2024-01-03",
        }

    def test_dry_run_reports_without_writing(self, lake, tmp_path):
        mtimes_before = get_file_mtimes(tmp_path)
        assert archive_non_english(lake, dry_run=True, scan_limit=2)[:3] == (
            2,
            1,
            [("raw/youtube/2.json", "hi")],
        )
        assert collect_rows(lake.read()) == self.OBJECTS
        assert get_file_mtimes(tmp_path) == mtimes_before


class TestArchiveFolder:
    @pytest.fixture
    def folder(self, spark, tmp_path) -> Path:
        """Create a lake with both file formats: four documents landed as JSON Lines, plus single-document files."""
        root = tmp_path / "a lake+"
        snippets = [
            {"defaultAudioLanguage": language} for language in ("en", "hi", None, "en")
        ]
        videos = [
            make_document_row(n, f"v{n}", jan(1 + n // 3), snippet=snippet)
            for n, snippet in enumerate(snippets)
        ]
        land_documents(table(spark, "raw_content", videos), root)
        for key, _, body in TestArchive.OBJECTS:
            (root / key).parent.mkdir(parents=True, exist_ok=True)
            (root / key).write_text(body)
        return root

    def test_dry_run_reports_without_writing(self, spark, folder):
        mtimes_before = get_file_mtimes(folder)
        assert archive_folder(spark, folder, dry_run=True)[:2] == (8, 3)
        assert get_file_mtimes(folder) == mtimes_before

    def test_archives_folder_with_only_single_document_files(self, spark, tmp_path):
        key, _, body = TestArchive.OBJECTS[3]
        (tmp_path / key).parent.mkdir(parents=True)
        (tmp_path / key).write_text(body)
        assert archive_folder(spark, tmp_path)[:3] == (1, 1, [(key, "hi")])
        assert list(tmp_path.rglob("*.json")) == [tmp_path / "archive" / key]

    def test_resumes_interrupted_run_without_loss_or_duplicates(
        self, spark, folder, monkeypatch
    ):
        unaffected_mtimes = get_file_mtimes(folder / "raw/source=youtube/dt=2024-01-02")
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(MoveJournal, "finish", stop)
            archive_folder(spark, folder)
        (staged_file,) = folder.glob("journals/*/files/raw/*/*/*.json")
        staged_file.rename(
            folder / "raw/source=youtube/dt=2024-01-01" / staged_file.name
        )

        assert archive_folder(spark, folder)[:2] == (5, 0)
        areas = collect_rows(read_lake_contents(spark, folder), "external_id", "area")
        assert areas == [("v0", "raw"), ("v1", "archive"), ("v2", "raw"), ("v3", "raw")]
        for key, _, body in TestArchive.OBJECTS[3:5]:
            assert (folder / "archive" / key).read_text() == body and not (
                folder / key
            ).exists()
        assert unaffected_mtimes.items() <= get_file_mtimes(folder).items()
        assert len(list(folder.glob("raw_history/**/*.json"))) == 2


def test_lake_lifecycle_is_idempotent(spark, house, inputs):
    rebuilt = make_document_table(spark, [])
    states = [
        (area, restored)
        for *_, area, restored, _, _ in collect_sql_rows(
            statements.LAKE_LIFECYCLE, house.data_dir
        )
    ]
    expected = (
        len(states),
        *map(states.count, [("archive", False), ("raw", True), ("raw", False)]),
    )
    assert land_archive_and_restore(house, *inputs, rebuilt) == expected
    assert land_archive_and_restore(house, *inputs, rebuilt) == (
        len(states),
        0,
        0,
        expected[3],
    )
    assert set(collect_rows(rebuilt.read().drop("id"))) <= set(
        collect_rows(house.documents.read().drop("id"))
    )
