from __future__ import annotations

import json

import pytest

from reeltide.cli import main, discover_queries
from reeltide.learning.topics import DEFAULT_LABELS
from reeltide.plans.warehouse import Warehouse
from reeltide.sources.catalog import Database
from reeltide.sources.landing import land_documents
from reeltide.streaming.readings import LatestMetrics
from tests.awkward import write_table
from tests.support import (
    get_file_mtimes,
    jan,
    collect_rows,
    make_document_row,
    table,
    make_video_record,
)


@pytest.fixture
def house(spark, awkward_data, tmp_path) -> Warehouse:
    return Warehouse(spark, awkward_data, tmp_path / "warehouse")


def run(warehouse: Warehouse, *arguments: object) -> int:
    common_args = [
        "--data",
        warehouse.data_dir,
        "--warehouse",
        warehouse.root,
        "--now",
        "2024-01-31T00:00Z",
    ]
    return main([str(argument) for argument in (*arguments, *common_args)])


def test_ingest_accepts_programs_queries_and_filter_lists(house):
    mtimes_before = get_file_mtimes(house.data_dir)
    options = [
        "--programs",
        "trending",
        "--queries",
        "US",
        "--page-limit",
        1,
        "--required-topics",
        "Absent",
    ]
    assert run(house, "ingest", *options) == 0
    totals = (
        house.runs.reports.read()
        .groupBy()
        .sum("from_keywords", "from_trending", "total_after_filters")
        .first()
    )
    assert totals[0] == totals[2] == 0 < totals[1]
    assert get_file_mtimes(house.data_dir) == mtimes_before


@pytest.mark.parametrize("channels_file", ["channels.csv", "absent.csv"])
def test_ingest_applies_config_files_and_published_after_filter(
    spark, tmp_path, caplog, channels_file
):
    pytest.importorskip("yaml")
    listings = [
        ("keywords", "No", 5),
        ("keywords", "No", 4),
        ("keywords", "unplanned", 5),
        ("competitors", "@RIVAL", 1),
        ("competitors", "@stranger", 5),
        ("trending", "nz", 1),
        ("trending", "US", 5),
    ]
    pages, records = [], []
    for n, (program, query_text, day) in enumerate(listings):
        body = json.dumps(
            {
                "items": [
                    {"id": {"videoId": f"v{n}"}, "contentDetails": {"videoId": f"v{n}"}}
                ]
            }
        )
        pages.append((n, 1, program, n, query_text, 1, jan(9), jan(9), 200, body))
        records.append(
            make_video_record(
                n,
                "the python course",
                categoryId="28",
                publishedAt=jan(day).isoformat(),
            )
        )
    for name, rows in {
        "api_pages": pages,
        "video_resources": records,
        "channel_resources": [],
    }.items():
        write_table(tmp_path, name, rows)
    (tmp_path / "channels.csv").write_text("channel_handle\nrival\n")
    (tmp_path / "categories.yml").write_text(
        "categories:\n  28: 'Tech & more'  # ours\nunused: [1]\n"
    )
    (tmp_path / "topics.yml").write_text(
        'niche_topics:\n- No # sic\nrequired_topics: [Programming]\nallowed_categories:\n- "Tech & more"\nodd: 1\n'
    )
    warehouse = Warehouse(spark, tmp_path, tmp_path / "warehouse")
    config_args = [
        "--topics-file",
        tmp_path / "topics.yml",
        "--categories-file",
        tmp_path / "categories.yml",
    ]
    plan_args = [
        "--channels-file",
        tmp_path / channels_file,
        "--regions",
        "NZ",
        "--published-after",
        "2024-01-05T00:00Z",
    ]
    assert run(warehouse, "ingest", "--rules", "starter", *config_args, *plan_args) == 0
    has_watchlist = channels_file == "channels.csv"
    assert collect_rows(warehouse.documents.read(), "external_id") == [
        ("v0",),
        *[("v3",)] * has_watchlist,
        ("v5",),
    ]
    assert ("no channel file" in caplog.text) != has_watchlist


def test_landed_documents_are_archived_and_restored_from_same_folder(
    spark, tmp_path, capsys
):
    snippets = [{"defaultAudioLanguage": language} for language in ("hi", "en", None)]
    videos = [
        make_document_row(n, f"v{n}", snippet=snippet)
        for n, snippet in enumerate(snippets)
    ]
    warehouse = Warehouse(spark, tmp_path, tmp_path / "warehouse")
    land_documents(table(spark, "raw_content", videos), warehouse.lake_root)
    assert [
        run(warehouse, command, "--folder", warehouse.lake_root)
        for command in ("archive", "insert-landed")
    ] == [0, 0]
    assert collect_rows(warehouse.documents.read().drop("id")) == [
        video[1:] for video in videos[1:]
    ]
    assert run(warehouse, "obsolete") == 0
    assert "raw_history" in capsys.readouterr().out


def test_classify_uses_default_labels_when_none_are_configured(house):
    assert run(house, "classify", "--scorer", "label-names", "--niche-topics") == 0
    labels_df = (
        house.table("classified_videos")
        .read()
        .selectExpr("explode(map_keys(ml_classification.topic_scores))")
    )
    assert {label for (label,) in collect_rows(labels_df)} == set(DEFAULT_LABELS)


def test_check_exits_with_failure_and_writes_findings(house):
    assert run(house, "build-mart") == 0
    assert run(house, "check", "--findings", "staging.published_at.not_null") == 1
    failures = dict(collect_rows(house.check_outcomes.read(), "check_name", "failures"))
    findings_df = house.ops.table("findings_staging_published_at_not_null").read()
    assert findings_df.count() == failures["staging.published_at.not_null"]


@pytest.mark.parametrize(
    ("test", "status"),
    [
        ("not_null", 1),
        ("{not_null: {severity: warn}}", 0),
        ("at_least_one", 0),
        ("misspelt", 1),
    ],
)
def test_check_file_determines_checks_and_exit_code(spark, tmp_path, test, status):
    write_table(
        tmp_path,
        "raw_content",
        [make_document_row(1, "a", snippet={"title": "A"}), make_document_row(2, "b")],
    )
    (tmp_path / "mine.yml").write_text(
        f"models: [{{name: staging, columns: [{{name: title, tests: [{test}]}}]}}]"
    )
    warehouse = Warehouse(spark, tmp_path, tmp_path / "warehouse")
    assert run(warehouse, "check", "--check-files", tmp_path / "mine.yml") == status


def test_valid_data_passes_checks_and_is_published(spark, tmp_path):
    snippet = {"publishedAt": "2024-01-01T00:00:00Z"}
    write_table(
        tmp_path,
        "raw_content",
        [
            make_document_row(day, f"v{day}", jan(day), snippet=snippet)
            for day in (2, 3)
        ],
    )
    warehouse = Warehouse(spark, tmp_path, tmp_path / "warehouse")
    assert [
        run(warehouse, "build-mart"),
        run(warehouse, "check"),
        run(warehouse, "publish", "--days", "2024-01-03"),
    ] == [0, 0, 0]
    assert collect_rows(warehouse.features.read(), "video_id") == [("v3",)]


def test_insert_landed_populates_new_warehouse_from_folder(spark, tmp_path, capsys):
    partition_dir = tmp_path / "lake/raw/forum/dt=2024-01-02"
    partition_dir.mkdir(parents=True)
    (partition_dir / "2.json").write_text("")
    warehouse = Warehouse(spark, tmp_path, tmp_path / "warehouse")
    assert run(warehouse, "insert-landed", "--folder", tmp_path / "lake") == 0
    assert "inserted 0 documents, skipped 1 unreadable" in capsys.readouterr().out
    (partition_dir / "1.json").write_text('{"id": "a"}')
    assert run(warehouse, "insert-landed", "--folder", tmp_path / "lake") == 0
    assert "inserted 1 documents, skipped 1 unreadable" in capsys.readouterr().out
    assert collect_rows(warehouse.documents.read(), "source", "external_id") == [
        ("forum", "a")
    ]


@pytest.mark.parametrize(
    ("arguments", "printed"),
    [
        (["archive", "--dry-run", "--scan-limit", 30], "scanned 30 objects"),
        (["backfill", "--channel-limit", 1], "rows updated"),
        (["snapshot"], "the snapshot holds"),
        (["deltas", "--hours", 6], "delta_views_6h"),
        (["inventory", "--prefix", "raw/youtube/", "--direct-children"], ".log"),
        (
            [
                "classify",
                "--scorer",
                "label-names",
                "--rules",
                "starter",
                "--niche-topics",
                "robot",
                "lab",
            ],
            "[robot]",
        ),
        (["query", "view_histogram"], "min_views"),
        (["build-mart", "--strict", "--quarantine"], "quarantined_documents holds"),
        (["profile"], "json_type"),
        (["provision", "--name", "shop"], "shop_staging.staged_videos"),
        (
            [
                "sql",
                "SELECT max(engagement_rate(8, 1, 0)) FROM mine_staging.staged_videos",
                "--name",
                "mine",
            ],
            "12.50",
        ),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_command_succeeds_and_prints_expected_output(house, capsys, arguments, printed):
    assert run(house, *arguments) == 0
    assert printed in capsys.readouterr().out


def test_load_csv_loads_valid_rows_and_quarantines_invalid_rows(house, tmp_path):
    (tmp_path / "seed.csv").write_text("n\n1\nmany\n")
    assert (
        run(
            house,
            "load-csv",
            tmp_path / "seed.csv",
            "--table",
            "seed",
            "--schema",
            "n int",
        )
        == 0
    )
    assert collect_rows(house.table("seed").read()) == [(1,)]
    assert collect_rows(house.table("seed_rejected").read()) == [("many", "n")]


def test_stream_reads_from_input_folder(spark, house, tmp_path):
    (tmp_path / "arrivals").mkdir()
    write_table(
        tmp_path / "arrivals",
        "raw_metrics_snapshots",
        [(1, "forum", "a", jan(2), 5, None, 0)],
    )
    assert run(house, "stream", "latest-metrics", "--input", tmp_path / "arrivals") == 0
    latest_df = LatestMetrics(spark, f"{house.root}/streams/latest-metrics").result()
    assert collect_rows(latest_df) == [("forum", "a", jan(2), 5, None, 0, 1)]


def test_fresh_records_stream_skips_recently_ingested_videos(spark, tmp_path):
    (tmp_path / "arrivals").mkdir()
    write_table(
        tmp_path,
        "raw_content",
        [make_document_row(1, "v1", jan(1)), make_document_row(2, "v2", jan(1, -1))],
    )
    write_table(
        tmp_path / "arrivals",
        "video_resources",
        [make_video_record(n, "A") for n in (1, 2, 3)],
    )
    warehouse = Warehouse(spark, tmp_path, tmp_path / "warehouse")
    assert (
        run(
            warehouse,
            "stream",
            "fresh-records",
            "--input",
            tmp_path / "arrivals",
            "--days",
            1,
        )
        == 0
    )
    output_table = Database(spark, f"{warehouse.root}/streams/fresh-records").table(
        "records"
    )
    assert collect_rows(output_table.read(), "video_id") == [("v2",), ("v3",)]


def test_stream_filters_by_language_with_trained_detector(house, tmp_path):
    house.input("video_resources").write.parquet(str(tmp_path / "arrivals"))
    assert run(house, "train-detector", tmp_path / "detector") == 0
    options = [
        "--input",
        tmp_path / "arrivals",
        "--detector",
        tmp_path / "detector",
        "--allowed-languages",
        "fr",
    ]
    assert run(house, "stream", "relevant-videos", *options) == 0
    output_table = Database(house.spark, f"{house.root}/streams/relevant-videos").table(
        "videos"
    )
    assert set(collect_rows(output_table.read(), "detected_language")) == {("fr",)}


def test_all_builtin_queries_have_docstrings():
    assert all(query.__doc__ for query in discover_queries().values())
