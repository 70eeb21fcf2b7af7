from __future__ import annotations

import pytest
from hypothesis import settings

from reeltide.gates import queries, rules
from reeltide.gates import sql as statements
from reeltide.gates.language import make_language_detector
from reeltide.gates.rules import GateRules
from reeltide.gates.verdicts import with_verdicts
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    collect_rows,
    parametrize_with_sql,
    table,
    make_video_record,
)

ON_TOPIC = (
    "AI automation programming tutorial",
    "Learn AI and automation programming with Python",
)


@parametrize_with_sql(queries, statements)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, str(data_dir)), sql, data_dir)


def collect_filter_results(
    spark,
    records: list[dict],
    column: str,
    gate_rules: GateRules | None = None,
    **options,
) -> list:
    results_df = with_verdicts(
        table(spark, "video_resources", records),
        gate_rules or GateRules.starter(),
        **options,
    )
    return [result for _, result in collect_rows(results_df, "fetch_id", column)]


def test_audio_language_must_be_english_missing_or_non_linguistic(spark):
    expected_by_tag = {
        "hi": False,
        "en": True,
        "en-US": True,
        None: True,
        "zxx": True,
        "": True,
        " en": False,
    }
    records = [
        make_video_record(n, *ON_TOPIC, categoryId="28", defaultAudioLanguage=tag)
        for n, tag in enumerate(expected_by_tag)
    ]
    assert collect_filter_results(spark, records, "is_relevant") == list(
        expected_by_tag.values()
    )


def test_text_profile_summarizes_filter_inputs(spark):
    profiles = collect_filter_results(
        spark,
        [make_video_record(1, *ON_TOPIC), make_video_record(2, None, "")],
        "text_profile",
    )
    assert [tuple(profile.values()) for profile in profiles] == [
        (34, True, 3),
        (0, False, 0),
    ]


ALPHABET = "ab &^-]\\é🙂"


@pytest.mark.parametrize(
    ("lists", "expected"),
    [
        ({}, [True, False, False]),
        ({"allowed_categories": []}, [True, False, True]),
        ({"allowed_categories": ["Music", "Unknown"]}, [False, False, True]),
        (
            {"allowed_categories": ["Music"], "denied_categories": []},
            [False, True, False],
        ),
    ],
)
def test_caller_lists_override_configured_lists(spark, lists, expected):
    records = [
        make_video_record(n, *ON_TOPIC, categoryId=category)
        for n, category in enumerate(["28", "10", "028"])
    ]
    assert (
        collect_filter_results(
            spark, records, "category_ok", GateRules.starter().with_lists(**lists)
        )
        == expected
    )


def test_supports_custom_language_detector(spark):
    records = [
        make_video_record(n, title, categoryId="28")
        for n, title in enumerate(["N8N guide", "N8N ???", " "])
    ]
    assert collect_filter_results(spark, records, "is_relevant") == [
        False,
        False,
        False,
    ]
    detector = make_language_detector(lambda text: {"N8N guide ": "en"}[text])
    assert collect_filter_results(
        spark, records, "detected_language", detector=detector
    ) == ["en", "unknown", "unknown"]
    assert collect_filter_results(spark, records, "is_relevant", detector=detector) == [
        True,
        False,
        False,
    ]


def test_filter_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_final_plan(
        with_verdicts(
            table(spark, "video_resources", [make_video_record(1, "a")]),
            GateRules.starter(),
        )
    )
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (queries.gate_categories, ["categoryId"]),
        (
            queries.gate_videos,
            ["title", "description", "categoryId", "defaultAudioLanguage"],
        ),
        (
            queries.gate_statistics,
            ["title", "description", "categoryId", "defaultAudioLanguage"],
        ),
    ],
)
def test_scan_prunes_unused_snippet_fields(spark, awkward_data, capsys, query, fields):
    query(spark, awkward_data).explain("formatted")
    assert (
        f"snippet:struct<{','.join(f'{name}:string' for name in fields)}>"
        in capsys.readouterr().out
    )


def test_rules_load_from_file_and_missing_config_defaults_to_empty(spark, tmp_path):
    (tmp_path / "rules.toml").write_text(
        'required_topics = ["Bread"]\n[topics]\nBread = ["rye"]\n'
    )
    records = [make_video_record(1, "The rye loaf")]
    assert collect_filter_results(
        spark, records, "is_relevant", GateRules.from_file(tmp_path / "rules.toml")
    ) == [True]
    assert collect_filter_results(
        spark, records, "is_relevant", GateRules.from_file(tmp_path / "absent.toml")
    ) == [False]
    with pytest.raises(ValueError, match="banned_words"):
        GateRules().with_lists(banned_words=["x"])


def test_config_exceeding_max_rule_entries_raises(spark, monkeypatch):
    monkeypatch.setattr(rules, "MAX_RULE_ENTRIES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        GateRules.from_tables(
            table(spark, "gate_lists", [("niche_topics", entry) for entry in "abc"])
        )
