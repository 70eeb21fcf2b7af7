from __future__ import annotations

import hashlib
import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, parse_json, struct

from reeltide.functions import keys, numbers, parsing, queries, text, times
from reeltide.functions import sql as statements
from tests.support import (
    assert_matches_sql,
    evaluate_expression,
    jan,
    parametrize_with_sql,
)


@parametrize_with_sql(queries, statements)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, str(data_dir)), sql, data_dir)


def assert_maps(spark, expression, cases: dict, schema: str = "x string") -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, schema, list(cases)),
                strict=True,
            )
        )
        == cases
    )


def test_integer_text_accepts_only_plain_digits(spark):
    valid_cases = {"12": 12, " -7 ": -7, "+3": 3, "007": 7, str(2**63 - 1): 2**63 - 1}
    invalid_cases = dict.fromkeys(
        [None, "", "N/A", "1,204", "1.2K", "1.0", "\t5", "5\n", "３", str(2**63)]
    )
    assert_maps(spark, parsing.integer_text("x"), valid_cases | invalid_cases)


def test_timestamp_parsing_requires_seconds_and_timezone(spark):
    valid_cases = {
        "2024-01-02T03:00:00Z": jan(2, 3),
        "2024-01-02T05:30:00.25+05:30": jan(2) + timedelta(seconds=0.25),
    }
    invalid_cases = dict.fromkeys(
        [
            "2024-01-02",
            "2024-01-02T03:00:00",
            "2024-01-02T03:00Z",
            "2024-02-30T00:00:00Z",
            "",
        ]
    )
    assert_maps(spark, parsing.readable_time("x"), valid_cases | invalid_cases)


def test_duration_seconds_parses_time_only_durations(spark):
    cases = {
        "PT18M2S": 1082,
        "PT1H": 3600,
        "PT1H2S": 3602,
        "PT9M1H": 540,
        "P1DT2H": 0,
        "pt5m": 0,
        "": 0,
        None: None,
    }
    assert_maps(spark, parsing.duration_seconds("x"), cases | {"PT999999999H": None})


def test_parse_json_object_accepts_exactly_one_valid_object(spark):
    # These malformed documents are synthetic test data.
    malformed = ["", "null", "7", "[]", '[{"a": "x"}]', "{},{}"]
    malformed += [
        '{"a": "x"',
        '{"a": "x"} tail',
        "{'a': 'x'}",
        '{"a": NaN}',
        '{"a": [1, NaN]}',
    ]
    malformed += [
        '{"id":"a"}],"x":[1',
        '{"id":"a"}],"closed":true} junk',
        '{}],"values":[{}',
        "{},{}]}",
    ]
    cases = dict.fromkeys(malformed, False) | {"{}": True, ' {"a": "x"}\n': True}
    assert_maps(spark, parsing.parse_json_object("x", "a string").isNotNull(), cases)


def test_json_field_type_mismatch_does_not_affect_other_fields(spark):
    parsed = parsing.parse_json_object(
        "x", "a struct<b array<string>, c string>, d boolean, e string"
    )
    (result,) = evaluate_expression(
        spark,
        parsed,
        "x string",
        ['{"a": {"b": {"z": 1}, "c": "kept"}, "d": [true], "e": 13}'],
    )
    assert result == {"a": {"b": None, "c": "kept"}, "d": None, "e": "13"}


def test_extract_video_id_from_string_or_object(spark):
    cases = {
        '"abc"': "abc",
        '{"videoId": "abc"}': "abc",
        '{"channelId": "c"}': None,
        "5": None,
        "null": None,
    }
    assert_maps(spark, parsing.extract_video_id(parse_json("x")), cases)


def test_set_json_field_preserves_other_fields(spark):
    other_fields = {
        "nested": {"k": None, "text": 'é "k": null }'},
        "numbers": [0.1, 1e-9, 12345678901234567890123],
        "no": None,
    }
    documents = [
        {},
        {"k": None},
        other_fields,
        {"k": None, **other_fields},
        {**other_fields, "k": [1]},
    ]
    json_strings = [json.dumps(document, indent=1) + "\n" for document in documents]
    patched = evaluate_expression(
        spark,
        parsing.set_json_field("x", "k", lit('{"a": 1}')),
        "x string",
        json_strings,
    )
    assert [json.loads(json_str) for json_str in patched] == [
        {**document, "k": {"a": 1}} for document in documents
    ]
    top_level_keys = [
        [key for key, _ in json.loads(json_str, object_pairs_hook=list)]
        for json_str in patched
    ]
    assert all(names.count("k") == 1 for names in top_level_keys)
    assert patched[2].startswith(json_strings[2].rstrip()[:-1])


def test_calendar_fields_use_utc_including_before_epoch(spark):
    timestamps = [
        jan(7),
        jan(7) - timedelta(microseconds=1),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    fields = struct(
        times.utc_date("x").alias("d"),
        times.utc_hour("x").alias("h"),
        times.utc_weekday("x").alias("w"),
    )
    assert [
        tuple(row.values())
        for row in evaluate_expression(spark, fields, "x timestamp", timestamps)
    ] == [
        (date(2024, 1, 7), 0, 0),
        (date(2024, 1, 6), 23, 6),
        (date(1969, 12, 31), 23, 3),
    ]


def test_whole_days_are_truncated_toward_zero(spark):
    cases = {jan(7, 1): 2, jan(10): 0, jan(10, 23): 0, jan(12, 23): -2}
    assert_maps(
        spark,
        times.whole_days_between("x", times.instant(jan(10))),
        cases,
        "x timestamp",
    )


@pytest.mark.parametrize("unit", times.UNITS)
def test_floor_periods_between_returns_index_of_containing_period(spark, unit):
    start = times.instant(jan(31, 6))
    period_index = times.floor_periods_between(start, "x", unit)
    in_period = (times.shift(start, period_index, unit) <= col("x")) & (
        col("x") < times.shift(start, period_index + 1, unit)
    )
    assert all(
        evaluate_expression(
            spark,
            in_period,
            "x timestamp",
            [jan(1, hours) for hours in range(-3000, 12000, 6)],
        )
    )


def test_shift_ignores_dst_and_clamps_to_month_end(spark):
    assert_maps(spark, times.shift("x", 2, "day"), {jan(69): jan(71)}, "x timestamp")
    assert_maps(
        spark,
        times.shift("x", 1, "month"),
        {jan(31, 1): jan(60, 1), jan(61): jan(92)},
        "x timestamp",
    )
    with pytest.raises(ValueError, match="fortnight"):
        times.shift("x", 1, "fortnight")


def test_has_term_requires_unicode_word_boundaries(spark):
    cases = {
        "TOP ten": True,
        "(top)": True,
        "laptop": False,
        "étop": False,
        "top_1": False,
        "top３": False,
        None: False,
    }
    assert_maps(spark, text.has_term("x", ["top"]), cases)


def test_slugify_is_idempotent_and_matches_slugify_name(spark):
    cases = {
        "3 Café - tips!": "_3_caf_tips",
        "!Hell0 world-hi": "hell0_world_hi",
        "a__b ": "a__b_",
        "日本": "",
    }
    assert_maps(spark, text.slugify("x"), cases | {None: None})
    assert_maps(spark, text.slugify(text.slugify("x")), cases)
    assert {title: text.slugify_name(title) for title in cases} == cases


def test_safe_arithmetic_handles_nulls_and_division_by_zero(spark):
    rows = [(3, 2, 1), (4, None, 3), (None, None, 2), (None, None, None)]
    schema = "a int, b int, c int"
    assert evaluate_expression(
        spark, numbers.safe_add(["a", "b", "c"]), schema, rows
    ) == [6, 7, 2, 0]
    assert evaluate_expression(
        spark, numbers.safe_subtract(["a", "b", "c"]), schema, rows
    ) == [0, 1, -2, 0]
    quotients = {
        (7, 2): 3.5,
        (6, 0): None,
        (0, 5): 0.0,
        (None, 9): None,
        (17, None): None,
    }
    assert_maps(spark, numbers.safe_divide("a", "b"), quotients, "a int, b int")
    with pytest.raises(ValueError, match="list"):
        numbers.safe_add("a")


def test_exact_percent_matches_fraction_arithmetic(spark):
    rng = random.Random(3)
    pairs = [(201, 20_000), (-201, 20_000), (2**63 - 1, 1), (10**14, 2 * 10**18 + 1)]
    pairs += [(rng.randint(-(10**6), 10**6), rng.randint(1, 10**5)) for _ in range(300)]

    def compute_expected_percent(numerator: int, denominator: int) -> Decimal:
        hundredths = math.floor(
            Fraction(abs(numerator) * 10_000, denominator) + Fraction(1, 2)
        )
        return Decimal(hundredths if numerator > 0 else -hundredths) / 100

    percent = numbers.exact_percent(
        numbers.to_wide_decimal("a"), numbers.to_wide_decimal("b")
    )
    assert_maps(
        spark,
        percent,
        {pair: compute_expected_percent(*pair) for pair in pairs},
        "a bigint, b bigint",
    )


def test_histogram_buckets_include_lower_bound(spark):
    cases = {
        5e4: 0,
        1.9e5: 0,
        2e5: 1,
        399_999.99: 2,
        4e5: 3,
        5.1e5: 4,
        6e5: 5,
        7e5: 5,
        None: None,
    }
    assert_maps(
        spark, numbers.histogram_bucket("x", 200_000, 600_000, 4), cases, "x double"
    )
    with pytest.raises(ValueError, match="edge"):
        numbers.histogram_bucket("x", 5, 5, 4)


def test_each_histogram_edge_starts_new_bucket(spark):
    edges = {1000 + 5000 * bucket: bucket + 1 for bucket in range(21)}
    assert_maps(
        spark, numbers.histogram_bucket("x", 1000, 101_000, 20), edges, "x bigint"
    )


def test_surrogate_key_distinguishes_null_from_empty_string_by_default(spark):
    rows = [("a", "b", 3), ("a", None, 3), ("a", "", 3)]
    schema = "a string, b string, c int"
    default_keys = evaluate_expression(
        spark, keys.surrogate_key(["a", "b", "c"]), schema, rows
    )
    null_as_empty_keys = evaluate_expression(
        spark, keys.surrogate_key(["a", "b", "c"], null_as=""), schema, rows
    )
    assert default_keys[0] == hashlib.md5(b"a-b-3").hexdigest()
    assert (
        default_keys[1]
        != default_keys[2]
        == null_as_empty_keys[1]
        == null_as_empty_keys[2]
    )
    assert_maps(
        spark, keys.surrogate_key(["x"]), {None: "f14cc5cdce0420f4a5a6b6d9d7b85f39"}
    )
