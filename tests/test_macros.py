from __future__ import annotations

from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, expr

from reeltide.functions import parsing
from reeltide.functions.text import slugify
from reeltide.mart import engagement
from tests.support import evaluate_expression, collect_rows


def test_macros_accept_literals_and_expressions(spark):
    sql = """
        SELECT duration_seconds('PT' || '1H2S'), video_tags('{"snippet": {"tags": ["b", null, "b"]}}'),
               engagement_ratio(2 * 4, 1, NULL), engagement_rate(800, -1, 0), sum(engagement_rate(id, 1, 1))
        FROM range(4) WHERE engagement_ratio(id, 1, 0) < 1"""
    assert collect_rows(spark.sql(sql)) == [
        (3602, ["b", None, "b"], 0.125, Decimal("-0.13"), Decimal("166.67"))
    ]


@pytest.mark.parametrize("name", ["integer_text", "readable_time", "duration_seconds"])
def test_parsing_macro_matches_column_function(spark, name):
    timestamps = [
        "2024-01-02T03:04:05.6+01:00",
        "2024-01-02T03:04:05",
        "2024-02-30T00:00:00Z",
    ]
    texts = [
        None,
        "",
        " -12 ",
        "1.2K",
        "9" * 19,
        "7\n",
        "PT18M2S",
        "P1DT2H",
        "12:34",
        f"PT{'9' * 30}H",
        *timestamps,
    ]
    column = getattr(parsing, name)("t")
    assert evaluate_expression(
        spark, expr(f"{name}(t)"), "t string", texts
    ) == evaluate_expression(spark, column, "t string", texts)


@pytest.mark.parametrize("name", ["engagement_ratio", "engagement_rate"])
def test_engagement_macro_matches_column_function_on_boundary_values(spark, name):
    counts = list(product([None, -(2**63), -1, 0, 1, 800, 2**63 - 1], repeat=3))
    schema = "v bigint, l bigint, c bigint"
    column = getattr(engagement, name)(col("v"), expr("nvl(l, 0)"), expr("nvl(c, 0)"))
    assert evaluate_expression(
        spark, expr(f"{name}(v, l, c)"), schema, counts
    ) == evaluate_expression(spark, column, schema, counts)


def test_video_tags_returns_empty_array_for_invalid_payloads(spark):
    valid_json = '{"snippet": {"tags": ["a"]}}'
    # The malformed payloads are synthetic test data.
    payloads = [
        valid_json,
        None,
        "",
        "[]",
        '{"snippet": 3}',
        '{"snippet": {"tags": "a"}}',
        valid_json[:-1],
        valid_json + " x",
    ]
    assert (
        evaluate_expression(spark, expr("video_tags(p)"), "p string", payloads)
        == [["a"]] + [[]] * 7
    )
