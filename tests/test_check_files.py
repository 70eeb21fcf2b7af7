from __future__ import annotations

import pytest

from reeltide.quality.check_files import CheckSuite
from reeltide.quality.kinds import CHECK_KINDS
from reeltide.sources.catalog import create_scratch_table
from reeltide.sources.yaml_files import parse_yaml
from tests.support import make_arrow_table, jan, collect_rows

ORDERS_SCHEMA = "id int, country string, amount int, placed timestamp, shipped timestamp, note string"
ALL_CHECK_TYPES_YAML = """
version: 2  # Comments, descriptions and columns without checks are all allowed.
sources:
  - name: shop
    loaded_at_field: placed
    tables:
      - name: orders
        description: |
          One row per order.
        freshness:
          warn_after: {count: 1, period: day}
          error_after: {count: 1, period: month}
        tests:
          - some_package.unique_combination_of_columns:
              combination_of_columns: [country, amount]
          - assert_equal: {actual: amount, expected: id * 10}
          - expression_is_true: {expression: shipped >= placed}
          - mutually_exclusive_ranges: {lower_bound_column: placed, upper_bound_column: shipped, partition_by: country}
          - recency: {field: placed, datepart: day, interval: 7, group_by_columns: [country]}
          - equality: {compare_model: ref('countries'), compare_columns: [country]}
          - equal_rowcount:
              compare_model: source('shop', 'countries')
          - fewer_rows_than: {compare_model: countries, group_by_columns: [country]}
          - expect_table_columns_to_match_set: {column_list: [ID, country, amount, placed, shipped, tax]}
        columns:
          - name: id
            data_tests: [unique, sequential_values]
          - name: country
            tests:
              - not_null
              - not_empty_string
              - not_empty_string: {trim_whitespace: false}
              - accepted_values: {values: [NO, SE]}
              - not_accepted_values: {values: ["upper('no')"], quote: no}
              - relationships: {to: countries, field: country}
              - relationships_where: {to: countries, field: country, to_condition: country <> 'NO'}
              - cardinality_equality: {to: countries, field: country}
          - name: amount
            tests:
              - accepted_range:
                  arguments: {min_value: 10, max_value: id * 20, inclusive: false}
              - not_constant: {group_by_columns: [country]}
              - not_null_proportion: {at_least: 0.9}
              - unique: {config: {enabled: false}}
          - name: note
            tests: [at_least_one]
          - name: shipped
            description: Not checked on its own.
"""


def parse_suite(text: str) -> CheckSuite:
    return CheckSuite([parse_yaml(text.encode())])


@pytest.fixture(scope="module")
def relations(spark) -> dict:
    orders = [
        (1, "NO", 10, jan(1), jan(3), None),
        (2, "NO", 10, jan(2), jan(4), None),
        (2, " ", 20, jan(5), jan(4), None),
        (5, None, None, jan(6), jan(7), None),
    ]
    countries_df = spark.sql("SELECT explode(array('NO', 'SE')) AS country")
    return {
        "orders": spark.createDataFrame(
            make_arrow_table(orders, ORDERS_SCHEMA), ORDERS_SCHEMA
        ),
        "countries": countries_df,
    }


def test_all_check_kinds_can_be_declared_in_yaml(spark, relations, tmp_path):
    (tmp_path / "shop.yml").write_text(ALL_CHECK_TYPES_YAML)
    suite = CheckSuite.read(spark, [tmp_path / "shop.yml"])
    assert {declaration.kind for declaration in suite.declarations.values()} == set(
        CHECK_KINDS
    )
    report = suite.run(relations, jan(10))
    assert report.problems == {} and report.failed
    assert {
        name.removeprefix("orders."): n
        for name, n in collect_rows(report.outcomes, "check_name", "failures")
    } == {
        "freshness.warn_after": 1,
        "freshness.error_after": 0,
        "unique_combination_of_columns": 1,
        "assert_equal": 1,
        "expression_is_true": 1,
        "mutually_exclusive_ranges": 2,
        "placed.recency": 1,
        "equality": 3,
        "equal_rowcount": 2,
        "fewer_rows_than": 1,
        "expect_table_columns_to_match_set": 2,
        "id.unique": 1,
        "id.sequential_values": 2,
        "country.not_null": 1,
        "country.not_empty_string": 1,
        "country.not_empty_string_2": 0,
        "country.accepted_values": 1,
        "country.not_accepted_values": 1,
        "country.relationships": 1,
        "country.relationships_where": 3,
        "country.cardinality_equality": 5,
        "amount.accepted_range": 2,
        "amount.not_constant": 2,
        "amount.not_null_proportion": 1,
        "note.at_least_one": 1,
    }
    assert collect_rows(
        suite.findings("orders.country.relationships", relations, jan(10)),
        "id",
        "country",
    ) == [(2, " ")]


def test_checks_support_filter_severity_thresholds_and_custom_aggregate(relations):
    suite = parse_suite(
        """
        models:
          - name: orders
            columns:
              - name: amount
                tests:
                  - accepted_range: {name: total, min_value: 99, fail_calc: sum(amount), error_if: "> 40"}
                  - accepted_range: {name: mean, min_value: 99, fail_calc: avg(amount), error_if: "> 13.5"}
                  - accepted_range: {name: none, min_value: 0, fail_calc: count(*) + 5}
                  - not_null: {name: filtered, config: {where: id < 5}}
                  - unique: {name: mild, severity: WARN, fail_calc: max(n_records)}
                  - unique: {name: tolerated, warn_if: BETWEEN 2 AND 9, error_if: ">= 10"}"""
    )
    report = suite.run(relations, jan(10))
    assert not report.failed and collect_rows(report.outcomes) == [
        ("filtered", 0, False, False, "pass"),
        ("mean", 14, True, False, "warn"),
        ("mild", 2, True, True, "warn"),
        ("none", 0, False, False, "pass"),
        ("tolerated", 1, False, False, "pass"),
        ("total", 40, True, False, "warn"),
    ]


def test_check_errors_are_reported_by_name_without_aborting_suite(spark, relations):
    catalog_table_name = create_scratch_table(
        spark, "numbers", initial=spark.range(3)
    ).name
    suite = parse_suite(
        f"""
        models:
          - {{name: {catalog_table_name}, columns: [{{name: id, tests: [unique]}}]}}
          - {{name: invoices, columns: [{{name: id, tests: [unique]}}]}}
          - name: orders
            columns:
              - {{name: colour, tests: [not_null]}}
              - name: id
                tests:
                  - not_null
                  - not_nul
                  - accepted_range: {{smallest: 1}}
                  - relationships: {{to: clients, field: id}}
                  - unique: {{severity: fatal}}
                  - expression_is_true: {{expression: "> raise_error('broke midway')"}}"""
    )
    report = suite.run(relations, jan(10))
    assert report.failed and collect_rows(report.outcomes, "status") == [("pass",)] * 2
    expected_errors = {
        "invoices.id.unique": "invoices",
        "orders.colour.not_null": "colour",
        "orders.id.not_nul": "not_nul",
        "orders.id.accepted_range": "smallest",
        "orders.id.relationships": "clients",
        "orders.id.unique": "fatal",
        "orders.id.expression_is_true": "broke midway",
    }
    assert report.problems.keys() == expected_errors.keys()
    assert all(
        substring in report.problems[name]
        for name, substring in expected_errors.items()
    )


def test_needed_columns_prunes_unreferenced_columns():
    suite = parse_suite("""
        models:
          - {name: a, columns: [{name: X, tests: [{relationships: {to: b, field: y, where: z > 0}}]}]}
          - {name: c, tests: [{equality: {compare_model: d}}]}""")
    columns_by_table = {
        name: "".join(suite.needed_columns(name, "wxyz")) for name in "abcde"
    }
    assert columns_by_table == {
        "a": "xyz",
        "b": "xyz",
        "c": "wxyz",
        "d": "wxyz",
        "e": "w",
    }


def test_null_disables_setting(relations):
    suite = parse_suite("""
        sources:
          - {name: shop, loaded_at_field: placed, freshness: {error_after: {count: 1, period: hour}}, tables: [
              {name: orders, freshness: null, tests: ~, columns: [{name: note, tests: [{not_null: {where: null}}]}]}]}
        """)
    assert collect_rows(
        suite.run(relations, jan(10)).outcomes, "check_name", "failures"
    ) == [("orders.note.not_null", 4)]


def test_empty_file_passes_and_malformed_file_raises(relations):
    assert not parse_suite("# Nothing yet.").run(relations, jan(10)).failed
    with pytest.raises(ValueError, match="check file 1"):
        parse_suite("models: [orders]")
