"""Check kinds that a config file can declare. Each is a function whose keyword parameters are the check's arguments.

Check and argument names follow common analytics engineering conventions.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DateType

from reeltide.functions.times import start_of_date
from reeltide.quality import group_rules, reconcile, row_rules
from reeltide.quality.suite import COUNT, Rule

_BOOLEAN_STRINGS = {"true": True, "yes": True, "false": False, "no": False}


class Scope(NamedTuple):
    """Inputs to a check: the ``rows`` to validate, a ``relation`` lookup by name, and the current time."""

    rows: DataFrame
    relation: Callable[[str], DataFrame]
    now: datetime

    def typed(self, column: str, values: Sequence[str], quote: bool) -> list[Column]:
        """Return ``values`` as literals cast to the column's type, or as SQL expressions if ``quote`` is false."""
        data_type = self.rows.selectExpr(column).schema[0].dataType
        return [
            lit(value).cast(data_type) if quote else expr(value) for value in values
        ]


class Kind(NamedTuple):
    """A check kind's rule factory and its default aggregate expression for counting failures."""

    make: Callable[..., Rule]
    fail_calc: str

    def rule(self, scope: Scope, arguments: Mapping[str, object]) -> Rule:
        """Build the rule, converting config arguments (strings or lists of strings) to their annotated types."""
        converters = {
            "int": int,
            "float": float,
            "bool": lambda text: _BOOLEAN_STRINGS[text.lower()],
            "DataFrame": scope.relation,
            "Sequence[str]": lambda items: (
                [items] if isinstance(items, str) else list(items)
            ),
        }
        signature = inspect.signature(self.make)
        signature.bind(scope, **arguments)
        converted_args = {}
        for name, value in arguments.items():
            try:
                converted_args[name] = converters.get(
                    signature.parameters[name].annotation, str.strip
                )(value)
            except (AttributeError, KeyError, TypeError, ValueError) as error:
                raise ValueError(f"{name} cannot be {value!r}") from error
        return self.make(scope, **converted_args)


CHECK_KINDS: dict[str, Kind] = {}


def kind(*aliases: str, fail_calc: str = COUNT) -> Callable:
    """Register the decorated function as a check kind under its own name and any ``aliases``."""

    def register(factory: Callable[..., Rule]) -> Callable[..., Rule]:
        CHECK_KINDS.update(
            dict.fromkeys([factory.__name__, *aliases], Kind(factory, fail_calc))
        )
        return factory

    return register


@kind()
def not_null(_: Scope, column_name: str) -> Rule:
    """Flag rows where the column is null."""
    return row_rules.not_null(expr(column_name))


@kind()
def not_empty_string(_: Scope, column_name: str, trim_whitespace: bool = True) -> Rule:
    """Flag rows where the column is an empty string."""
    return row_rules.not_empty(expr(column_name), trim_whitespace)


@kind()
def accepted_range(
    _: Scope,
    column_name: str,
    min_value: str = "",
    max_value: str = "",
    inclusive: bool = True,
) -> Rule:
    """Flag rows whose value is outside the bounds, given as SQL expressions."""
    low, high = (expr(bound) if bound else None for bound in (min_value, max_value))
    return row_rules.in_range(expr(column_name), low, high, inclusive)


@kind()
def expression_is_true(_: Scope, expression: str, column_name: str = "") -> Rule:
    """Flag rows where the SQL expression is false. Column-level checks prepend the column name to the expression."""
    return expr(f"{column_name} {expression}")


@kind()
def assert_equal(_: Scope, actual: str, expected: str) -> Rule:
    """Flag rows where ``actual`` differs from ``expected``."""
    return row_rules.equals(expr(actual), expr(expected))


@kind()
def unique(_: Scope, column_name: str) -> Rule:
    """Flag duplicate values, with their count in ``n_records``."""
    return lambda df: group_rules.unique(df, expr(column_name))


@kind()
def unique_combination_of_columns(
    _: Scope, combination_of_columns: Sequence[str]
) -> Rule:
    """Flag duplicate combinations of column values, with their count in ``n_records``."""
    return lambda df: group_rules.unique_combination(
        df, list(map(expr, combination_of_columns))
    )


@kind()
def accepted_values(
    scope: Scope, column_name: str, values: Sequence[str], quote: bool = True
) -> Rule:
    """Flag column values that are not in ``values``, with their count in ``n_records``."""
    return lambda df: group_rules.accepted_values(
        df, expr(column_name), scope.typed(column_name, values, quote)
    )


@kind()
def not_accepted_values(
    scope: Scope, column_name: str, values: Sequence[str], quote: bool = True
) -> Rule:
    """Flag column values that are in ``values``, with their count in ``n_records``."""
    return lambda df: group_rules.find_forbidden_values(
        df, expr(column_name), scope.typed(column_name, values, quote)
    )


@kind()
def at_least_one(
    _: Scope, column_name: str, group_by_columns: Sequence[str] = ()
) -> Rule:
    """Flag groups with no non-null values."""
    return lambda df: group_rules.at_least_one(df, expr(column_name), group_by_columns)


@kind()
def not_constant(
    _: Scope, column_name: str, group_by_columns: Sequence[str] = ()
) -> Rule:
    """Flag groups with exactly one distinct non-null value."""
    return lambda df: group_rules.not_constant(df, column_name, group_by_columns)


@kind()
def not_null_proportion(
    _: Scope,
    column_name: str,
    at_least: float,
    at_most: float = 1.0,
    group_by_columns: Sequence[str] = (),
) -> Rule:
    """Flag groups whose proportion of non-null values is out of bounds."""
    return lambda df: group_rules.not_null_proportion(
        df, expr(column_name), at_least, at_most, group_by_columns
    )


@kind()
def recency(
    scope: Scope,
    datepart: str,
    interval: int,
    field: str = "",
    column_name: str = "",
    ignore_time_component: bool = False,
    group_by_columns: Sequence[str] = (),
) -> Rule:
    """Flag groups whose latest timestamp or date is stale, using ``field`` if set and ``column_name`` otherwise."""
    timestamp = expr(field or column_name)
    if isinstance(scope.rows.select(timestamp).schema[0].dataType, DateType):
        timestamp = start_of_date(timestamp)
    threshold_args = (scope.now, interval, datepart)
    return lambda df: group_rules.recency(
        df, timestamp, *threshold_args, group_by_columns, ignore_time_component
    )


@kind(fail_calc="sum(n_records)")
def sequential_values(
    _: Scope,
    column_name: str,
    interval: int = 1,
    datepart: str = "",
    group_by_columns: Sequence[str] = (),
    repeats_allowed: bool = False,
) -> Rule:
    """Flag values that are not exactly one interval after the ``previous`` value."""
    rule_args = (interval, datepart or None, group_by_columns, repeats_allowed)
    return lambda df: group_rules.sequential_values(
        df.withColumn("value", expr(column_name)), "value", *rule_args
    )


@kind()
def mutually_exclusive_ranges(
    _: Scope,
    lower_bound_column: str,
    upper_bound_column: str,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
    ignore_copies: bool = False,
) -> Rule:
    """Flag rows whose range has invalid bounds, overlaps the next range or violates the gap rule."""
    rule_args = (
        expr(lower_bound_column),
        expr(upper_bound_column),
        gaps,
        zero_length_range_allowed,
        partition_by,
    )
    return lambda df: group_rules.find_range_violations(
        df, *rule_args, ignore_copies=ignore_copies
    )


@kind("relationships_where")
def relationships(
    _: Scope,
    column_name: str,
    to: DataFrame,
    field: str,
    from_condition: str = "true",
    to_condition: str = "true",
) -> Rule:
    """Flag rows whose foreign key has no match in ``field`` of the parent relation."""
    return lambda df: reconcile.find_orphans(
        df, column_name, to, expr(field), from_condition, to_condition
    )


@kind()
def cardinality_equality(_: Scope, column_name: str, to: DataFrame, field: str) -> Rule:
    """Flag values whose count differs from their count in ``field`` of another relation."""
    return lambda df: reconcile.find_cardinality_mismatches(
        df, column_name, to, expr(field)
    )


@kind()
def equality(
    _: Scope, compare_model: DataFrame, compare_columns: Sequence[str] = ()
) -> Rule:
    """Flag rows that appear in only one of the two relations."""
    return lambda df: reconcile.symmetric_difference(df, compare_model, compare_columns)


@kind(fail_calc="sum(diff_count)")
def equal_rowcount(
    _: Scope, compare_model: DataFrame, group_by_columns: Sequence[str] = ()
) -> Rule:
    """Flag groups whose row counts differ between the two relations, with the difference in ``diff_count``."""
    return lambda df: reconcile.compare_row_counts(
        df, compare_model, group_by_columns
    ).filter("diff_count > 0")


@kind(fail_calc="sum(row_count_delta)")
def fewer_rows_than(
    _: Scope, compare_model: DataFrame, group_by_columns: Sequence[str] = ()
) -> Rule:
    """Flag groups with at least as many rows as in ``compare_model``, counting failures in ``row_count_delta``."""
    return lambda df: reconcile.compare_row_counts(
        df, compare_model, group_by_columns
    ).filter("row_count_delta > 0")


@kind()
def expect_table_columns_to_match_set(_: Scope, column_list: Sequence[str]) -> Rule:
    """Flag missing or unexpected column names, ignoring case."""
    return lambda df: reconcile.find_column_drift(df, column_list)
