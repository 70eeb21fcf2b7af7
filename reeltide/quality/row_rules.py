"""Row-level data quality rules.

A rule is a predicate, so any boolean column can be used as one. A row fails only when its rule evaluates to false: null
passes, as in a SQL CHECK constraint.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, when

from reeltide.functions.columns import ColumnLike, all_of, as_column


def not_null(column: ColumnLike) -> Column:
    """Check that the value is not null."""
    return as_column(column).isNotNull()


def equals(actual: ColumnLike, expected: ColumnLike) -> Column:
    """Check that ``actual`` equals ``expected``."""
    return as_column(actual) == as_column(expected)


def in_range(
    column: ColumnLike, low: object = None, high: object = None, inclusive: bool = True
) -> Column:
    """Check that the value is within the bounds. Each bound is optional and may be a literal or a column."""
    value = as_column(column)
    lower_conditions = (
        [] if low is None else [value >= low if inclusive else value > low]
    )
    upper_conditions = (
        [] if high is None else [value <= high if inclusive else value < high]
    )
    return all_of(lower_conditions + upper_conditions)


def not_empty(column: ColumnLike, trim: bool = True) -> Column:
    """Check that the string is not empty, trimming spaces first if ``trim`` is set."""
    return (F.trim(column) if trim else as_column(column)) != ""


def find_violations(
    df: DataFrame,
    rules: Mapping[str, Column],
    value_columns: Mapping[str, ColumnLike] | None = None,
) -> DataFrame:
    """Return each row once per violated rule, with the rule's name in ``check_name``, using a single scan.

    ``value_columns`` maps each rule name to the column to report as ``checked_value``.
    """
    failed_checks = array(*(when(~rule, name) for name, rule in rules.items()))
    violations_df = (
        df.filter(~all_of(rules.values()))
        .withColumn("check_name", explode(failed_checks))
        .dropna(subset="check_name")
    )
    if not value_columns:
        return violations_df
    values = (
        when(col("check_name") == name, as_column(column))
        for name, column in value_columns.items()
    )
    return violations_df.withColumn("checked_value", coalesce(*values))
