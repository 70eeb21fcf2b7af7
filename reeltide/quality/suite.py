"""Declarative data quality checks that evaluate to pass, warn or error."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

SEVERITIES = ("warn", "error")
COUNT = "count(*)"
OUTCOME_COLUMNS = "check_name string, failures bigint, should_warn boolean, should_error boolean, status string"

Rule = Column | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, eq=False)
class Check:
    """A named data quality rule on a single relation.

    ``rule`` is a predicate that every row should satisfy, or a function that returns the relation's failing records.
    ``where`` filters the relation first. ``fail_calc`` is any SQL aggregate over the failing records and gives the
    failure count, which is 0 if there are none. ``warn_if`` and ``error_if`` are SQL comparisons on that count. A check
    with severity ``warn`` never has status ``error``. Fractional counts are compared as is and rounded up in the output.
    """

    name: str
    relation: str
    rule: Rule
    where: str = "true"
    fail_calc: str = COUNT
    warn_if: str = "!= 0"
    error_if: str = "!= 0"
    severity: str = "error"

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"unknown severity {self.severity!r}; use one of {SEVERITIES}"
            )

    @property
    def judges_rows(self) -> bool:
        """Whether the rule is a row-level predicate."""
        return isinstance(self.rule, Column)

    def findings(self, relations: Mapping[str, DataFrame]) -> DataFrame:
        """Return the rows, values or groups that fail this check."""
        df = relations[self.relation].filter(self.where)
        return df.filter(~self.rule) if self.judges_rows else self.rule(df)


def _can_share_scan(check: Check) -> bool:
    return check.judges_rows and check.fail_calc == COUNT


def _failure_count_expr(check: Check) -> Column:
    """Build the failure count aggregate: over the whole relation for a shared scan, else over the failing records."""
    if _can_share_scan(check):
        return count(when(expr(check.where) & ~check.rule, 1))
    return coalesce(when(count("*") > 0, expr(check.fail_calc)), lit(0))


def _evaluate_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    def build_outcome(check: Check, count_col: str) -> Column:
        should_warn = expr(f"{count_col} {check.warn_if}")
        should_error = expr(f"{count_col} {check.error_if}")
        status = (
            when(should_error & lit(check.severity == "error"), "error")
            .when(should_warn, "warn")
            .otherwise("pass")
        )
        return struct(
            lit(check.name).alias("check_name"),
            ceil(count_col).cast("bigint").alias("failures"),
            should_warn.alias("should_warn"),
            should_error.alias("should_error"),
            status.alias("status"),
        )

    totals = df.agg(
        *(
            _failure_count_expr(check).alias(f"failures_{index}")
            for index, check in enumerate(checks)
        )
    )
    return totals.select(inline(array(*map(build_outcome, checks, totals.columns))))


def run_checks(
    checks: Sequence[Check], relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per check: ``check_name, failures, should_warn, should_error, status``.

    Failures are reported rather than raised, so a failing check does not stop the others. Row-level checks that use
    the default ``fail_calc`` share one scan per relation.
    """
    row_checks: dict[str, list[Check]] = {}
    outcomes = []
    for check in checks:
        if _can_share_scan(check):
            row_checks.setdefault(check.relation, []).append(check)
        else:
            outcomes.append(_evaluate_checks(check.findings(relations), [check]))
    outcomes += [
        _evaluate_checks(relations[relation], batch)
        for relation, batch in row_checks.items()
    ]
    return reduce(DataFrame.union, outcomes)


def has_errors(outcomes: DataFrame) -> bool:
    """Return whether any outcome of :func:`run_checks` has status ``error``."""
    return not outcomes.filter(col("status") == "error").isEmpty()
