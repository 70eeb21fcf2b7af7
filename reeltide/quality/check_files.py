"""Data quality checks defined in YAML, so they can be added or updated without code changes.

A file lists ``models``, ``seeds`` and the ``tables`` under ``sources``. Each relation and each of its ``columns`` may
define ``tests``, given as a check kind (:mod:`reeltide.quality.kinds`) with optional arguments. Every check accepts
:data:`OPTIONS`, either with its arguments or under ``config``. A source table with a ``loaded_at_field`` may also
define ``freshness`` thresholds. Other keys, such as descriptions, are documentation only.
"""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from reeltide.quality.kinds import CHECK_KINDS, Scope
from reeltide.quality.suite import OUTCOME_COLUMNS, Check, has_errors, run_checks
from reeltide.sources.dataset import create_empty_df
from reeltide.sources.yaml_files import read_yaml

log = logging.getLogger(__name__)

OPTIONS = ("where", "severity", "warn_if", "error_if", "fail_calc")

# Check kinds that may read columns without naming them explicitly.
_TABLE_LEVEL_KINDS = ("equality", "expect_table_columns_to_match_set")
_NULL_VALUES = (None, "", "null", "~")
# Relations may also be referenced as ref('name') or source('group', 'name').
_REFERENCE_PATTERN = re.compile(r"""(?:ref|source)\(.*['"]([^'"]+)['"]\s*\)""")


class CheckDefinition(NamedTuple):
    """A check parsed from YAML. Column-level checks receive their column as the ``column_name`` argument."""

    relation: str
    kind: str
    arguments: Mapping[str, object]
    options: Mapping[str, str]


class CheckReport(NamedTuple):
    """The ``outcomes`` of executed checks, and error messages by check name for those that could not run."""

    outcomes: DataFrame
    problems: dict[str, str]

    @property
    def failed(self) -> bool:
        """Whether any check reported an error or could not run. Warnings are ignored."""
        return bool(self.problems) or has_errors(self.outcomes)


def _drop_null_settings(settings: Mapping | str | None) -> dict:
    """Drop empty or null values, which check files use to disable a setting."""
    return (
        {}
        if settings in _NULL_VALUES
        else {
            key: value for key, value in settings.items() if value not in _NULL_VALUES
        }
    )


def _parse_test(
    test: str | Mapping, relation: str, column: str | None
) -> Iterator[tuple[str, CheckDefinition]]:
    """Yield a test's name and definition unless it is disabled. Any package prefix on its kind is ignored."""
    (qualified_kind, test_args), *sibling_items = (
        test.items() if isinstance(test, Mapping) else [(test, {})]
    )
    arguments = (
        ({"column_name": column} if column else {})
        | _drop_null_settings(test_args)
        | _drop_null_settings(dict(sibling_items))
    )
    for nested_key in ("arguments", "config"):
        arguments |= _drop_null_settings(arguments.pop(nested_key, None))
    for metadata_key in ("description", "tags", "meta"):
        arguments.pop(metadata_key, None)
    kind = qualified_kind.rpartition(".")[2]
    target_column = arguments.get("column_name") or arguments.get("field")
    name = arguments.pop("name", None) or ".".join(
        filter(None, (relation, target_column, kind))
    )
    options = {
        option: arguments.pop(option) for option in OPTIONS if option in arguments
    }
    if arguments.pop("enabled", "true").lower() != "false":
        yield name, CheckDefinition(relation, kind, arguments, options)


def _freshness_tests(table: Mapping) -> Iterator[dict]:
    for severity in ("warn", "error"):
        if threshold := _drop_null_settings(table.get("freshness")).get(
            f"{severity}_after"
        ):
            args = {
                "field": table["loaded_at_field"],
                "datepart": threshold["period"],
                "interval": threshold["count"],
            }
            yield {
                "recency": args,
                "name": f"{table['name']}.freshness.{severity}_after",
                "severity": severity,
            }


def _parse_check_definitions(
    document: Mapping,
) -> Iterator[tuple[str, CheckDefinition]]:
    def get_entries(parent: Mapping, *keys: str) -> list:
        return [
            entry for key in keys for entry in _drop_null_settings(parent).get(key, ())
        ]

    source_tables = [
        {key: source[key] for key in ("freshness", "loaded_at_field") if key in source}
        | table
        for source in get_entries(document, "sources")
        for table in get_entries(source, "tables")
    ]
    for table in source_tables + get_entries(document, "models", "seeds"):
        for test in (
            *get_entries(table, "tests", "data_tests"),
            *_freshness_tests(table),
        ):
            yield from _parse_test(test, table["name"], None)
        for column in get_entries(table, "columns"):
            for test in get_entries(column, "tests", "data_tests"):
                yield from _parse_test(test, table["name"], column["name"])


def _resolve_relation(
    spark: SparkSession, relations: Mapping[str, DataFrame], reference: str
) -> DataFrame:
    name = match[1] if (match := _REFERENCE_PATTERN.search(reference)) else reference
    if name in relations:
        return relations[name]
    if not spark.catalog.tableExists(name):
        raise LookupError(f"unknown relation {name!r}")
    return spark.table(name)


def _words(declared: object) -> set[str]:
    """Recursively extract lowercase word tokens from check definitions."""
    if isinstance(declared, str):
        return set(re.findall(r"\w+", declared.lower()))
    return set().union(
        *map(_words, declared.values() if isinstance(declared, Mapping) else declared)
    )


def _error_summary(error: Exception) -> str:
    return str(error).strip().partition("\n")[0]


class CheckSuite:
    """Checks loaded from parsed YAML files. Each check's ``name`` defaults to ``relation.column.kind``.

    Duplicate names get the suffixes ``_2``, ``_3`` and so on.
    """

    def __init__(self, documents: Iterable[Mapping]):
        self.declarations: dict[str, CheckDefinition] = {}
        name_counts: Counter[str] = Counter()
        for file_number, document in enumerate(documents, 1):
            try:
                for name, definition in _parse_check_definitions(document):
                    name_counts[name] += 1
                    self.declarations[
                        (
                            name
                            if name_counts[name] == 1
                            else f"{name}_{name_counts[name]}"
                        )
                    ] = definition
            except (AttributeError, KeyError, TypeError, ValueError) as error:
                raise ValueError(
                    f"check file {file_number} is not laid out as relations, columns and tests"
                ) from error

    @classmethod
    def read(cls, spark: SparkSession, paths: Iterable[str]) -> CheckSuite:
        """Load a suite from YAML files on any file system."""
        return cls(read_yaml(spark, path) for path in paths)

    def mentioned(self, names: Iterable[str]) -> list[str]:
        """Return the names that appear as tokens in any check. Relations that do not appear are not needed."""
        tokens = _words(self.declarations)
        return [name for name in names if name.lower() in tokens]

    def needed_columns(self, relation: str, columns: Sequence[str]) -> list[str]:
        """Return the columns of a relation that may be read by its own checks or by checks that compare against it."""
        related_checks = [
            definition
            for definition in self.declarations.values()
            if relation in _words(definition)
        ]
        if any(definition.kind in _TABLE_LEVEL_KINDS for definition in related_checks):
            return list(columns)
        tokens = _words(related_checks)
        return [name for name in columns if name.lower() in tokens] or list(columns[:1])

    def check(
        self, name: str, relations: Mapping[str, DataFrame], now: datetime
    ) -> tuple[Check, DataFrame]:
        """Build a check and return it with its input DataFrame, resolved from ``relations`` or else the catalog."""
        relation, kind, arguments, options = self.declarations[name]
        if kind not in CHECK_KINDS:
            raise LookupError(f"unknown kind of check {kind!r}")
        resolve = partial(_resolve_relation, SparkSession.active(), relations)
        df = resolve(relation)
        rule = CHECK_KINDS[kind].rule(Scope(df, resolve, now), arguments)
        check_options = {
            "fail_calc": CHECK_KINDS[kind].fail_calc,
            **options,
            "severity": options.get("severity", "error").lower(),
        }
        return Check(name, relation, rule, **check_options), df

    def findings(
        self, name: str, relations: Mapping[str, DataFrame], now: datetime
    ) -> DataFrame:
        """Return the rows, values or groups that fail the named check."""
        check, df = self.check(name, relations, now)
        return check.findings({check.relation: df})

    def run(self, relations: Mapping[str, DataFrame], now: datetime) -> CheckReport:
        """Run all checks, continuing past any that fail or cannot execute.

        Checks run as a single query, with one shared scan per relation for row-level checks. If the query raises an
        error, the batch is bisected recursively to isolate the checks that caused it.
        """
        spark = SparkSession.active()
        checks = []
        resolved_relations = {}
        execution_errors = {}
        for name in self.declarations:
            try:
                check, resolved_relations[self.declarations[name].relation] = (
                    self.check(name, relations, now)
                )
                checks.append(check)
            except (LookupError, TypeError, ValueError, PySparkException) as error:
                execution_errors[name] = _error_summary(error)

        def run_batch(batch: Sequence[Check]) -> list[pa.Table]:
            try:
                return (
                    [run_checks(batch, resolved_relations).toArrow()] if batch else []
                )
            except (ValueError, PySparkException, Py4JJavaError) as error:
                if len(batch) > 1:
                    return run_batch(batch[: len(batch) // 2]) + run_batch(
                        batch[len(batch) // 2 :]
                    )
                execution_errors[batch[0].name] = _error_summary(error)
                return []

        results = run_batch(checks)
        for name, reason in execution_errors.items():
            log.error("the check %s could not run: %s", name, reason)
        if not results:
            return CheckReport(
                create_empty_df(spark, OUTCOME_COLUMNS), execution_errors
            )
        return CheckReport(
            spark.createDataFrame(pa.concat_tables(results, promote_options="default")),
            execution_errors,
        )
