"""Helpers for composing column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, reduce, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_json, lit, struct, transform

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(column) if isinstance(column, str) else column


def top_level(name: str) -> Column:
    """Reference a top-level column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def quoted(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return a true literal if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def as_comparable_struct(columns: Iterable[ColumnLike]) -> Column:
    """Pack columns into a struct for null-safe, field-by-field comparison. Nulls sort first."""
    return struct(
        *(as_column(column).alias(f"c{index}") for index, column in enumerate(columns))
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Encode nested Python lists and dicts as a single literal, so the query plan does not grow with their size."""
    return from_json(lit(json.dumps(value)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` references it."""
    return transform(array(value), func)[0]


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    Predicate pushdown through a plain projection inlines the projected expression into the filter, once per reference.
    Generator output cannot be inlined that way. Filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expression)))


def built_once[T](build: Callable[[], T]) -> Callable[[], T]:
    """Cache the expressions returned by ``build`` for the lifetime of the active SparkContext.

    Every operator in an expression costs a Py4J call. The mart has hundreds, which take longer to build than a small
    job takes to run.
    """
    cached_build = lru_cache(maxsize=1)(lambda _context: build())
    return wraps(build)(lambda: cached_build(SparkSession.active().sparkContext))


class DerivedColumns:
    """Registry of derived columns, each defined by a tuple of a builder function and its input column names.

    Declaring the inputs enables column pruning: a job parses only the fields that its requested columns depend on.
    """

    def __init__(self, definitions: Mapping[str, tuple]):
        self._inputs = {name: inputs for name, (_, *inputs) in definitions.items()}
        self._columns = built_once(
            lambda: {
                name: builder(*map(col, inputs))
                for name, (builder, *inputs) in definitions.items()
            }
        )

    def inputs_for(self, output_columns: Iterable[str]) -> list[str]:
        """Return the distinct inputs required for ``output_columns``. A non-derived column is its own input."""
        return list(
            dict.fromkeys(
                input_name
                for name in output_columns
                for input_name in self._inputs.get(name, [name])
            )
        )

    def add_to(self, df: DataFrame, output_columns: Iterable[str]) -> DataFrame:
        """Add the derived columns named in ``output_columns``, skipping names that have no definition."""
        columns = self._columns()
        return df.withColumns(
            {name: columns[name] for name in output_columns if name in columns}
        )
