"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from reeltide.sources.dataset import SCHEMAS


def jan(day: int, hour: float = 0) -> datetime:
    """Return the UTC timestamp for a day and hour, where day 1 is 1 January 2024."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day - 1, hours=hour)


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Build a DataFrame with the named input table's schema from tuples or dicts. Dicts may omit columns."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS[name]), SCHEMAS[name])


def make_document_row(
    doc_id: int, video_id: str, fetched_at: datetime | None = None, **payload: object
) -> tuple:
    """Build a row for the document table."""
    return (
        doc_id,
        "youtube",
        video_id,
        fetched_at or jan(30),
        json.dumps({"id": video_id, **payload}),
    )


def make_video_record(
    fetch_id: int, title: str | None, description: str | None = None, **snippet: object
) -> dict:
    """Build an API video record whose video id is derived from ``fetch_id``."""
    text_fields = {"title": title, "description": description}
    fetch_metadata = {
        "fetch_id": fetch_id,
        "run_id": 1,
        "video_id": f"v{fetch_id}",
        "fetched_at": jan(2),
    }
    return fetch_metadata | {"snippet": text_fields | snippet}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*args: object, **kwargs: object) -> None:
    """Raise :class:`Stopped`. Patch a step with this to simulate the job being killed there."""
    raise Stopped


@contextmanager
def stop_at_statement(
    monkeypatch: pytest.MonkeyPatch, words: str, after: int = 0
) -> Iterator[None]:
    """Inject and expect :class:`Stopped` at a SQL statement matching the regex ``words``, once ``after`` matches have run."""
    original_sql = SparkSession.sql
    match_counter = count()

    def run_or_stop(
        session: SparkSession, statement: str, **kwargs: object
    ) -> DataFrame:
        if re.search(words, statement) and next(match_counter) >= after:
            stop()
        return original_sql(session, statement, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SparkSession, "sql", run_or_stop)
        yield


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _arrow_to_tuples(arrow_table: pa.Table) -> list[tuple]:
    def normalize_timezone(value: object) -> object:
        return (
            value.astimezone(UTC)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    return [
        tuple(map(normalize_timezone, row))
        for row in zip(
            *(column.to_pylist() for column in arrow_table.columns), strict=True
        )
    ]


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return value is not None, (
            repr(value) if isinstance(value, (list, dict)) else value
        )

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def collect_rows(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    return _sort_rows(
        _arrow_to_tuples((df.select(*columns) if columns else df).toArrow())
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, inputs: list
) -> list:
    """Evaluate an expression for each input row, preserving input order."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = spark.createDataFrame(make_arrow_table(rows, schema), schema)
    return [
        row[0] for row in _arrow_to_tuples(df.select(expression.alias("it")).toArrow())
    ]


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run DuckDB SQL over the Parquet input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql: str, data_dir: Path) -> list[tuple]:
    """Return the result of :func:`run_sql` in the same format as :func:`collect_rows`."""
    return _sort_rows(_arrow_to_tuples(run_sql(sql, data_dir)))


def _alike(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the SQL result, ignoring row order."""
    expected = run_sql(sql, data_dir)
    assert result_df.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    actual_rows = collect_rows(result_df)
    expected_rows = _sort_rows(_arrow_to_tuples(expected))
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row == expected_row or all(
            map(_alike, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def parametrize_with_sql(
    queries: ModuleType, statements: ModuleType
) -> pytest.MarkDecorator:
    """Parametrize a test with each ``query`` defined in a module and the ``sql`` constant of the same name in upper case."""
    names = [
        name
        for name in vars(queries)
        if name.islower() and hasattr(statements, name.upper())
    ]
    defined_names = [
        name for name in names if getattr(queries, name).__module__ == queries.__name__
    ]
    cases = [
        (getattr(queries, name), getattr(statements, name.upper()))
        for name in defined_names
    ]
    return pytest.mark.parametrize(("query", "sql"), cases, ids=defined_names)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
