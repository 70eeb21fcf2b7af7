"""Union DataFrames and tables with different schemas."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField

from reeltide.functions.columns import top_level


def union_by_name(
    relations: Mapping[str, DataFrame],
    include: Collection[str] = (),
    exclude: Collection[str] = (),
    types: Mapping[str, str] | None = None,
    where: Column | str | None = None,
    source_column: str | None = "source_relation",
) -> DataFrame:
    """Union named relations into one DataFrame with the superset of their columns.

    Columns are matched by name, case-insensitively. Each keeps the position, casing and type of its first occurrence,
    unless ``types`` overrides the type. Missing columns are filled with nulls. Use either ``include`` or ``exclude``
    to select columns. ``where`` filters each relation before the union, and ``source_column`` holds the name of each
    row's source relation (pass None to omit it).
    """
    if not relations:
        raise ValueError("there is no relation to stack")
    if include and exclude:
        raise ValueError(
            "give either columns to include or columns to exclude, not both"
        )
    listed_columns = {name.lower() for name in (*include, *exclude)}
    type_overrides = {
        name.lower(): data_type for name, data_type in (types or {}).items()
    }
    target_fields: dict[str, StructField] = {}
    for df in relations.values():
        for field in df.schema:
            if (field.name.lower() in listed_columns) == bool(include):
                target_fields.setdefault(field.name.lower(), field)
    if not target_fields:
        raise ValueError("no column is left to stack")

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        columns_by_name = {column.lower(): top_level(column) for column in df.columns}
        source_exprs = [lit(name).alias(source_column)] if source_column else []
        column_exprs = [
            columns_by_name.get(key, lit(None))
            .cast(type_overrides.get(key, field.dataType))
            .alias(field.name)
            for key, field in target_fields.items()
        ]
        return (df if where is None else df.filter(where)).select(
            *source_exprs, *column_exprs
        )

    return reduce(
        DataFrame.union, (align_schema(name, df) for name, df in relations.items())
    )


def _matches_ilike(name: str, pattern: str) -> bool:
    regex = "".join(
        {"%": ".*", "_": "."}.get(char) or re.escape(char) for char in pattern
    )
    return re.fullmatch(regex, name, re.IGNORECASE) is not None


def find_tables(
    spark: SparkSession, database_like: str, table_like: str, exclude_like: str = ""
) -> list[str]:
    """Return the sorted, qualified names of the catalog tables and views that match the patterns.

    Patterns use SQL ``ILIKE`` syntax: ``%`` matches any string and ``_`` any single character. Use ``prefix%`` to
    match a prefix.
    """
    databases = [
        database.name
        for database in spark.catalog.listDatabases()
        if _matches_ilike(database.name, database_like)
    ]
    return sorted(
        f"{database}.{table.name}"
        for database in databases
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
        and _matches_ilike(table.name, table_like)
        and not _matches_ilike(table.name, exclude_like)
    )


def union_tables(
    spark: SparkSession,
    database_like: str,
    table_like: str,
    exclude_like: str = "",
    **options: object,
) -> DataFrame:
    """Union the tables matched by :func:`find_tables`, passing ``options`` to :func:`union_by_name`."""
    table_names = find_tables(spark, database_like, table_like, exclude_like)
    return union_by_name({name: spark.table(name) for name in table_names}, **options)
