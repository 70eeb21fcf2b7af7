"""Schema-driven operators for selecting, renaming, pivoting and unpivoting columns."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import StringType

from reeltide.functions.columns import ColumnLike, as_column, top_level
from reeltide.functions.text import null_if_empty, slugify_name


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names not in ``excluded`` (case-insensitive), in schema order. Unknown names are ignored."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def select_except(
    df: DataFrame, excluded: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns except ``excluded``, adding ``prefix`` and ``suffix`` to each name."""
    return df.select(
        *(
            top_level(name).alias(f"{prefix}{name}{suffix}")
            for name in columns_except(df, excluded)
        )
    )


def group_by_first(df: DataFrame, n_columns: int) -> GroupedData:
    """Group by the first ``n_columns`` columns."""
    if not 0 <= n_columns <= len(df.columns):
        raise ValueError(f"cannot group by {n_columns} of {len(df.columns)} columns")
    return df.groupBy(*map(top_level, df.columns[:n_columns]))


def empty_strings_as_null(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace ``''`` with null in all string columns, or only in those listed in ``columns``."""
    selected_cols = set(df.columns if columns is None else columns)
    string_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name in selected_cols
    ]
    return df.withColumns(
        {name: null_if_empty(top_level(name)) for name in string_cols}
    )


def pivot_cells(
    column: ColumnLike,
    values: Iterable[object],
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, object], Column] = operator.eq,
    prefix: str = "",
    suffix: str = "",
    cell: Column | object = 1,
    default: Column | object = 0,
    format_name: Callable[[str], str] = slugify_name,
) -> list[Column]:
    """Build one aggregate expression per pivot value, for use in ``groupBy(...).agg(*cells)``.

    Each expression aggregates ``cell`` where ``compare(column, value)`` is true and ``default`` elsewhere.
    Unlike ``GroupedData.pivot``, this accepts any comparison, fills cells with no matching rows, and lets several
    pivots share one aggregation.
    """
    return [
        aggregate(
            when(compare(as_column(column), value), cell).otherwise(default)
        ).alias(f"{prefix}{format_name(str(value))}{suffix}")
        for value in values
    ]


def unpivot(
    df: DataFrame,
    keep: Iterable[str] = (),
    remove: Iterable[str] = (),
    name_column: str = "field_name",
    value_column: str = "value",
    value_type: str = "string",
) -> DataFrame:
    """Unpivot every column not in ``keep`` or ``remove`` into name/value rows. Rows with null values are retained."""
    projected = select_except(df, remove)
    unpivot_cols = columns_except(projected, keep)
    id_cols = [
        top_level(name) for name in projected.columns if name not in unpivot_cols
    ]
    if not unpivot_cols:
        raise ValueError("no column is left to unpivot")
    with_common_type = projected.withColumns(
        {name: top_level(name).cast(value_type) for name in unpivot_cols}
    )
    return with_common_type.unpivot(
        id_cols, [top_level(name) for name in unpivot_cols], name_column, value_column
    )
