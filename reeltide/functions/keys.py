"""Hash-based surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

from reeltide.functions.columns import ColumnLike, as_column

# Placeholder for null fields. Do not change: keys already stored in warehouses were hashed with this exact string.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(fields: Sequence[ColumnLike], null_as: str = NULL_MARKER) -> Column:
    """Return the MD5 of the fields cast to strings and joined by ``-``.

    With ``null_as=''``, nulls and empty strings produce the same key.
    """
    if isinstance(fields, (str, Column)) or not fields:
        raise ValueError("expected a non-empty list of fields")
    string_fields = (
        coalesce(as_column(field).cast("string"), lit(null_as)) for field in fields
    )
    return md5(concat_ws("-", *string_fields))
