"""As-of join: match each row to the latest history row at or before a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reeltide.functions.columns import ColumnLike, as_column
from reeltide.operators.windows import SlicedWindow


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: ColumnLike,
    history_time: ColumnLike,
    tiebreak: str,
    value: ColumnLike,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the key's latest non-null ``value`` in ``history`` at or before each row's ``at``.

    ``tiebreak`` is a unique column present on both sides; the greatest value wins among history rows with the same
    timestamp. Both sides are unioned into one timeline and the values are forward-filled. This keeps the work linear,
    whereas a range join would pair each row with all earlier history, and lets one key's timeline span many tasks.
    """
    history_rows = history.select(
        *keys,
        as_column(history_time).alias("_time"),
        lit(False).alias("_asks"),
        tiebreak,
        as_column(value).alias("_value"),
    ).filter(col("_time").isNotNull())
    probe_rows = df.withColumns({"_time": as_column(at), "_asks": lit(True)})
    timeline = probe_rows.unionByName(history_rows, allowMissingColumns=True)
    forward_filled = SlicedWindow(
        timeline, keys, ["_time", "_asks", tiebreak]
    ).previous(timeline, "_value", name)
    return forward_filled.filter("_asks").drop("_time", "_asks", "_value")
