"""Built-in check suites and the raw, staging and mart relations they validate."""

from __future__ import annotations

from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame

from reeltide.mart.build import (
    MART_COLUMNS,
    build_mart_from_staging,
    required_staging_columns,
)
from reeltide.mart.staging import STAGING_COLUMNS, staged_videos
from reeltide.quality.check_files import CheckSuite
from reeltide.runtime.scratch import materialize
from reeltide.runtime.sizing import count_unless_tiny
from reeltide.sources.dataset import filter_videos
from reeltide.sources.yaml_files import parse_yaml


def standard_suite(with_monitoring: bool = False) -> CheckSuite:
    """Load the thirteen checks in ``checks/standard.yml`` and, optionally, the five in ``checks/monitoring.yml``."""
    names = ["standard", "monitoring"] if with_monitoring else ["standard"]
    return CheckSuite(
        parse_yaml((resources.files(__package__) / f"checks/{name}.yml").read_bytes())
        for name in names
    )


def prepare_check_relations(
    suite: CheckSuite, raw_df: DataFrame, mart_df: DataFrame | None, now: datetime
) -> dict[str, DataFrame]:
    """Return ``raw``, ``staging`` and ``mart`` with the columns a suite needs, building the mart if none is given.

    Staging is materialized so payloads are parsed only once, regardless of how many checks read them.
    """
    staging_cols = suite.needed_columns("staging", STAGING_COLUMNS)
    mart_cols = suite.needed_columns("mart", MART_COLUMNS) if mart_df is None else []
    required_cols = list(
        dict.fromkeys([*staging_cols, *required_staging_columns(mart_cols)])
    )
    staging_df = materialize(
        staged_videos(raw_df, now, required_cols), "checked-staging"
    )
    if mart_df is None:
        mart_df = materialize(
            build_mart_from_staging(
                staging_df, now, count_unless_tiny(filter_videos(raw_df)), mart_cols
            ),
            "checked-mart",
        )
    return {"raw": raw_df, "staging": staging_df.select(*staging_cols), "mart": mart_df}
