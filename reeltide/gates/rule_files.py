"""Read and write gate rules as two hand-editable YAML files.

The topics file maps list names to their entries. The categories file maps IDs to names under the key ``categories``.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import SparkSession

from reeltide.gates.rules import LIST_NAMES, GateRules
from reeltide.runtime.files import path_exists
from reeltide.sources.yaml_files import read_yaml, write_yaml

log = logging.getLogger(__name__)


def _read_rule_file(spark: SparkSession, path: str) -> dict:
    if not path_exists(spark, str(path)):
        log.warning("there is no rule file at %s", path)
        return {}
    return read_yaml(spark, path)


def with_topics_file(rules: GateRules, spark: SparkSession, path: str) -> GateRules:
    """Return ``rules`` with all lists reloaded from a topics file. Other keys are ignored; a missing file is empty."""
    config = _read_rule_file(spark, path)
    return GateRules(rules.categories, rules.topics).with_lists(
        **{name: config.get(name) for name in LIST_NAMES}
    )


def with_categories_file(rules: GateRules, spark: SparkSession, path: str) -> GateRules:
    """Return ``rules`` with category names loaded from a categories file. A missing file is treated as empty."""
    return replace(
        rules, categories=_read_rule_file(spark, path).get("categories") or {}
    )


def write_rule_files(
    rules: GateRules, spark: SparkSession, topics_path: str, categories_path: str
) -> None:
    """Export the lists and the category names to two new files."""
    write_yaml(
        spark, topics_path, {name: list(getattr(rules, name)) for name in LIST_NAMES}
    )
    write_yaml(spark, categories_path, {"categories": dict(rules.categories)})
