"""Read and write small, user-editable YAML files. Without PyYAML, only JSON (a subset of YAML) is supported."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from reeltide.runtime.files import read_file, write_file

try:
    import yaml
except ImportError:
    yaml = None


def parse_yaml(content: bytes) -> dict:
    """Parse YAML into strings, lists and dicts only, so unquoted scalars such as ``No`` or ``010`` are not coerced."""
    text = content.decode("utf-8-sig")
    return (yaml.load(text, yaml.BaseLoader) if yaml else json.loads(text)) or {}


def read_yaml(spark: SparkSession, path: str) -> dict:
    """Read a file from any file system available to the session and parse it with :func:`parse_yaml`."""
    return parse_yaml(read_file(spark, str(path)))


def write_yaml(spark: SparkSession, path: str, content: dict) -> None:
    """Write ``content`` to a new YAML file."""
    text = (
        yaml.safe_dump(content, sort_keys=False)
        if yaml
        else json.dumps(content, indent=2, ensure_ascii=False)
    )
    write_file(spark, str(path), text.encode())
