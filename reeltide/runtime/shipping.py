"""Makes the library importable in the Python workers of executors on which it is not installed."""

from __future__ import annotations

import importlib.util
import io
import zipfile
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from reeltide.runtime.files import glob_paths, write_file
from reeltide.runtime.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source files to the executors once per application, unless already installed."""
    _ship_to_application(spark.sparkContext.applicationId)


@lru_cache(maxsize=1)
def _ship_to_application(_application: str) -> None:
    if not _PACKAGE_DIR.is_dir():
        return  # Running from an archive, which spark-submit has already distributed.
    spark = SparkSession.active()
    buffer = io.BytesIO()
    package_name = _PACKAGE_DIR.name
    is_installed = arrow_udf(
        lambda _: pa.array([importlib.util.find_spec(package_name) is not None]),
        "boolean",
    )
    if spark.range(1, numPartitions=1).select(is_installed("id")).collect()[0][0]:
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_file.read_bytes(),
            )
    archive_path = f"{new_scratch_path(spark, 'library')}.zip"
    write_file(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(glob_paths(spark, archive_path)[0])
