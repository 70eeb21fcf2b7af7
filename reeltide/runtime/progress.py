"""Job progress tracking, so that a restart skips completed steps."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from reeltide.runtime.files import path_exists, read_file, write_file_atomically


class ProgressTracker:
    """Records each completed step as a small marker file in a job-specific folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def once[T: (int, None)](self, step: str, action: Callable[[], T]) -> T:
        """Run the action unless the step has completed, and return its stored result. Interrupted steps are rerun."""
        marker_path = f"{self._folder}/{step}.json"
        if not path_exists(self._spark, marker_path):
            write_file_atomically(
                self._spark, marker_path, json.dumps(action()).encode()
            )
        return json.loads(read_file(self._spark, marker_path))
