"""Storage for job outputs: four Spark catalog schemas and a file-based data lake under one root directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract

from reeltide.functions.times import utc_date
from reeltide.mart.build import FEATURE_LAYOUT
from reeltide.plans.ingest import RunLog
from reeltide.runtime.files import glob_paths, path_exists
from reeltide.runtime.scratch import new_scratch_path
from reeltide.runtime.sizing import choose_bucket_count
from reeltide.sources.catalog import Database, PartitionLayout, Table
from reeltide.sources.dataset import SCHEMAS, load, create_empty_df, table_path

_KEY_DATE_PATTERN = r"/dt=(\d{4}-\d\d-\d\d)/"


def reading_layout() -> PartitionLayout:
    """Partition by source and UTC fetch date."""
    return PartitionLayout(["source"], {"dt": utc_date("fetched_at")})


def document_layout(n_buckets: int = 1) -> PartitionLayout:
    """Partition by source and UTC fetch date, and bucket by ID so detecting new IDs never shuffles existing rows."""
    return PartitionLayout(
        ["source"], {"dt": utc_date("fetched_at")}, "external_id", n_buckets
    )


def object_layout() -> PartitionLayout:
    """Partition by the date in the object key, so archiving an object is a single write within one partition."""
    key_date = nullif(regexp_extract("object_key", _KEY_DATE_PATTERN, 1), lit(""))
    return PartitionLayout(derived={"dt": coalesce(key_date, lit("undated"))})


class Warehouse:
    """Tables and a data lake under ``root``, which defaults to a new path in the shared scratch directory.

    With a ``name`` such as ``videos``, the schemas are ``videos_raw``, ``videos_staging``, ``videos_marts`` and
    ``videos_ops``. Each raw table is seeded on first use from its input in ``data_dir``, if present.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str | None = None,
        name: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.root = str(root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self.lake_root = f"{self.root}/lake"
        self.name = Database(spark, self.root, name).name
        self.raw, self.staging, self.marts, self.ops = (
            Database(spark, f"{self.root}/{layer}", f"{self.name}_{layer}")
            for layer in ("raw", "staging", "marts", "ops")
        )
        self.mart = self.marts.table("engagement")
        self.features = self.marts.table("features", FEATURE_LAYOUT)
        self.quarantine = self.ops.table("quarantined_documents")
        self.runs = RunLog(
            self.ops.table("ingest_runs"), self.ops.table("ingested_videos")
        )
        self.ingested_runs = self.ops.table("ingested_runs")
        self.check_outcomes = self.ops.table(
            "check_outcomes", PartitionLayout(derived={"dt": utc_date("checked_at")})
        )
        self.publications = self.ops.table("publications")

    def has_input(self, name: str) -> bool:
        """Return whether the input table exists in the data directory."""
        return path_exists(self.spark, table_path(self.data_dir, name))

    def input(self, name: str) -> DataFrame:
        """Load an input table from the data directory."""
        return load(self.spark, self.data_dir, name)

    def table(self, name: str) -> Table:
        """Return an output table in the marts schema."""
        return self.marts.table(name)

    @cached_property
    def documents(self) -> Table:
        """The document table, which holds the first stored copy of each video or post."""
        seed_df = self._given("raw_content")
        return self.raw.table(
            "documents", document_layout(choose_bucket_count(seed_df)), seed_df
        )

    @cached_property
    def snapshots(self) -> Table:
        """The ``readings`` table of metric snapshots."""
        return self.raw.table(
            "readings", reading_layout(), self._given("raw_metrics_snapshots")
        )

    @cached_property
    def lake_objects(self) -> Table:
        """The collectors' object store, with one row per object."""
        return self.raw.table(
            "lake_objects", object_layout(), self._given("lake_objects")
        )

    def register_tables(self) -> list[Table]:
        """Return the job tables that exist, registering them if the catalog has no metastore."""
        data_tables = (
            self.documents,
            self.snapshots,
            self.lake_objects,
            self.mart,
            self.features,
        )
        ops_tables = (
            self.quarantine,
            *self.runs,
            self.ingested_runs,
            self.check_outcomes,
            self.publications,
        )
        return [table for table in data_tables + ops_tables if table.exists()]

    def obsolete_folders(self) -> list[str]:
        """List table and lake directories superseded by later writes. Deleting them is left to a retention policy."""
        history_paths = glob_paths(self.spark, f"{self.lake_root}/*_history/*")
        return [
            folder
            for table in self.register_tables()
            for folder in table.obsolete_folders()
        ] + history_paths

    def _given(self, name: str) -> DataFrame:
        return (
            self.input(name)
            if self.has_input(name)
            else create_empty_df(self.spark, SCHEMAS[name])
        )
