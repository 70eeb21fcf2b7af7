"""Job output tables: standard external Parquet tables in Spark's catalog, which any session can query by name.

Rows are appended with ``INSERT``. To replace a table or some partitions, the new rows are written to a new folder and
the catalog is updated with ``SET LOCATION``. Unlike ``INSERT OVERWRITE``, this deletes no files, so running queries
are unaffected and each partition is replaced atomically, even if the job is interrupted.
"""

from __future__ import annotations

import hashlib
import json
import secrets
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from reeltide.functions.columns import quoted, top_level
from reeltide.runtime.files import (
    glob_paths,
    qualify_path,
    read_file,
    write_file_atomically,
)
from reeltide.runtime.scratch import new_scratch_path
from reeltide.runtime.session import settings

# A partition's column values, as strings.
Partition = tuple[str, ...]

# The catalog's placeholder for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Without a metastore the catalog is lost when the application exits. These files let the next one re-register a table.
_DEFINITION = "_definition.sql"
_ADOPTED = "_partitions.json"


@dataclass(frozen=True, eq=False)
class PartitionLayout:
    """A table's partitioning and bucketing. Partition columns are ``by``, then ``derived``, and are never null."""

    by: Sequence[str] = ()
    derived: Mapping[str, Column] = field(default_factory=dict)
    bucket_by: str | None = None
    n_buckets: int = 1

    @property
    def partition_columns(self) -> list[str]:
        """The source and derived partition columns, in directory order."""
        return [*self.by, *self.derived]

    def definition(self, df: DataFrame) -> str:
        """Build the ``CREATE TABLE`` DDL clauses for ``df``, excluding the table name and location."""
        clauses = [
            f"({df.withColumns(dict(self.derived)).schema.toNullable().toDDL()}) USING parquet"
        ]
        if self.partition_columns:
            clauses.append(f"PARTITIONED BY ({', '.join(self.partition_columns)})")
        if self.bucket_by:
            clauses.append(
                f"CLUSTERED BY ({self.bucket_by}) INTO {self.n_buckets} BUCKETS"
            )
        return " ".join(clauses)


class Database:
    """A catalog database whose tables are stored in ``folder``. The default ``name`` is derived from the folder."""

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        self.spark = spark
        self.folder = qualify_path(spark, str(folder))
        self.name = (
            name or f"reeltide_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        )

    def create(self) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {quoted(self.folder)}"
        )

    def table(
        self,
        name: str,
        layout: PartitionLayout = PartitionLayout(),
        initial: DataFrame | None = None,
    ) -> Table:
        """Return a table handle. A missing table is created on first write, or immediately if ``initial`` is given."""
        table = Table(self, name, layout, None if initial is None else initial.columns)
        if initial is not None and not table.exists():
            table.replace(initial)
        return table


def create_scratch_table(
    spark: SparkSession,
    name: str,
    layout: PartitionLayout = PartitionLayout(),
    initial: DataFrame | None = None,
) -> Table:
    """Return a table in a new database under the shared scratch folder."""
    return Database(spark, new_scratch_path(spark, "tables")).table(
        name, layout, initial
    )


@contextmanager
def scans_split_by_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable bucketed scans, so that read parallelism depends on table size.

    Spark may otherwise read each bucket in one task, even when the plan shuffles by other columns. The bucket count
    stays fixed as a table grows, so bucketed scans scale poorly when reading large columns.
    """
    with settings(spark, {"spark.sql.sources.bucketing.enabled": "false"}):
        yield


class Table:
    """Reads and writes a single catalog table. Concurrent writers are not supported."""

    def __init__(
        self,
        database: Database,
        name: str,
        layout: PartitionLayout,
        columns: Sequence[str] | None = None,
    ):
        if not (name.isidentifier() and database.name.isidentifier()):
            raise ValueError(f"{database.name}.{name} is not a plain table name")
        self.spark = database.spark
        self.name = f"{database.name}.{name}"
        self.folder = f"{database.folder}/{name}"
        self._database = database
        self._layout = layout
        self._columns = columns
        self._by = layout.partition_columns
        self._opened = False

    @property
    def partition_columns(self) -> list[str]:
        """The names of the partition columns."""
        return list(self._by)

    def exists(self) -> bool:
        """Return whether the table has been written, by this application or an earlier one."""
        self._opened = self._opened or self._open()
        return self._opened

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table without its derived columns, which ``predicate`` can still use for partition pruning."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        # Spark estimates the size of a partitioned table only when there is a partition filter.
        for condition in [col(name).isNotNull() for name in self._layout.derived] + [
            predicate
        ] * (predicate is not None):
            df = df.filter(condition)
        columns = self._columns or [
            name for name in df.columns if name not in self._layout.derived
        ]
        return df.fillna("", list(self._layout.by)).select(*map(top_level, columns))

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the sorted, distinct partitions that the rows of ``df`` belong to."""
        partitions_df = (
            df.withColumns(dict(self._layout.derived)).select(*self._by).distinct()
        )
        return sorted(
            map(
                tuple,
                partitions_df.select(
                    *(col(name).cast("string") for name in self._by)
                ).collect(),
            )
        )

    def within(self, partitions: Iterable[Partition]) -> Column:
        """Build a predicate for :meth:`read` that selects the given partitions."""
        column_exprs = [
            f"nvl({name}, '')" if name in self._layout.by else name for name in self._by
        ]
        conditions = ["false"]
        for prefix, group in groupby(
            sorted(partitions), lambda partition: partition[:-1]
        ):
            in_lists = [
                *map(quoted, prefix),
                ", ".join(quoted(partition[-1]) for partition in group),
            ]
            conditions.append(
                " AND ".join(
                    f"{expr} IN ({values})"
                    for expr, values in zip(column_exprs, in_lists, strict=True)
                )
            )
        return F.expr(" OR ".join(conditions))

    def append(self, df: DataFrame) -> None:
        """Append rows that match the table schema. They become visible once the whole write has succeeded."""
        if self.exists():
            self._insert(df, self.name, self._n_buckets)
        else:
            self.replace(df)

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], predicate: Column | None = None
    ) -> None:
        """Append rows whose keys are absent from the stored rows matching ``predicate``, so retries are idempotent."""
        self.append(
            df.join(self.read(predicate), list(keys), "left_anti")
            if self.exists()
            else df
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``df`` may itself be derived from the table.

        This is atomic for an unpartitioned table with an unchanged schema. Otherwise the table is dropped and recreated.
        """
        definition = self._layout.definition(df)
        table_exists = self.exists()
        with self._staging(definition) as (staging_table, folder):
            self._insert(df, staging_table, self._layout.n_buckets)
            write_file_atomically(
                self.spark, f"{folder}/{_DEFINITION}", definition.encode()
            )
            if (
                table_exists
                and not self._by
                and self.spark.table(self.name).dtypes == df.dtypes
            ):
                self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {quoted(folder)}")
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
                self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.name}")
                self._opened, self._n_buckets = True, self._layout.n_buckets
        return self.read()

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and empty any others in ``partitions``. The rest are unchanged."""
        if not self.exists():
            self.replace(df)
            return
        with self._staging(f"LIKE {self.name}") as (staging_table, folder):
            self._insert(df, staging_table, self._n_buckets)
            if partitions:
                self.spark.sql(
                    f"ALTER TABLE {staging_table} ADD IF NOT EXISTS {' '.join(map(self._spec, partitions))}"
                )
            committed_paths: list[str] = []
            try:
                committed_paths.extend(
                    self._point(
                        dict.fromkeys(self._partition_paths(staging_table), folder)
                    )
                )
            finally:
                write_file_atomically(
                    self.spark,
                    f"{folder}/{_ADOPTED}",
                    json.dumps(committed_paths).encode(),
                )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing any existing rows with the same keys. ``df`` is evaluated multiple times.

        Only partitions that contain or will contain one of the keys are rewritten. Rerunning an interrupted upsert
        completes it.
        """
        if not self.exists():
            self.replace(df)
        elif not self._by:
            existing_df = self.read()
            self.replace(
                existing_df.join(df, list(keys), "left_anti")
                .unionByName(df)
                .select(*existing_df.columns)
            )
        elif affected_partitions := self.partitions_of(
            self.read().join(df, list(keys), "left_semi").unionByName(df)
        ):
            unchanged_df = self.read(self.within(affected_partitions)).join(
                df, list(keys), "left_anti"
            )
            self.replace_partitions(unchanged_df.unionByName(df), affected_partitions)

    def obsolete_folders(self) -> list[str]:
        """List folders whose data files the table no longer references. They can be deleted once no query reads them."""
        if not self.exists():
            return []
        depth = len(self._by) + 1
        active_folders = {
            tuple(unquote(file).split("/")[-depth - 1 : -1])
            for file in self.read().inputFiles()
        }
        files = glob_paths(self.spark, f"{self.folder}{'/*' * depth}/part-*")
        folders = {file.rpartition("/")[0] for file in files}
        return sorted(
            folder
            for folder in folders
            if tuple(folder.split("/")[-depth:]) not in active_folders
        )

    @cached_property
    def _n_buckets(self) -> int:
        """The bucket count the table was created with, which may differ from the current layout's."""
        if not self._layout.bucket_by:
            return 1
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )["num_buckets"]

    def _insert(self, df: DataFrame, target_table: str, n_buckets: int) -> None:
        """Validate the schema and insert, rebalancing to limit files per partition and bucket and split skewed ones."""
        spark = df.sparkSession
        output_df = df.withColumns(dict(self._layout.derived))
        spark.catalog.refreshTable(target_table)
        target_dtypes = dict(spark.table(target_table).dtypes)
        if dict(output_df.dtypes) != target_dtypes:
            raise ValueError(
                f"{self.name} has the columns {target_dtypes}, not {dict(output_df.dtypes)}"
            )
        if self._layout.bucket_by:
            bucket_id = pmod(F.hash(self._layout.bucket_by), n_buckets)
            output_df = output_df.withColumn("_bucket", bucket_id).hint(
                "rebalance", *self._by, "_bucket"
            )
        elif self._by:
            output_df = output_df.hint("rebalance", *self._by)
        # With the default attempt ID, this job would also commit pending files left by a killed job.
        with settings(
            spark,
            {"mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)},
        ):
            output_df.select(*map(top_level, target_dtypes)).write.insertInto(
                target_table
            )

    @contextmanager
    def _staging(self, definition: str) -> Iterator[tuple[str, str]]:
        """Yield a new staging table's name and folder, and drop it on exit. It is external, so its files are kept."""
        version = f"{time.time_ns()}_{secrets.token_hex(2)}"
        name = f"{self.name}_{version}"
        folder = f"{self.folder}/{version}"
        self._database.create()
        self.spark.sql(f"CREATE TABLE {name} {definition} LOCATION {quoted(folder)}")
        try:
            yield name, folder
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _spec(self, partition: Partition) -> str:
        pairs = zip(self._by, partition, strict=True)
        return f"PARTITION ({', '.join(f'{name} = {quoted(value or _HIVE_DEFAULT_PARTITION)}' for name, value in pairs)})"

    def _partition_paths(self, table_name: str) -> list[str]:
        return [
            path
            for (path,) in self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        ]

    def _point(
        self, base_folders: Mapping[str, str], moving: bool = True
    ) -> Iterator[str]:
        """Set each partition's location under its base folder, yielding the partition path once it is committed.

        New partitions are added in a single statement. Existing ones are updated only if ``moving`` is true.
        """

        def build_location_clause(path: str, keyword: str = "LOCATION") -> str:
            partition = tuple(
                unquote(segment.partition("=")[2]) for segment in path.split("/")
            )
            return f"{self._spec(partition)} {keyword} {quoted(f'{base_folders[path]}/{path}')}"

        existing_paths = set(self._partition_paths(self.name))
        if new_paths := sorted(base_folders.keys() - existing_paths):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD {' '.join(map(build_location_clause, new_paths))}"
            )
            yield from new_paths
        for path in sorted(base_folders.keys() & existing_paths) if moving else ():
            self.spark.sql(
                f"ALTER TABLE {self.name} {build_location_clause(path, 'SET LOCATION')}"
            )
            yield path

    def _open(self) -> bool:
        """Re-register the table if missing from the catalog, and recover partitions a killed insert left unregistered."""
        spark = self.spark
        is_registered = self.spark.catalog.tableExists(self.name)
        if not (ddl_paths := glob_paths(spark, f"{self.folder}/*/{_DEFINITION}")):
            if is_registered:
                raise ValueError(
                    f"the catalog already has a table {self.name}, which does not lie in {self.folder}"
                )
            return False
        location = dirname(ddl_paths[-1])
        if not is_registered:
            self._database.create()
            spark.sql(
                f"CREATE TABLE {self.name} {read_file(spark, ddl_paths[-1]).decode()} LOCATION {quoted(location)}"
            )
        if self._by:
            base_folders = {
                path[len(location) + 1 :]: location
                for path in glob_paths(spark, location + "/*=*" * len(self._by))
            }
            manifest_paths = (
                []
                if is_registered
                else glob_paths(spark, f"{self.folder}/*/{_ADOPTED}")
            )
            for manifest_path in (
                manifest_path
                for manifest_path in manifest_paths
                if manifest_path > location
            ):
                base_folders |= dict.fromkeys(
                    json.loads(read_file(spark, manifest_path)), dirname(manifest_path)
                )
            list(self._point(base_folders, moving=False))
        return True
