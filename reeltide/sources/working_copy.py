"""Run a single job against an input table without first loading the table into a warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from reeltide.functions.columns import quoted
from reeltide.runtime.files import qualify_path
from reeltide.runtime.scratch import new_scratch_path
from reeltide.sources.catalog import Database, PartitionLayout, Partition, Table
from reeltide.sources.dataset import SCHEMAS, table_path


class OverlayTable(Table):
    """A catalog view that unions an input table's read-only files with a scratch table of appended rows.

    Appending copies no input data. The input is not partitioned by day, so updates treat it as a single partition and
    rewrite it. That rewrite is the only copy made, whereas loading and then updating would copy the data twice.
    """

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        database = Database(spark, new_scratch_path(spark, "working-copy"))
        super().__init__(database, name, PartitionLayout())
        database.create()
        location = quoted(qualify_path(spark, table_path(data_dir, name)))
        spark.sql(
            f"CREATE TABLE {self.name}_given ({SCHEMAS[name]}) USING parquet LOCATION {location}"
        )
        self._columns = spark.table(f"{self.name}_given").columns
        self._unused = (database.table(f"{name}_{version}") for version in count())
        self._own = next(self._unused)
        self._show(f"{self.name}_given")

    def exists(self) -> bool:
        return True

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        return [()]

    def within(self, partitions: Iterable[Partition]) -> Column:
        return lit(True)

    def append(self, df: DataFrame) -> None:
        self._own.append(df)
        self._show(*self._shown, self._own.name)

    def replace(self, df: DataFrame) -> DataFrame:
        new_table = next(self._unused)
        new_table.replace(df)
        self._show(new_table.name)
        self._own = new_table
        return self.read()

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[Partition] = ()
    ) -> None:
        self.replace(df)

    def _show(self, *tables: str) -> None:
        selects = (
            f"SELECT {', '.join(self._columns)} FROM {table}"
            for table in dict.fromkeys(tables)
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS {' UNION ALL '.join(selects)}"
        )
        self.spark.catalog.refreshTable(tables[-1])
        self._shown = list(dict.fromkeys(tables))
