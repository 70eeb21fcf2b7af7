from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, expr, isnull

from reeltide.runtime.progress import ProgressTracker
from reeltide.runtime.scratch import materialize
from reeltide.sources.catalog import Database, PartitionLayout, Table
from reeltide.sources.ids import assign_sequential_ids
from reeltide.sources.working_copy import OverlayTable
from tests.awkward import write_table
from tests.support import (
    Stopped,
    get_file_mtimes,
    collect_rows,
    stop,
    stop_at_statement,
    make_document_row,
)


def ids(df) -> list[int]:
    return [row_id for (row_id,) in collect_rows(df, "id")]


def read_ids_via_sql(table: Table) -> list[int]:
    return ids(table.spark.newSession().sql(f"SELECT id FROM {table.name}"))


def make_tens_layout() -> PartitionLayout:
    return PartitionLayout(derived={"ten": expr("id div 10")})


def drop_catalog_metadata(database: Database) -> None:
    """Drop the database's tables from the catalog to simulate an application restart without a metastore."""
    for table in (
        database.spark.sql(f"SHOW TABLES IN {database.name}")
        .filter("NOT isTemporary")
        .collect()
    ):
        database.spark.sql(f"DROP TABLE {database.name}.{table.tableName}")


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(spark, tmp_path / "it's a folder")


def test_append_adds_rows_and_replace_overwrites_table(spark, database):
    table = database.table("numbers")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2))
    table.append(spark.range(2, 3))
    original_df = table.read()
    table.replace(original_df.select((col("id") * 10).alias("id")))
    table.append(spark.range(5, 6))
    assert (
        ids(database.table("numbers").read())
        == read_ids_via_sql(table)
        == [0, 5, 10, 20]
    )
    assert (
        ids(original_df)
        == ids(spark.read.parquet(*table.obsolete_folders()))
        == [0, 1, 2]
    )
    assert table.replace(spark.range(1).toDF("other")).columns == ["other"]


@pytest.mark.parametrize(
    "write", [Table.append, Table.replace, Table.replace_partitions]
)
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, database, write):
    table = database.table("numbers", make_tens_layout(), spark.range(10, 11))
    failing_df = spark.range(10, 90, numPartitions=4).filter(
        assert_true(col("id") < 89).isNull()
    )
    with pytest.raises(PySparkException):
        write(table, failing_df)
    assert ids(table.read()) == read_ids_via_sql(table) == [10]
    write(table, spark.range(17, 18))
    assert read_ids_via_sql(table) == [10] * (write is Table.append) + [17]


def test_append_missing_inserts_only_new_keys(spark, database):
    table = database.table("numbers")
    for end in (2, 2, 4):
        table.append_missing(spark.range(end), ["id"])
    assert ids(table.read()) == [0, 1, 2, 3]


@pytest.mark.parametrize(
    "columns", [["id", "id AS extra"], ["CAST(id AS STRING) AS id"]]
)
def test_append_rejects_schema_mismatch(spark, database, columns):
    database.table("numbers").append(spark.range(1))
    with pytest.raises(ValueError, match="bigint"):
        database.table("numbers").append(spark.range(1).selectExpr(*columns))


def test_rejects_invalid_and_conflicting_table_names(spark, database, tmp_path):
    with pytest.raises(ValueError, match="name"):
        database.table("../elsewhere")
    database.table("numbers", initial=spark.range(1))
    with pytest.raises(ValueError, match="already has"):
        Database(spark, tmp_path / "elsewhere", database.name).table("numbers").replace(
            spark.range(2)
        )


def test_seeded_table_never_modifies_source_files(spark, database, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "base"))
    original_mtimes = get_file_mtimes(tmp_path / "base")
    table = database.table("copy", initial=spark.read.parquet(str(tmp_path / "base")))
    table.append(spark.range(2, 3))
    assert ids(table.read()) == [0, 1, 2]
    table.replace(table.read().filter("id > 0"))
    assert ids(table.read()) == [1, 2]
    assert get_file_mtimes(tmp_path / "base") == original_mtimes


def test_overlay_table_copies_only_on_rewrite_and_never_modifies_source_files(
    spark, tmp_path
):
    write_table(
        tmp_path, "raw_content", [make_document_row(1, "a"), make_document_row(2, "b")]
    )
    original_mtimes = get_file_mtimes(tmp_path)
    table = OverlayTable(spark, tmp_path, "raw_content")
    for offset in (10, 20):
        table.append(table.read(col("id") == 1).withColumn("id", col("id") + offset))
    assert ids(table.read()) == read_ids_via_sql(table) == [1, 2, 11, 21]
    assert any(str(tmp_path) in file for file in table.read().inputFiles())
    table.replace_partitions(table.read().filter("id > 1"))
    table.append(table.read(col("id") == 2))
    assert ids(table.read()) == read_ids_via_sql(table) == [2, 2, 11, 21]
    assert get_file_mtimes(tmp_path) == original_mtimes


@pytest.mark.parametrize("partitioned", [False, True])
def test_upsert_keeps_latest_row_per_key_even_when_partition_changes(
    spark, database, partitioned
):
    expected = {}
    layout = PartitionLayout(derived={"blank": isnull("value")} if partitioned else {})
    for step in range(3):
        changes = {step: step, 0: None if step % 2 else -step}
        expected |= changes
        table = database.table("pairs", layout)
        table.upsert(
            spark.createDataFrame(list(changes.items()), "key int, value int"), ["key"]
        )
        assert collect_rows(table.read()) == sorted(expected.items())


@pytest.mark.parametrize("n_stored", [0, 50])
def test_sequential_ids_continue_from_stored_ids_without_gaps(spark, n_stored):
    materialized_df = materialize(spark.range(40, numPartitions=4), "test")
    assert ids(
        assign_sequential_ids(materialized_df, spark.range(1, n_stored + 1))
    ) == list(range(n_stored + 1, n_stored + 41))


def test_partitions_can_be_read_overwritten_truncated_and_recovered_after_restart(
    spark, database
):
    def open_table() -> Table:
        return database.table("numbers", make_tens_layout(), spark.range(0, 30, 10))

    open_table().append(spark.range(1, 31, 10))
    original_mtimes = get_file_mtimes(Path(open_table().folder.removeprefix("file:")))
    open_table().replace_partitions(spark.range(15, 60, 40), [("0",), ("1",)])
    assert (
        original_mtimes.items()
        <= get_file_mtimes(Path(open_table().folder.removeprefix("file:"))).items()
    )
    open_table().append(spark.range(2, 50, 40))
    assert [Path(folder).name for folder in open_table().obsolete_folders()] == [
        "ten=0",
        "ten=1",
    ]
    for _ in range(2):
        assert read_ids_via_sql(open_table()) == [2, 15, 20, 21, 42, 55]
        assert ids(open_table().read(open_table().within([("2",)]))) == [20, 21]
        drop_catalog_metadata(database)


def test_repeated_partition_overwrites_do_not_increase_input_file_count(
    spark, database
):
    table = database.table("numbers", make_tens_layout(), spark.range(40))
    file_counts = []
    for _ in range(5):
        table.replace_partitions(table.read())
        file_counts.append(len(spark.newSession().table(table.name).inputFiles()))
    assert file_counts == [4] * 5 and read_ids_via_sql(table) == list(range(40))


def test_interrupted_overwrite_is_atomic_per_partition(spark, database, monkeypatch):
    table = database.table("numbers", make_tens_layout(), spark.range(0, 30, 10))
    with stop_at_statement(monkeypatch, "SET LOCATION", after=1):
        table.replace_partitions(spark.range(5, 30, 10))
    assert read_ids_via_sql(table) == [5, 10, 20]
    drop_catalog_metadata(database)
    assert ids(database.table("numbers", make_tens_layout()).read()) == [5, 10, 20]


def test_partition_values_support_arbitrary_strings(spark, database):
    names = ["", "a/b=c", "it's 100%", "back\\slash", "${x}", "漢 字", "A", "a"]
    df = spark.createDataFrame([(name, 1) for name in names], "name string, id bigint")
    table = database.table("named", PartitionLayout(["name"]), df)
    table.upsert(df.withColumn("id", col("id") + 1), ["name"])
    table.append(df)
    for _ in range(2):
        reopened = database.table("named", PartitionLayout(["name"]), df)
        assert collect_rows(reopened.read()) == [
            (name, row_id) for name in sorted(names) for row_id in (1, 2)
        ]
        assert len(reopened.obsolete_folders()) == len(names)
        drop_catalog_metadata(database)


def test_progress_tracker_retries_failed_steps_and_skips_completed_steps(
    spark, tmp_path
):
    with pytest.raises(Stopped):
        ProgressTracker(spark, tmp_path).once("load", stop)
    assert [
        ProgressTracker(spark, tmp_path).once("load", step)
        for step in (lambda: 7, stop)
    ] == [7, 7]
