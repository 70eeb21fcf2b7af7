from __future__ import annotations

import random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import current_timestamp

from reeltide.operators.joins import lookup_join
from reeltide.runtime.files import path_exists
from reeltide.runtime.scratch import materialize, new_scratch_path, working_tables
from reeltide.runtime.session import settings
from reeltide.runtime.sizing import repartition_across_cores
from tests.support import get_final_plan, collect_rows


def make_fake_session(checkpoint_dir: str | None, master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_session("hdfs://shared/checkpoints/", "yarn")
    assert new_scratch_path(session, "x").startswith(
        "hdfs://shared/checkpoints/reeltide/x-"
    )
    assert new_scratch_path(session, "x") != new_scratch_path(session, "x")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session(None, "yarn"), "x")


def test_materialized_rows_are_computed_once(spark):
    materialized = materialize(
        spark.range(3).select(current_timestamp().alias("at")), "test"
    )
    assert collect_rows(materialized) == collect_rows(materialized.select("*"))


def test_only_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark, "test") as materialize_temp:
        temp_df = materialize_temp(spark.range(3), "numbers")
        materialized = materialize(temp_df, "test")
    assert not any(path_exists(spark, file) for file in temp_df.inputFiles())
    assert collect_rows(materialized) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("n_row_groups", [1, 20])
def test_repartitions_only_tables_with_too_few_row_groups(
    spark, tmp_path, n_row_groups
):
    rng = random.Random(1)
    path = str(tmp_path / "some texts.parquet")
    pq.write_table(
        pa.table({"text": [rng.randbytes(1000) for _ in range(1000)]}),
        path,
        1000 // n_row_groups,
    )
    has_shuffle = "Exchange" in get_final_plan(
        repartition_across_cores(spark.read.parquet(path))
    )
    assert has_shuffle == (n_row_groups == 1 < spark.sparkContext.defaultParallelism)


def test_lookup_is_broadcast_only_below_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1000}):
        small, large = (
            lookup_join(spark.range(5000), spark.range(n), ["id"], "left_semi", "id")
            for n in (10, 5000)
        )
        assert "Broadcast" in get_final_plan(small)
        assert "Broadcast" not in get_final_plan(large)
