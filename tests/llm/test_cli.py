from __future__ import annotations

import pytest

from reeltide.llm import queries
from reeltide.llm.chunks import resolve_tokenizer_path
from reeltide.llm.cli import main
from reeltide.llm.shards.files import TokenShards
from tests.llm.samples import documents
from tests.support import collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Write two input documents and return a function that runs a command on them and reads its output."""
    documents(spark, [(1, "one\ntwo"), (2, "one\ntwo\nthree")]).write.parquet(
        str(tmp_path / "in")
    )

    def run_command(operator: str, *options: str):
        main([operator, str(tmp_path / "in"), str(tmp_path / "out"), *options])
        return spark.read.parquet(str(tmp_path / "out"))

    return run_command


def test_lines_command_writes_deduplicated_text(run):
    assert collect_rows(run("lines", "--min-run", "2"), "doc_id", "text") == [
        (1, "one\ntwo"),
        (2, "three"),
    ]


def test_fill_in_middle_command_splits_by_line(run):
    fim_df = run(
        "fill-in-middle",
        "--unit",
        "line",
        "--percent",
        "100",
        "--suffix-first-percent",
        "0",
    )
    assert collect_rows(fim_df, "n_units", "form") == [(2, "psm"), (3, "psm")]


def test_pack_command_writes_sequences_with_offsets(run):
    sequences_df = run(
        "pack",
        "--tokenizer",
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        "--tokens",
        "10",
    )
    assert collect_rows(sequences_df, "n_tokens", "offsets") == [(10, [0, 6])]


def test_shards_command_writes_shards_and_manifest(spark, run, tmp_path):
    options = [
        "--tokenizer",
        resolve_tokenizer_path(queries.SHARD_TOKENIZER),
        "--end-id",
        "2",
    ]
    main(["shards", str(tmp_path / "in"), str(tmp_path / "out"), *options])
    assert collect_rows(
        TokenShards(spark, tmp_path / "out").documents().drop("ids")
    ) == [(1, 0, 3), (2, 3, 4)]


def test_conversations_command_writes_repaired_turns(spark, tmp_path):
    # This conversation is synthetic test data.
    turns = [(1, 5, "user", "Hi?"), (1, 6, "user", "Hello.")]
    spark.createDataFrame(turns, ["conv_id", "turn", "role", "text"]).write.parquet(
        str(tmp_path / "in")
    )
    main(["conversations", str(tmp_path / "in"), str(tmp_path / "out")])
    assert collect_rows(spark.read.parquet(str(tmp_path / "out")), "turn", "role") == [
        (0, "user"),
        (1, "assistant"),
    ]
