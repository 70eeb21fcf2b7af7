"""Synthetic test documents, including edge cases."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reeltide.llm.corpus import SCHEMAS
from tests.support import make_arrow_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "no\u00a0break\u2003space\x00 and\x1c🙂 漢字",
    "\n\nlate start\r\n",
]

# Column names the operators use internally, plus one that needs quoting.
CLASHING_NAMES = [
    "variant",
    "others",
    "spans",
    "start",
    "leader",
    "place",
    "size",
    "row",
    "url_key",
    "_result",
    "a.b",
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the operators' definition of a word."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def is_held_out(doc_id: int) -> bool:
    """Return whether a document is held out of the built-in toxicity model's training set."""
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 10**6
) -> list[str]:
    """Generate random words. The default vocabulary is large enough to avoid accidental near-duplicates."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    schema = "doc_id bigint, text string"
    return spark.createDataFrame(make_arrow_table(list(rows), schema), schema)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that could collide with an operator's internal columns, each set to its own name."""
    return df.withColumns({name: lit(name) for name in (*CLASHING_NAMES, *extra_names)})


def assert_clashing_columns_are_intact(rows: list[dict]) -> None:
    """Assert that the default columns added by :func:`with_clashing_columns` are unchanged."""
    assert all(row[name] == name for row in rows for name in CLASHING_NAMES)


def write_corpus(output_dir: Path, **tables: list) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_corpus_with_near_duplicates(
    output_dir: Path, source_dir: Path, toxic: int
) -> str:
    """Copy a corpus, adding near-duplicates of one document labelled ``toxic`` to make up a third of the labels."""
    docs, labels = (
        pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    train_ids = {
        row["doc_id"]
        for row in labels
        if row["toxic"] == toxic and not is_held_out(row["doc_id"])
    }
    candidates = (
        split_words(row["text"]) for row in docs if row["doc_id"] in train_ids
    )
    words = next(words for words in candidates if 400 <= len(words) <= 600)
    rng = random.Random(1)
    for doc_id in range(10**9, 10**9 + len(labels) // 2):
        # Each synthetic near-duplicate has one word replaced.
        index = rng.randrange(len(words))
        docs.append(
            {
                "doc_id": doc_id,
                "text": " ".join(
                    words[:index] + generate_words(rng, 1) + words[index + 1 :]
                ),
            }
        )
        labels.append({"doc_id": doc_id, "toxic": toxic})
    return write_corpus(output_dir, documents=docs, labels=labels)
