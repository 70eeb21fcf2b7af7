"""Pipeline from raw documents to packed training sequences: toxicity filtering, deduplication and sequence packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including extra ones, and update ``n_chars`` when a text is shortened.

Null and empty texts pass through and are packed as a single EOS token; long texts are not truncated. A document without
an id is scored and packed, but excluded from deduplication. Duplicate rows that contain words are reduced to one, with
ties broken by the smaller id. An empty input produces an empty result. If the labels do not distinguish toxic texts
from clean ones, the first stage logs a warning and drops nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltide.llm.corpus import load
from reeltide.llm.jaccard_join import drop_near_duplicates
from reeltide.llm.line_dedup import find_repeated_runs
from reeltide.llm.queries import packing_index, toxicity_model
from reeltide.llm.spans import LINE, WORD, remove_spans
from reeltide.llm.substring_dedup import repeated_passages
from reeltide.llm.toxicity import drop_toxic
from reeltide.runtime.scratch import materialize


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove runs of lines that occurred earlier, and drop any document left empty as a result."""
    return remove_spans(docs, find_repeated_runs(docs), LINE)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and drop documents left empty as a result."""
    return remove_spans(docs, repeated_passages(docs), WORD)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return the position of each chunk within the packed 1024-token sequences."""
    return packing_index(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
