"""Predefined queries, each applying one operator with its default settings to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from reeltide.llm import toxicity
from reeltide.llm.byte_pairs import BytePairCodec
from reeltide.llm.chunks import resolve_tokenizer_path
from reeltide.llm.corpus import load, split_words
from reeltide.llm.fill_in_middle import restored, with_fill_in_middle
from reeltide.llm.html.extraction import sample_pages, train_labeller, with_main_text
from reeltide.llm.jaccard_join import link_near_duplicates
from reeltide.llm.line_dedup import remove_repeated_lines
from reeltide.llm.packing import split_into_pieces, pack
from reeltide.llm.quality_rules import with_quality_metrics
from reeltide.llm.shards.files import TokenShards
from reeltide.llm.substring_dedup import remove_repeated_passages
from reeltide.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from reeltide.runtime.scratch import new_scratch_path
from reeltide.runtime.sizing import repartition_across_cores

PACKING_TOKENIZER = "byte_bpe_50k.json"
SHARD_TOKENIZER = "word_bpe_49k.json"
SHARD_END_ID = 2
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(load(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return link_near_duplicates(_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen runs of two or more lines removed."""
    return remove_repeated_lines(_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed 1024-token sequences, with a checksum of its token ids."""
    return packing_index(_documents(spark, data_dir))


def packing_index(documents: DataFrame) -> DataFrame:
    """Compute :func:`packed_pieces` for any documents. Token ids are reduced to a checksum before the shuffle."""
    pieces = split_into_pieces(documents, resolve_tokenizer_path(PACKING_TOKENIZER))
    packed = pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages seen in earlier documents, and hash the remaining words."""
    kept_hash = sha2(array_join(split_words("text"), " "), 256).alias("kept_sha256")
    return remove_repeated_passages(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_hash
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality filter."""
    return with_quality_metrics(_documents(spark, data_dir)).drop(
        "text", "repeated_spans"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's token ids and of the bytes they decode to."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return (
        _documents(spark, data_dir)
        .select("doc_id", codec.encode("text").alias("ids"))
        .select(
            "doc_id",
            size("ids").cast("bigint").alias("n_tokens"),
            sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
                "ids_sha256"
            ),
            sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using :data:`URL_RULES`, falling back to language models trained from them."""
    return classify_urls(
        load(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, dropping boilerplate such as menus, ads and comments."""
    pages = load(spark, data_dir, "pages")
    return with_main_text(
        repartition_across_cores(pages), train_labeller(sample_pages(pages))
    ).drop("html")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents in a data directory, holding out 20% of them."""
    labels = load(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(
        toxicity.sample_labelled_texts(load(spark, data_dir, "documents"), labels)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored = toxicity.with_toxicity(
        _documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def token_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back each document's position and token id checksum."""
    documents = load(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token-shards")
    shards = TokenShards.write(
        documents, output_dir, resolve_tokenizer_path(SHARD_TOKENIZER), SHARD_END_ID
    )
    return shards.documents(crc32("ids").alias("ids_crc32"))


def infilling_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the transformed and restored text."""
    return with_fill_in_middle(_documents(spark, data_dir)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restored(), 256).alias("restored_sha256"),
    )
