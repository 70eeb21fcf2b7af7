"""Apply one corpus operator to a Parquet table and write its full result to a new directory."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltide.llm import toxicity
from reeltide.llm.byte_pairs import BytePairCodec
from reeltide.llm.conversations.repair import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from reeltide.llm.fill_in_middle import InfillingConfig, with_fill_in_middle
from reeltide.llm.html.extraction import with_main_text
from reeltide.llm.jaccard_join import drop_near_duplicates
from reeltide.llm.line_dedup import MIN_RUN, remove_repeated_lines
from reeltide.llm.minhash import SimilarityConfig
from reeltide.llm.packing import WINDOW as SEQUENCE_LENGTH
from reeltide.llm.packing import assemble_sequences, split_into_pieces, pack
from reeltide.llm.quality_rules import with_quality_metrics
from reeltide.llm.shards.files import TokenShards
from reeltide.llm.substring_dedup import WINDOW as PASSAGE_LENGTH
from reeltide.llm.substring_dedup import remove_repeated_passages
from reeltide.llm.swar import UNITS
from reeltide.llm.syncmers import compare_texts
from reeltide.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from reeltide.runtime.session import build_session


def _urls(pages: DataFrame, args: Namespace) -> DataFrame:
    """Classify each URL by the given rules, falling back to language models trained from them if none matches."""
    raw_rules = [(ALLOW, spec) for spec in args.allow] + [
        (BLOCK, spec) for spec in args.block
    ]
    parsed_rules = ((action, *spec.partition("/")) for action, spec in raw_rules)
    return classify_urls(
        pages,
        [
            Rule(action, host.lower(), f"/{path}")
            for action, host, _, path in parsed_rules
        ],
    )


def _extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Replace each page's HTML with its main text."""
    return with_main_text(pages).drop("html")


def _quality(documents: DataFrame, args: Namespace) -> DataFrame:
    """Add length and repetition metrics for each text, and a flag for whether to keep it."""
    return with_quality_metrics(documents)


def _toxicity(documents: DataFrame, args: Namespace) -> DataFrame:
    """Train a model on the labelled documents and add a toxicity score to every document."""
    examples = toxicity.sample_labelled_texts(
        documents, documents.sparkSession.read.parquet(args.labels), args.max_examples
    )
    return toxicity.with_toxicity(documents, toxicity.train(examples))


def _lines(documents: DataFrame, args: Namespace) -> DataFrame:
    """Remove repeated runs of lines, keeping the first occurrence."""
    return remove_repeated_lines(documents, args.min_run)


def _near_duplicates(documents: DataFrame, args: Namespace) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(documents, SimilarityConfig(threshold=args.threshold))


def _passages(documents: DataFrame, args: Namespace) -> DataFrame:
    """Remove passages that appear in an earlier document."""
    return remove_repeated_passages(documents, args.words)


def _fingerprint(documents: DataFrame, args: Namespace) -> DataFrame:
    """Replace each text with its syncmer anchors."""
    return compare_texts(documents, "text", {}).drop("text")


def _encode(documents: DataFrame, args: Namespace) -> DataFrame:
    """Replace each text with its token ids."""
    return documents.withColumn(
        "ids", BytePairCodec.from_file(args.ranks).encode("text")
    ).drop("text")


def _pack(documents: DataFrame, args: Namespace) -> DataFrame:
    """Tokenise the documents and pack them into padded training sequences."""
    pieces = split_into_pieces(documents, args.tokenizer, args.tokens, args.end_id)
    return assemble_sequences(pack(pieces, args.tokens), args.tokens, args.end_id)


def _shards(documents: DataFrame, args: Namespace) -> None:
    """Tokenise the documents and write the token ids, ordered by doc_id, as binary shards with a manifest."""
    TokenShards.write(documents, args.output, args.tokenizer, args.end_id)


def _conversations(turns: DataFrame, args: Namespace) -> DataFrame:
    """Apply the minimum-cost edits that make user and assistant messages alternate."""
    return (repair_report if args.report else repaired_turns)(
        repair_conversations(turns)
    )


def _fill_in_middle(documents: DataFrame, args: Namespace) -> DataFrame:
    """Apply the fill-in-the-middle transform, which moves a random span of each text to its end."""
    infilling = InfillingConfig(
        args.unit, args.percent, args.suffix_first_percent, args.seed
    )
    return with_fill_in_middle(documents, infilling).drop("text")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reeltide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="operator")

    def add_command(
        name: str, handler: Callable[[DataFrame, Namespace], DataFrame | None]
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="a Parquet table; only read")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        return subparser.add_argument

    add_option = add_command("urls", _urls)
    for action in (ALLOW, BLOCK):
        add_option(f"--{action}", nargs="+", default=[], metavar="HOST/PATH")

    add_command("extract", _extract)
    add_command("quality", _quality)

    add_option = add_command("toxicity", _toxicity)
    add_option("--labels", required=True, help="a Parquet table of doc_id and toxic")
    add_option(
        "--max-examples",
        type=int,
        default=toxicity.MAX_EXAMPLES,
        help="the most labelled documents to learn from",
    )

    add_command("lines", _lines)("--min-run", type=int, default=MIN_RUN)
    add_command("near-duplicates", _near_duplicates)(
        "--threshold", type=float, default=SimilarityConfig.threshold
    )
    add_command("passages", _passages)("--words", type=int, default=PASSAGE_LENGTH)
    add_command("fingerprint", _fingerprint)
    add_command("encode", _encode)("--ranks", required=True, help="a .tiktoken file")

    add_option = add_command("pack", _pack)
    add_option("--tokenizer", required=True, help="a tokenizers file")
    add_option(
        "--tokens", type=int, default=SEQUENCE_LENGTH, help="the length of a sequence"
    )
    add_option(
        "--end-id",
        type=int,
        default=0,
        help="the id that ends documents and pads sequences",
    )

    add_option = add_command("shards", _shards)
    add_option("--tokenizer", required=True, help="a tokenizers file")
    add_option("--end-id", type=int, required=True, help="the id that ends documents")

    add_option = add_command("conversations", _conversations)
    add_option(
        "--report",
        action="store_true",
        help="write each conversation's faults and edits instead of its turns",
    )

    add_option = add_command("fill-in-middle", _fill_in_middle)
    add_option(
        "--unit",
        choices=UNITS,
        default=InfillingConfig.unit,
        help="what a cut never splits",
    )
    add_option(
        "--percent",
        type=int,
        default=InfillingConfig.percent,
        help="the share of texts to cut",
    )
    add_option(
        "--suffix-first-percent", type=int, default=InfillingConfig.suffix_first_percent
    )
    add_option("--seed", type=int, default=InfillingConfig.seed)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the operator selected on the command line."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result = args.run(spark.read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)
