"""Write a corpus to shard files as a single stream of token ids, and read it back.

A corpus is a directory with data files in ``shards/`` and one JSON line per file in ``manifest/``, which is written
last. The files go through Spark's own writer, so any file system Spark supports works, and task attempts on lost
executors leave no partial output. ``text`` is the only built-in format that adds no structure: it copies records byte
for byte and appends a separator to each, which here is the frame end marker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring, xxhash64

from reeltide.llm.batches import (
    Kernel,
    binary_array,
    get_bytes_and_offsets,
    apply_arrow_kernel,
    configure_python_workers,
    lengths_to_offsets,
    iter_slices,
)
from reeltide.llm.chunks import TEXT_BATCH_BYTES
from reeltide.llm.corpus import empty_if_null
from reeltide.llm.shards.frames import (
    END_MARK,
    HEADER_BYTES,
    Frame,
    Header,
    encode_frame_body,
)
from reeltide.llm.tokenizing import BYTES_PER_ID, make_tokenizer_factory

# Frames are split at the first document boundary after this many ids. At about two bytes per id, a full shard is 256 MB.
IDS_PER_FRAME = 1 << 17
FRAMES_PER_SHARD = 1024

_MANIFEST = "shard string, part bigint, first_offset bigint, n_documents bigint, n_tokens bigint, start bigint"
_DOCUMENT = "shard string, doc_id bigint, offset bigint, n_tokens bigint, ids binary"


def _tokenize_to_frames(
    batches: Iterator[pa.RecordBatch],
    start_tokenizer: Callable[[], Kernel],
    ids_per_frame: int,
) -> Iterator[pa.RecordBatch]:
    tokenize = None
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for batch in batches:
        tokenize = tokenize or start_tokenizer()
        doc_ids = batch["doc_id"]
        for texts in iter_slices(batch["text"], TEXT_BATCH_BYTES):
            for documents in iter_slices(tokenize(texts), BYTES_PER_ID * ids_per_frame):
                token_bytes, byte_offsets = get_bytes_and_offsets(documents)
                lengths = np.diff(byte_offsets) // BYTES_PER_ID
                body = encode_frame_body(
                    partition_id,
                    offset,
                    doc_ids[: len(documents)],
                    lengths,
                    token_bytes.view("<u4"),
                )
                doc_ids = doc_ids[len(documents) :]
                offset = offset + lengths.sum()
                yield pa.record_batch({"frame": [body]})


def _parse_headers(frames: pa.Array) -> pa.Array:
    return pa.array([Header.read(frame)._asdict() for frame in frames.to_pylist()])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, frame_bytes in zip(*batch.columns, strict=True):
            frame = Frame.read(frame_bytes.as_buffer())
            offsets = lengths_to_offsets(frame.lengths)
            metadata = {
                "doc_id": frame.doc_ids,
                "offset": frame.header.offset + offsets[:-1],
                "n_tokens": frame.lengths,
            }
            ids = binary_array(frame.ids(), offsets)
            yield pa.record_batch(
                {"shard": pa.repeat(shard, len(ids)), **metadata, "ids": ids}
            )


class TokenShards:
    """A tokenised corpus stored as shards under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        configure_python_workers(spark)

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer_path: str,
        eos_id: int,
        ids_per_frame: int = IDS_PER_FRAME,
        frames_per_shard: int = FRAMES_PER_SHARD,
    ) -> TokenShards:
        """Tokenise each text in full, append ``eos_id``, and write the ids to a new directory in ``doc_id`` order.

        A single shuffle sorts the texts. Each task then tokenises, encodes and writes its partition as a stream.

        A null or empty text produces only the EOS token, and a very long text produces a larger frame. Duplicate rows
        are written as separate documents. Rows with a null ``doc_id`` sort first, and different texts with the same
        ``doc_id`` are ordered by hash. Other columns are ignored. An empty table produces a corpus with no tokens.
        """
        corpus = cls(documents.sparkSession, folder)
        start_tokenizer = make_tokenizer_factory(tokenizer_path, eos_id)
        texts = documents.select(
            col("doc_id").cast("bigint"), empty_if_null("text").alias("text")
        )
        encode = partial(
            _tokenize_to_frames,
            start_tokenizer=start_tokenizer,
            ids_per_frame=ids_per_frame,
        )
        frames = texts.orderBy("doc_id", xxhash64("text")).mapInArrow(
            encode, "frame binary"
        )
        writer = frames.select(col("frame").cast("string")).write.option(
            "maxRecordsPerFile", frames_per_shard
        )
        writer.text(
            f"{corpus._folder}/shards", compression="none", lineSep=END_MARK.decode()
        )
        corpus._write_manifest()
        return corpus

    def manifest(self) -> DataFrame:
        """Return one row per shard file with its name, document and token counts, and global ``start`` offset."""
        return self._spark.read.schema(_MANIFEST).json(f"{self._folder}/manifest")

    def documents(self, *id_exprs: Column | str) -> DataFrame:
        """Decode the shards into one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

        ``ids`` holds contiguous little-endian 32-bit integers. If given, ``id_exprs`` replace that column and are
        evaluated before the join with the manifest. A corrupt frame fails the query.
        """
        decoded = self._stored_frames().mapInArrow(_documents, _DOCUMENT)
        projected = decoded.select(
            "shard", "doc_id", "offset", "n_tokens", *(id_exprs or ["ids"])
        )
        joined = projected.join(
            self.manifest().selectExpr("shard", "start - first_offset AS _shift"),
            "shard",
        )
        return joined.select(
            "doc_id",
            (col("offset") + col("_shift")).alias("start"),
            *projected.columns[3:],
        )

    def _stored_frames(self) -> DataFrame:
        records = self._spark.read.text(
            f"{self._folder}/shards", lineSep=END_MARK.decode()
        )
        return records.selectExpr(
            "_metadata.file_name AS shard", "CAST(value AS BINARY) AS frame"
        )

    def _write_manifest(self) -> None:
        """Write the manifest from the committed files' headers. The running total only scans one row per file."""
        header_schema = ", ".join(f"{name} bigint" for name in Header._fields)
        header = apply_arrow_kernel(
            substring("frame", 1, HEADER_BYTES), lambda: _parse_headers, header_schema
        )
        totals = (
            F.sum(f"header.{name}").alias(name) for name in ("n_documents", "n_tokens")
        )
        headers = self._stored_frames().select("shard", header.alias("header"))
        shards = headers.groupBy("shard", "header.part").agg(
            F.min("header.offset").alias("first_offset"), *totals
        )
        running_total = F.sum("n_tokens").over(
            Window.partitionBy(lit(0)).orderBy("part", "first_offset")
        )
        shards.withColumn("start", running_total - col("n_tokens")).write.json(
            f"{self._folder}/manifest"
        )
