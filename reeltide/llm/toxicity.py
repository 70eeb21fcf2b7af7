"""A toxicity classifier: a linear model over character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (ACL 2012), using logistic loss so that scores are probabilities.
N-gram features are binary, so an insult has the same weight regardless of text length.
"""

from __future__ import annotations

import codecs
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from reeltide.functions.columns import ColumnLike
from reeltide.llm.batches import (
    Kernel,
    get_bytes_and_offsets,
    apply_arrow_kernel,
    configure_python_workers,
    lengths_to_offsets,
    iter_slices,
    with_struct_fields,
)
from reeltide.llm.corpus import empty_if_null
from reeltide.llm.jaccard_join import link_near_duplicates
from reeltide.llm.logistic import probability
from reeltide.llm.ridge import fit_ridge, build_sparse_vectors
from reeltide.runtime.scratch import Materializer, materialize, working_tables

log = logging.getLogger(__name__)

GRAM_LENGTHS = (4, 5, 6)
MAX_EXAMPLES = 40_000

# Hashing makes several passes over every character, so it is fastest when a batch fits in the CPU cache.
_BATCH_BYTES = 1 << 16
# Bytes of text counted per step, and counts buffered before flushing to Spark. Both bound task memory.
_BYTES_PER_TALLY = 1 << 17
_MAX_HELD_COUNTS = 1 << 20
_HASH_BITS = 23
# An odd multiplier near 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LABELS = ("clean", "toxic")


def _iter_code_point_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and code points for the texts, lowercased and padded with a space on each side.

    Chunk size is bounded regardless of text length. Chunks overlap so that every n-gram is fully contained in one.
    """
    space = pa.scalar(" ", texts.type)
    padded = pc.utf8_lower(
        pc.binary_join_element_wise(space, texts, space, pa.scalar("", texts.type))
    )
    data = get_bytes_and_offsets(padded)[0]
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    byte_chunks = (
        data[start : start + 2 * _BATCH_BYTES].tobytes()
        for start in range(0, len(data), 2 * _BATCH_BYTES)
    )
    chunk, end = "", 0
    for decoded in codecs.iterdecode(byte_chunks, "utf-8"):
        chunk = chunk[1 - max(GRAM_LENGTHS) :] + decoded
        end = end + len(decoded)
        row_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32),
            np.diff(offsets.clip(end - len(chunk), end)),
        )
        yield row_indices, np.maximum(
            np.frombuffer(chunk.encode("utf-32-le"), "<u4"), ord(" ")
        )


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash of every n-gram. N-grams in a chunk overlap may appear twice."""
    for row_indices, code_points in _iter_code_point_chunks(texts):
        hashes = code_points * _HASH_MULTIPLIER
        for length in range(2, max(GRAM_LENGTHS) + 1):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[length - 1 :]
            ) * _HASH_MULTIPLIER
            if length in GRAM_LENGTHS:
                within_text = row_indices[: len(hashes)] == row_indices[length - 1 :]
                yield row_indices[length - 1 :][within_text], hashes[
                    within_text
                ] >> 32 - _HASH_BITS


def _distinct_pairs(
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, value) pairs, deduplicating periodically to limit memory use."""

    def deduplicate(arrays: list[np.ndarray]) -> np.ndarray:
        pairs = np.concatenate(arrays)
        pairs.sort()
        return np.concatenate([pairs[:1], pairs[1:][pairs[1:] != pairs[:-1]]])

    pending, n_new = [np.zeros(0, np.int64)], 0
    for row_indices, values in batches:
        pending.append(row_indices.astype(np.int64) << _HASH_BITS | values)
        n_new += len(values)
        if n_new > 16 * _BATCH_BYTES:
            pending, n_new = [deduplicate(pending)], 0
    pairs = deduplicate(pending)
    return pairs >> _HASH_BITS, pairs & (1 << _HASH_BITS) - 1


def _iter_weighted_ngrams(
    examples: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each batch slice, yield the sorted ``2 * n-gram + label`` keys and the total example weight per key."""
    for batch in examples:
        for batch_slice in iter_slices(
            batch.select(["text", "toxic", "weight"]).to_struct_array(),
            _BYTES_PER_TALLY,
        ):
            texts, labels, weights = batch_slice.flatten()
            row_indices, grams = _distinct_pairs(_iter_ngram_hashes(texts))
            keys, inverse = np.unique(
                2 * grams.astype(np.int32) + labels.to_numpy()[row_indices],
                return_inverse=True,
            )
            yield keys, np.bincount(inverse, weights.to_numpy()[row_indices])


def _count_ngrams(examples: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield sparse partial sums of each n-gram's weighted document frequency in clean and toxic texts."""

    def build_batches() -> list[pa.RecordBatch]:
        counts = pa.table(
            {"gram": keys >> 1, "clean": sums * (~keys & 1), "toxic": sums * (keys & 1)}
        )
        return counts.to_batches(_MAX_HELD_COUNTS // 16)

    keys, sums = np.zeros(0, np.int32), np.zeros(0)
    for batch_keys, weights in _iter_weighted_ngrams(examples):
        idx = np.searchsorted(keys, batch_keys)
        is_new = np.append(keys, -1)[idx] != batch_keys
        sums[idx[~is_new]] += weights[~is_new]
        keys, sums = np.insert(keys, idx[is_new], batch_keys[is_new]), np.insert(
            sums, idx[is_new], weights[is_new]
        )
        if len(keys) >= _MAX_HELD_COUNTS:
            yield from build_batches()
            keys, sums = keys[:0], sums[:0]
    yield from build_batches()


def _feature_indices(texts: pa.Array, feature_of: np.ndarray) -> pa.Array:
    def lookup_features(
        row_indices: np.ndarray, grams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        features = feature_of[grams]
        matches = np.flatnonzero(features)
        return row_indices[matches], features[matches] - 1

    row_indices, features = _distinct_pairs(
        lookup_features(*batch) for batch in _iter_ngram_hashes(texts)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=len(texts))),
        features.astype(np.int32),
    )


def _make_ngram_lookup(grams: list[int]) -> Kernel:
    """Build a kernel that returns the sorted indices of the ``grams`` present in each text."""
    feature_of = np.zeros(1 << _HASH_BITS, np.min_scalar_type(len(grams)))
    feature_of[grams] = np.arange(1, len(grams) + 1)
    return partial(_feature_indices, feature_of=feature_of)


def _make_scorer(grams: list[int], weights: np.ndarray) -> Kernel:
    """Build a kernel that sums the weights of the ``grams`` in each text. There may be too many for a query plan."""
    lookup_features = _make_ngram_lookup(grams)

    def sum_weights(texts: pa.Array) -> pa.Array:
        feature_lists = lookup_features(texts)
        row_indices, features = (
            fn(feature_lists).to_numpy()
            for fn in (pc.list_parent_indices, pc.list_flatten)
        )
        return pa.array(
            np.bincount(row_indices, weights[features], len(texts)), pa.float64()
        )

    return sum_weights


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes, their log-count ratios, and the linear model fitted on those ratios."""

    grams: list[int]
    ratios: list[float]
    coefficients: list[float]
    intercept: float

    def score(self, text: ColumnLike) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored as having no features.

        A model with no n-grams has no evidence of toxicity, so it scores every text as 0.
        """
        if not self.grams:
            return lit(0.0)
        kernel_factory = partial(
            _make_scorer, self.grams, np.multiply(self.ratios, self.coefficients)
        )
        weight_sum = apply_arrow_kernel(
            make_valid_utf8(empty_if_null(text)), kernel_factory, "double", _BATCH_BYTES
        )
        return probability(weight_sum + self.intercept)


def sample_labelled_texts(
    documents_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` distinct ``text, toxic`` pairs by hash. Only the sampled keys are broadcast.

    Texts are deduplicated first, so duplicates cannot fill the sample. Labels with a null id or a value other than
    0 or 1 are ignored. An id with both labels is treated as toxic.
    """
    valid_labels_df = (
        labels_df.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = documents_df.select("doc_id", xxhash64("text").alias("draw"), "text")
    deduped_df = (
        texts.join(valid_labels_df, "doc_id")
        .groupBy("draw", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    deduped_df = materialize(deduped_df, "labelled")
    # Downsample first to avoid every task sending a full local top-k to the task that applies the global limit.
    downsampled_df = deduped_df.filter(
        col("draw") % max(deduped_df.count() // (2 * max_examples), 1) == 0
    )
    sampled_keys_df = downsampled_df.orderBy("draw", "toxic").limit(max_examples)
    return (
        texts.join(broadcast(sampled_keys_df), ["doc_id", "draw"])
        .select("text", "toxic")
        .distinct()
    )


def _weight_examples(texts: DataFrame, materializer: Materializer) -> DataFrame:
    """Deduplicate ``text, toxic`` and add a ``weight`` that sums to 1 over near duplicates with the same label."""
    texts = materializer(
        texts.distinct().withColumn("doc_id", xxhash64("text", "toxic")), "examples"
    )
    near_duplicates_df = link_near_duplicates(texts).filter("n_links > 0")
    members_df = materializer(
        near_duplicates_df.join(texts.select("doc_id", "toxic"), "doc_id"), "members"
    )
    cluster_weights_df = members_df.groupBy("class_id", "toxic").agg(
        (1 / F.count("*")).alias("weight")
    )
    weights_df = materializer(
        members_df.join(cluster_weights_df, ["class_id", "toxic"]).select(
            "doc_id", "weight"
        ),
        "weights",
    )
    return (
        texts.join(weights_df, "doc_id", "left").drop("doc_id").fillna({"weight": 1.0})
    )


def _log_count_ratios(
    counts_df: DataFrame, n_texts: dict[str, float], min_g_statistic: float
) -> DataFrame:
    """Return ``gram, ratio`` for each n-gram whose G-test statistic against the label reaches ``min_g_statistic``."""
    totals = counts_df.agg(
        *(coalesce(F.sum(col(label) + 1), lit(1)).alias(label) for label in n_texts)
    ).first()
    ratio = F.log((col("toxic") + 1) / totals["toxic"]) - F.log(
        (col("clean") + 1) / totals["clean"]
    )

    def log_likelihood(count: Column, total: float) -> Column:
        return sum(
            when(n > 0, n * F.log(n / total)).otherwise(0)
            for n in (count, total - count)
        )

    per_class_loglik = sum(
        log_likelihood(col(label), total) for label, total in n_texts.items()
    )
    g_statistic = 2 * (
        per_class_loglik
        - log_likelihood(col("toxic") + col("clean"), sum(n_texts.values()))
    )
    return counts_df.filter(g_statistic >= min_g_statistic).select(
        "gram", ratio.alias("ratio")
    )


def _make_vectorizer(grams: list[int], ratios: np.ndarray) -> Kernel:
    lookup_features = _make_ngram_lookup(grams)
    return lambda texts: build_sparse_vectors(lookup_features(texts), ratios)


def _fit(
    texts: DataFrame,
    total_weight: float,
    grams: list[int],
    ratios: np.ndarray,
    penalty: float,
    materializer: Materializer,
) -> ToxicityModel:
    """Fit the ridge model on texts whose weights sum to ``total_weight``, materializing sparse vectors in one pass."""
    features = apply_arrow_kernel(
        col("text"), partial(_make_vectorizer, grams, ratios), VectorUDT(), _BATCH_BYTES
    )
    train_df = materializer(
        texts.select(features.alias("features"), col("toxic").alias("label"), "weight"),
        "features",
    )
    coefficients, intercept = fit_ridge(train_df, len(grams), total_weight, penalty)
    return ToxicityModel(grams, ratios.tolist(), coefficients.tolist(), intercept)


def train(
    examples: DataFrame, min_g_statistic: float = 12.0, penalty: float = 2.0
) -> ToxicityModel:
    """Train a model on the output of :func:`sample_labelled_texts`. Null text is treated as empty.

    Exact and near duplicates with the same label count as one example; otherwise all their n-grams would appear to
    predict that label. N-grams below ``min_g_statistic`` are dropped because their spurious correlations would
    accumulate in long texts; all others are kept. Counting and fitting run on the executors. With no examples, only
    one class, or no informative n-grams, this logs a warning and returns an empty model that rejects nothing.
    """
    spark = examples.sparkSession
    configure_python_workers(spark)
    texts = examples.select(
        make_valid_utf8(empty_if_null("text")).alias("text"), col("toxic").cast("int")
    )
    with working_tables(spark, "toxicity") as materializer:
        texts = _weight_examples(texts.filter(col("toxic").isin(0, 1)), materializer)
        partial_df = texts.mapInArrow(
            _count_ngrams, "gram int, clean double, toxic double"
        )
        counts_df = materializer(
            partial_df.groupBy("gram").agg(
                *(F.sum(name).alias(name) for name in _LABELS)
            ),
            "counts",
        )
        weight_by_label = dict(texts.groupBy("toxic").sum("weight").collect())
        n_texts = {
            name: weight_by_label.get(label, 0.0) for label, name in enumerate(_LABELS)
        }
        selected_grams = (
            _log_count_ratios(counts_df, n_texts, min_g_statistic)
            .toArrow()
            .sort_by("gram")
        )
        grams = selected_grams["gram"].to_pylist()
        ratios = selected_grams["ratio"].to_numpy()
        if grams and all(n_texts.values()):
            return _fit(
                texts, sum(n_texts.values()), grams, ratios, penalty, materializer
            )
    log.warning(
        "nothing tells the %(toxic).0f toxic examples from the %(clean).0f clean ones",
        n_texts,
    )
    return ToxicityModel([], [], [], 0.0)


def with_toxicity(
    df: DataFrame, model: ToxicityModel, text: ColumnLike = "text"
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 when ``score >= 0.5``), overwriting existing columns with these names.

    Scores depend only on the text, so duplicate rows score the same. There is no shuffle; empty input stays empty.
    """
    return with_struct_fields(
        df,
        model.score(text),
        lambda score: {"score": score, "predicted": (score >= 0.5).cast("int")},
    )


def drop_toxic(
    df: DataFrame, model: ToxicityModel, text: ColumnLike = "text"
) -> DataFrame:
    """Filter out rows that :func:`with_toxicity` would predict as toxic, leaving the columns unchanged.

    Null and empty texts are always kept, even if the model was trained on mostly toxic examples.
    """
    return df.filter((model.score(text) < 0.5) | (empty_if_null(text) == ""))
