"""Score texts against arbitrary labels by word co-occurrence with label names, without annotations or a pretrained model.

A word's weight for a label measures how much more frequent it is in texts that mention the label than in the whole
corpus. Only positive weights are kept. A text with no informative words therefore scores all labels equally, and a
label that is never mentioned gets the baseline score rather than being ruled out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    log,
    lower,
    pmod,
    size,
    transform,
    when,
)

from reeltide.functions.columns import bind, nested_literal, with_column_evaluated_once
from reeltide.functions.text import video_text
from reeltide.learning.text import N_BUCKETS, tokenise_text

# Sentinel for marginal counts: "all texts" in the label column and "any word" in the bucket column.
_ANY = -1
# Additive smoothing applied to the expected co-occurrence count of a word and a label name.
_COOCCURRENCE_SMOOTHING = 1.0


def _token_hash_buckets(text: Column) -> Column:
    return array_distinct(
        transform(
            tokenise_text(text, "words"), lambda word: pmod(F.hash(word), N_BUCKETS)
        )
    )


@dataclass(frozen=True)
class LabelNameScorer:
    """Scorer that stores, for each mentioned label, the associated word hash buckets and their weights."""

    evidence: dict[str, tuple[np.ndarray, np.ndarray]]
    name: str = "label-name-association"

    @classmethod
    def fit(cls, records_df: DataFrame, labels: Sequence[str]) -> LabelNameScorer:
        """Count co-occurrences over the full text of all records. Texts mentioning several labels count as unlabelled."""
        labels = list(dict.fromkeys(labels))
        names = nested_literal([label.lower() for label in labels], "array<string>")
        label_ids = nested_literal(
            [i for i, label in enumerate(labels) if label.strip()], "array<int>"
        )
        mentioned_ids = bind(
            lower("text"),
            lambda text: F.filter(label_ids, lambda i: text.contains(names[i])),
        )
        single_label = when(size("named") == 1, col("named")).otherwise(array())
        counts_df = (
            with_column_evaluated_once(
                records_df.select(video_text("snippet").alias("text")),
                "named",
                mentioned_ids,
            )
            .select(
                single_label.alias("sole"),
                explode(array_append(_token_hash_buckets(col("text")), _ANY)).alias(
                    "bucket"
                ),
            )
            .select("bucket", explode(array_append("sole", _ANY)).alias("label"))
            .groupBy("bucket", "label")
            .count()
        )
        bucket_total, label_total = (
            F.max("count").over(Window.partitionBy(key)) for key in ("bucket", "label")
        )
        expected = bucket_total / max(records_df.count(), 1) * label_total
        weights_df = counts_df.withColumn(
            "weight", log(col("count") / (expected + _COOCCURRENCE_SMOOTHING))
        )
        positive_df = weights_df.filter(
            (col("weight") > 0) & (col("label") != _ANY) & (col("bucket") != _ANY)
        )
        rows = (
            positive_df.groupBy("label")
            .agg(collect_list("bucket"), collect_list("weight"))
            .collect()
        )
        return cls(
            {
                labels[label_id]: (np.array(buckets), np.array(weights))
                for label_id, buckets, weights in rows
            }
        )

    def score(
        self, df: DataFrame, text: Column, labels: Sequence[str], output_col: str
    ) -> DataFrame:
        label_weights = [
            (i, *self.evidence[label])
            for i, label in enumerate(labels)
            if label in self.evidence
        ]
        weights_bc = df.sparkSession.sparkContext.broadcast(label_weights)
        n_labels = len(labels)
        n_buckets = N_BUCKETS

        @arrow_udf("array<double>")
        def score_udf(bucket_lists: pa.Array) -> pa.Array:
            row_indices = bucket_lists.value_parent_indices().to_numpy()
            word_buckets = bucket_lists.flatten().to_numpy()
            logits = np.zeros((len(bucket_lists), n_labels))
            for label_index, buckets, weights in weights_bc.value:
                squared_weights = np.bincount(buckets, weights**2, n_buckets)
                logits[:, label_index] = np.bincount(
                    row_indices, squared_weights[word_buckets], len(bucket_lists)
                )
            # The L2 norm lets one highly informative word outweigh the many weak ones that accumulate in a long text.
            logits = np.sqrt(logits)
            scores = np.exp(logits - logits.max(axis=1, initial=0, keepdims=True))
            return pa.ListArray.from_arrays(
                np.arange(len(bucket_lists) + 1) * n_labels, scores.ravel()
            )

        return with_column_evaluated_once(
            df, output_col, score_udf(coalesce(_token_hash_buckets(text), array()))
        )
