"""Score URLs by the log-likelihood ratio between character-level language models of accepted and rejected URLs.

Each is a variable-order Markov model with Witten-Bell smoothing: a character's probability given a context is
interpolated with its probability given the next shorter context, and unseen contexts back off entirely. Counts stay
in Spark and are never pruned, so model size can grow with the training data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    log,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    substring,
    when,
)

from reeltide.operators.joins import lookup_join
from reeltide.runtime.scratch import Materializer, materialize

ORDER = 4

_CLASSES = ("accepted", "rejected")
# Control characters used as start-of-URL and end-of-URL markers.
_START, _END = "\x02", "\x03"
# The base distribution is uniform over this many characters.
_ALPHABET_SIZE = 256


def _char_ngrams(url: Column, order: int) -> Column:
    """Return an n-gram for each URL character and the end marker, including the preceding ``order`` characters."""
    padded = concat(lit(_START * order), url, lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _explode_contexts(grams_df: DataFrame, order: int) -> DataFrame:
    """Explode each ``gram`` into one row per ``context`` of length 0 to ``order``, with its last ``character``."""
    contexts = array(
        *(substring("gram", order + 1 - length, length) for length in range(order + 1))
    )
    return grams_df.withColumn("character", right("gram", lit(1))).withColumn(
        "context", explode(contexts)
    )


def _log_probability(name: str) -> Column:
    """Compute an n-gram's smoothed log probability for one class from its ``levels``, shortest context first."""

    def interpolate(backoff_prob: Column, level: Column) -> Column:
        count = level[f"{name}_count"]
        total = level[name]["total"]
        n_distinct = level[name]["kinds"]
        return when(
            total > 0, (count + n_distinct * backoff_prob) / (total + n_distinct)
        ).otherwise(backoff_prob)

    return log(aggregate("levels", lit(1 / _ALPHABET_SIZE), interpolate))


@dataclass(frozen=True)
class UrlModels:
    """Per-class counts of each ``character`` following each ``context`` of up to ``order`` characters."""

    counts: DataFrame
    order: int

    @classmethod
    def fit(cls, examples: DataFrame, order: int = ORDER) -> UrlModels:
        """Fit both models by counting n-grams over all ``url, accepted`` rows."""
        grams_df = examples.select(
            explode(_char_ngrams(col("url"), order)).alias("gram"), "accepted"
        )
        gram_counts_df = grams_df.groupBy("gram").agg(
            count_if("accepted").alias("accepted"),
            count_if(~col("accepted")).alias("rejected"),
        )
        sum_exprs = (F.sum(name).alias(f"{name}_count") for name in _CLASSES)
        return cls(
            materialize(
                _explode_contexts(gram_counts_df, order)
                .groupBy("context", "character")
                .agg(*sum_exprs),
                "urls",
            ),
            order,
        )

    def scores(self, urls_df: DataFrame, materializer: Materializer) -> DataFrame:
        """Map ``url_key, url`` to ``url_key, score``: the accept/reject log-likelihood ratio in nats per character."""
        grams_df = urls_df.select(
            "url_key", explode(_char_ngrams(col("url"), self.order)).alias("gram")
        )
        ratios_df = materializer(
            self._log_ratios(
                materializer(grams_df.select("gram").distinct(), "grams"), materializer
            ),
            "ratios",
        )
        scored_df = lookup_join(
            grams_df, ratios_df, ["gram"], "inner", spread_by="url_key"
        )
        return scored_df.groupBy("url_key").agg(avg("log_ratio").alias("score"))

    def _log_ratios(self, grams_df: DataFrame, materializer: Materializer) -> DataFrame:
        def summarize_context(count: Column) -> Column:
            return struct(
                F.sum(count).alias("total"), count_if(count > 0).alias("kinds")
            )

        stat_exprs = (
            summarize_context(col(f"{name}_count")).alias(name) for name in _CLASSES
        )
        context_stats_df = self.counts.groupBy("context").agg(*stat_exprs)
        exploded_df = _explode_contexts(grams_df, self.order)
        with_stats_df = lookup_join(
            exploded_df,
            materializer(context_stats_df, "contexts"),
            ["context"],
            "left",
            "gram",
        )
        with_counts_df = lookup_join(
            with_stats_df,
            self.counts,
            ["context", "character"],
            "left",
            "gram",
            skewed_like=exploded_df,
        ).fillna(0)
        level = struct(
            F.length("context"), *_CLASSES, *(f"{name}_count" for name in _CLASSES)
        )
        accepted_log_prob, rejected_log_prob = map(_log_probability, _CLASSES)
        levels_df = with_counts_df.groupBy("gram").agg(
            sort_array(collect_list(level)).alias("levels")
        )
        return levels_df.select(
            "gram", (accepted_log_prob - rejected_log_prob).alias("log_ratio")
        )
