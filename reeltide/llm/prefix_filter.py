"""An exact prefix filter for texts that share MinHash buckets only because they share a template.

Two sets can reach Jaccard similarity ``t`` only if their symmetric difference is at most ``(1 - t) / (1 + t)`` of their
combined size. A text is *prefix-filterable* if more than that fraction of its shingles are rare, so two such texts can
match only if they share a rare shingle. The rarest shared shingle is in both prefixes, where a text's prefix is its
rarest shingles, one more than any matching text may lack (Chaudhuri, Ganti and Kaushik, ICDE 2006).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from reeltide.llm.corpus import DOCUMENT_KEY
from reeltide.operators.joins import lookup_join
from reeltide.runtime.scratch import Materializer

# Safety margin for both bounds, in shingles. Far larger than any floating-point rounding error.
_MARGIN = 1e-6


def find_prefix_filterable_texts(
    shingle_sets: DataFrame,
    threshold: float,
    max_doc_freq: int,
    materializer: Materializer,
) -> DataFrame:
    """Return the prefix-filterable texts and their join keys, given a materialised table of keys and ``shingles``.

    A shingle is rare if it is in at most ``max_doc_freq`` texts. The join keys (``clues``) are the rare, shared
    shingles in a text's prefix.
    """
    exploded = shingle_sets.select(
        *DOCUMENT_KEY,
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = materializer(
        exploded.groupBy("shingle")
        .agg(count("*").alias("n_owners"))
        .filter("n_owners > 1"),
        "shared",
    )
    rare_shingle = when(col("n_owners") <= max_doc_freq, struct("n_owners", "shingle"))
    doc_stats = (
        lookup_join(exploded, shared_shingles, ["shingle"], "left", spread_by="variant")
        .groupBy(*DOCUMENT_KEY, "size")
        .agg(
            count_if(isnull("n_owners")).alias("n_private"),
            sort_array(collect_list(rare_shingle)).alias("rare"),
        )
    )
    size = col("size")
    n_unshared = col("n_private")
    is_filterable = (
        n_unshared + F.size("rare") > size * (1 - threshold) / (1 + threshold) + _MARGIN
    )
    n_join_keys = greatest(
        floor(size * (1 - threshold) + _MARGIN) + 1 - n_unshared, lit(0)
    ).cast("int")
    return materializer(
        doc_stats.filter(is_filterable).select(
            *DOCUMENT_KEY, F.slice("rare.shingle", 1, n_join_keys).alias("clues")
        ),
        "aloof",
    )
