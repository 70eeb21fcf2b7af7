"""Joins that handle key skew and minimize shuffling of large tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from reeltide.functions.columns import ColumnLike, as_comparable_struct, nested_literal
from reeltide.runtime.sizing import fits_broadcast, get_rows_per_slice

# Only the hottest keys are salted. Each remaining key holds less than 1/256 of the rows and is joined unsalted.
MAX_HOT_KEYS = 256
_MAX_SALTS = 10_000
_SAMPLES_PER_SLICE = 40
_SLICES_PER_TASK = 2

# Cap the Bloom filter's 64-bit words to bound the broadcast size. Above the key limit it is too saturated to be useful.
_BLOOM_FILTER_WORDS = 1 << 20
_MAX_BLOOM_FILTER_KEYS = 32 * _BLOOM_FILTER_WORDS


def _plan_salting(df: DataFrame, keys: Sequence[str]) -> tuple[dict[int, int], int]:
    """Estimate the salt counts and partition count from a sample of ``df``.

    Returns a mapping from key hash to number of salts, for keys that fill at least a quarter of a slice, and the
    number of partitions needed for each to hold only a few slices.
    """
    rows_per_slice = get_rows_per_slice(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key_hash"))
        .count()
    )
    hot_keys = (
        sample_counts.filter(col("count") >= _SAMPLES_PER_SLICE / 4)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    # Hashes are never null, so null is a safe sentinel for the total across all keys.
    counts = dict(
        hot_keys.union(sample_counts.select(lit(None), F.sum("count"))).collect()
    )
    n_partitions = math.ceil(
        (counts.pop(None) or 0) / fraction / rows_per_slice / _SLICES_PER_TASK
    )
    return {
        key_hash: min(count, _MAX_SALTS) for key_hash, count in counts.items()
    }, n_partitions


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: ColumnLike,
    skewed_like: DataFrame | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a large table to a lookup with few rows per key: ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    The lookup is broadcast only if it is below the session's broadcast threshold. Otherwise the hot keys are salted:
    their rows are distributed by a hash of ``spread_by``, and only their lookup rows are replicated per salt. Adaptive
    query execution (AQE) is not enough here, as it does not split a skewed join adjacent to an aggregation on the same
    keys. It also does not add partitions, so the join uses more than ``spark.sql.shuffle.partitions`` if each
    partition would otherwise be too large to sort.

    Hot keys and input size are estimated from a sample of ``df``, or of ``skewed_like`` if given as a cheaper proxy.
    The sample affects only partitioning, never the result.
    """
    join_keys = list(keys)
    output_cols = df.columns + [
        name for name in lookup.columns if name not in keys and how in ("left", "inner")
    ]
    if fits_broadcast(lookup):
        lookup, salt_counts, n_partitions = broadcast(lookup), {}, 0
    else:
        salt_counts, n_partitions = _plan_salting(
            df if skewed_like is None else skewed_like, keys
        )
    if salt_counts:
        key_hash = xxhash64(
            *(col(key).try_cast(df.schema[key].dataType) for key in keys)
        )
        hot_key_position = array_position(
            nested_literal(list(salt_counts), "array<bigint>"), key_hash
        ).cast("int")
        n_salts = nested_literal([1, *salt_counts.values()], "array<int>")[
            hot_key_position
        ]
        df = df.withColumn("_salt", pmod(xxhash64(spread_by), n_salts).cast("int"))
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        join_keys.append("_salt")
    if nulls_match:
        df, lookup = df.withColumn(
            "_key", as_comparable_struct(join_keys)
        ), lookup.withColumn("_key", as_comparable_struct(join_keys)).drop(*join_keys)
        join_keys = ["_key"]
    if n_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        df = df.repartition(n_partitions, *join_keys)
    return df.join(lookup, join_keys, how).select(*output_cols)


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup`` and rows that definitely do not.

    This lets most of a large table skip the shuffle when joined to a few million keys. The Bloom filter sets three
    bits per key. All rows are candidates when ``lookup`` is small enough to broadcast or too large for the filter.
    ``lookup`` is read several times, so it should be materialized. Its key types must match those of ``df``.
    """
    if fits_broadcast(lookup) or lookup.count() > _MAX_BLOOM_FILTER_KEYS:
        return df, df.limit(0)
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, _BLOOM_FILTER_WORDS)
    bit_positions = (
        pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (40, 46, 52)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def bloom_filter_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup``, shuffling only the candidate rows from :func:`split_by_bloom_filter`.

    Supports ``inner``, ``left``, ``left_semi`` and ``left_anti`` joins.
    """
    candidates, unmatched = split_by_bloom_filter(df, lookup, keys)
    joined = candidates.join(lookup, list(keys), how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )
