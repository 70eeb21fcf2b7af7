"""Self-join a corpus on the Jaccard similarity of word shingles and cluster the resulting near-duplicates.

1. Exact duplicates are collapsed to one representative text.
2. Texts that share a MinHash bucket are candidates. Pairs are never materialized as rows, because one bucket may hold a
   third of the corpus. Instead, candidates are partitioned into tiles of bounded size, co-locating likely matches.
3. Each text is replicated to every pair of its own tile and a tile containing one of its candidates. Within a tile
   pair, candidate pairs are pruned by their posterior and verified (:mod:`reeltide.llm.minhash`), and only link counts
   and a spanning forest are emitted.
4. The connected components of the forests are the clusters.

A text is therefore shuffled about once per candidate, and hundreds of times less often in a large cluster. The core of
such a cluster, the texts so close to its consensus that any two are provably similar, needs no internal comparisons and
takes linear time. So do texts that only share a template, which are compared only if they also share a rare shingle
(:mod:`reeltide.llm.prefix_filter`). A text between these two cases is compared with its whole cluster, with the work
spread evenly across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    first,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from reeltide.functions.columns import bind
from reeltide.llm.corpus import (
    DOCUMENT_KEY,
    join_deduplicated,
    to_keyed_documents,
    from_keyed_documents,
)
from reeltide.llm.meetings import (
    DOCUMENT_KEY_SCHEMA,
    description,
    meet,
    shingle_set,
    sketch,
)
from reeltide.llm.minhash import SimilarityConfig
from reeltide.llm.prefix_filter import find_prefix_filterable_texts
from reeltide.operators.components import connected_components
from reeltide.operators.joins import (
    lookup_join,
    split_by_bloom_filter,
    bloom_filter_join,
)
from reeltide.runtime.scratch import Materializer, materialize, working_tables

TEXTS_PER_TILE = 400

_CORE = f"struct<party: bigint, n_tiles: bigint, first: {DOCUMENT_KEY_SCHEMA}, n_copies: bigint>"
_SEATED = [*DOCUMENT_KEY, "n_copies", "tile", "core"]


def _assign_home_groups(distinct_texts: DataFrame, keep: Materializer) -> DataFrame:
    """Return texts that share a bucket, with those ``buckets`` and a ``home`` group: the smallest id in any of them."""
    assignments = distinct_texts.select(
        *DOCUMENT_KEY, explode("buckets").alias("bucket")
    )
    shared_buckets = (
        assignments.groupBy("bucket")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    shared_buckets = keep(shared_buckets.drop("n"), "buckets")
    home_groups = (
        lookup_join(
            split_by_bloom_filter(assignments, shared_buckets, ["bucket"])[0],
            shared_buckets,
            ["bucket"],
            "inner",
            "variant",
            skewed_like=assignments,
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min("first").alias("home"), collect_list("bucket").alias("buckets"))
    )
    return keep(
        home_groups.join(
            distinct_texts.select(*DOCUMENT_KEY, "n_copies", "weight"), DOCUMENT_KEY
        ),
        "homes",
    )


def _tile_index() -> Column:
    return coalesce(pmod(xxhash64(*DOCUMENT_KEY), "n_tiles"), lit(0))


def _find_core_members(
    texts: DataFrame,
    large_group_members: DataFrame,
    similarity: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Return the core of each multi-tile home group: texts that are guaranteed to all match each other.

    The consensus is the set of shingles found in most texts of one tile. Two texts that together lack ``m`` of them and
    add ``x`` others have a Jaccard similarity of at least ``(size - m) / (size + x)``. A core text uses at most half of
    the margin that the threshold allows.
    """
    shingles = shingle_set(col("text"), similarity).alias("shingles")
    members = keep(
        bloom_filter_join(texts, large_group_members, DOCUMENT_KEY).select(
            *DOCUMENT_KEY, "home", "n_tiles", shingles
        ),
        "shingles",
    )
    sampled_shingles = members.filter(_tile_index() == 0).select(
        "home", explode("shingles").alias("shingle")
    )
    is_majority = 2 * col("count") > F.max("count").over(Window.partitionBy("home"))
    majority_shingles = (
        sampled_shingles.groupBy("home", "shingle")
        .count()
        .withColumn("agreed", is_majority)
        .filter("agreed")
    )
    consensus = keep(
        majority_shingles.groupBy("home").agg(
            collect_list("shingle").alias("consensus")
        ),
        "consensus",
    )

    size = F.size("consensus")
    overlap = F.size(array_intersect("shingles", "consensus"))
    is_core = bind(
        overlap,
        lambda n: 2 * n - size
        > similarity.threshold * (size + 2 * (F.size("shingles") - n)),
    )
    return (
        lookup_join(members, consensus, ["home"], "inner", "variant")
        .filter(is_core)
        .select(*DOCUMENT_KEY)
        .distinct()
    )


def _explode_buckets(tiles: DataFrame, buckets: str = "buckets") -> DataFrame:
    return tiles.select(
        *_SEATED, explode(buckets).alias("bucket"), lit(False).alias("aloof")
    )


def _apply_prefix_filter(
    texts: DataFrame,
    tiles: DataFrame,
    similarity: SimilarityConfig,
    texts_per_tile: int,
    keep: Materializer,
) -> DataFrame:
    """Return bucket assignments, flagging prefix-filterable texts in oversized buckets as ``aloof``.

    Each such text also gets one extra assignment per rare shingle in its ``clues``.
    """
    assignments = _explode_buckets(tiles)
    oversized_buckets = (
        assignments.filter("core IS NULL")
        .groupBy("bucket")
        .count()
        .filter(col("count") > texts_per_tile)
    )
    oversized_buckets = keep(
        oversized_buckets.select("bucket", lit(True).alias("overfull")), "overfull"
    )
    if oversized_buckets.isEmpty():
        return assignments
    assignments = lookup_join(
        assignments, oversized_buckets, ["bucket"], "left", "variant"
    )
    oversized_members = keep(
        assignments.filter("overfull AND core IS NULL")
        .select(*DOCUMENT_KEY)
        .distinct(),
        "throng",
    )
    shingle_sets = join_deduplicated(texts, oversized_members).select(
        *DOCUMENT_KEY, shingle_set(col("text"), similarity).alias("shingles")
    )
    filterable = find_prefix_filterable_texts(
        keep(shingle_sets, "shingles"), similarity.threshold, texts_per_tile, keep
    )
    flagged = assignments.drop("aloof").join(
        filterable.select(*DOCUMENT_KEY, lit(True).alias("aloof")), DOCUMENT_KEY, "left"
    )
    flagged = flagged.selectExpr(
        *_SEATED, "bucket", "(overfull AND aloof) IS TRUE AS aloof"
    )
    return keep(
        flagged.union(_explode_buckets(tiles.join(filterable, DOCUMENT_KEY), "clues")),
        "seats",
    )


def _build_bucket_assignments(
    texts: DataFrame,
    home_groups: DataFrame,
    similarity: SimilarityConfig,
    texts_per_tile: int,
    keep: Materializer,
) -> DataFrame:
    """Return one row per text and ``bucket``, with its ``tile`` and ``core``.

    ``core`` holds the first text, copy count and tile count of the text's core, or null if the text is not in one.
    """
    n_tiles = ceil(F.sum("weight") / texts_per_tile).alias("n_tiles")
    large_groups = keep(
        home_groups.groupBy("home").agg(n_tiles).filter("n_tiles > 1"), "crowded"
    )
    if large_groups.isEmpty():
        return _explode_buckets(
            home_groups.withColumns(
                {"core": lit(None).cast(_CORE), "tile": xxhash64("home")}
            )
        )
    large_group_members = keep(
        lookup_join(
            home_groups.select(*DOCUMENT_KEY, "home"),
            large_groups,
            ["home"],
            "inner",
            "variant",
        ),
        "crowd",
    )
    core_members = _find_core_members(
        texts, large_group_members, similarity, keep
    ).withColumn("inside", lit(True))
    subgroups = keep(
        home_groups.join(core_members, DOCUMENT_KEY, "left").withColumn(
            "party", xxhash64("home", "inside")
        ),
        "parties",
    )
    core = struct(
        "party",
        n_tiles,
        F.min(struct(*DOCUMENT_KEY)).alias("first"),
        F.sum("n_copies").alias("n_copies"),
    )
    subgroup_sizes = subgroups.groupBy("party").agg(
        n_tiles, when(bool_or("inside"), core).alias("core")
    )
    large_or_core_subgroups = keep(
        subgroup_sizes.filter("n_tiles > 1 OR core IS NOT NULL"), "sizes"
    )
    tiles = lookup_join(
        subgroups, large_or_core_subgroups, ["party"], "left", "variant"
    ).withColumn("tile", xxhash64("party", _tile_index()))
    return _apply_prefix_filter(texts, tiles, similarity, texts_per_tile, keep)


def _find_candidate_tiles(assignments: DataFrame, keep: Materializer) -> DataFrame:
    """Return each text with ``visits``: the tiles it shares a bucket with, excluding those of its own core.

    A bucket lists a core as one entry, however many tiles it spans. Two prefix-filtered (``aloof``) assignments do not
    form a candidate pair.
    """
    core = col("core")
    entry = struct(
        coalesce(core["party"], "tile").alias("name"), core["n_tiles"].alias("n_tiles")
    )
    multi_entry_buckets = (
        assignments.groupBy("bucket")
        .agg(
            collect_set(entry),
            collect_set(when(~col("aloof"), entry)),
            bool_or("aloof"),
        )
        .toDF("bucket", "everyone", "sociable", "has_aloof")
        .filter(F.size("everyone") > 1)
        .selectExpr(
            "bucket",
            "has_aloof",
            "stack(2, false, everyone, true, sociable) AS (aloof, entries)",
        )
        .filter("has_aloof OR NOT aloof")
        .drop("has_aloof")
    )

    def expand_to_tiles(candidate: Column) -> Column:
        core_tiles = transform(
            sequence(lit(0), candidate["n_tiles"] - 1),
            lambda index: xxhash64(candidate["name"], index),
        )
        tile_ids = when(
            candidate["n_tiles"].isNull(), array(candidate["name"])
        ).otherwise(core_tiles)
        return when(candidate["name"] == core["party"], array()).otherwise(tile_ids)

    entries_by_text = (
        lookup_join(
            assignments,
            keep(multi_entry_buckets, "spanning"),
            ["bucket", "aloof"],
            "left",
            spread_by="variant",
        )
        .groupBy(*_SEATED)
        .agg(flatten(collect_list("entries")).alias("entries"))
    )
    candidate_tiles = flatten(
        transform(array_union(array(entry), "entries"), expand_to_tiles)
    )
    return keep(
        entries_by_text.withColumn("visits", candidate_tiles).drop("entries"),
        "itineraries",
    )


def _forests(
    texts: DataFrame, itineraries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return spanning-forest edges ``doc, root, n_links`` from all tile-pair comparisons and from within each core."""
    tile_pairs = (
        join_deduplicated(texts, itineraries.filter(F.size("visits") > 0).drop("core"))
        .select(
            *DOCUMENT_KEY,
            "n_copies",
            "tile",
            "visits",
            description(col("text"), similarity).alias("described"),
        )
        .select(
            *DOCUMENT_KEY,
            "n_copies",
            "tile",
            "described.*",
            explode_outer("visits").alias("visited"),
        )
        .withColumns(
            {
                "low_tile": least("tile", "visited"),
                "high_tile": greatest("tile", "visited"),
            }
        )
        .groupBy("low_tile", "high_tile")
    )
    edges = tile_pairs.applyInArrow(
        lambda members: meet(members, similarity),
        f"doc {DOCUMENT_KEY_SCHEMA}, root {DOCUMENT_KEY_SCHEMA}, n_links bigint",
    )
    core_members = itineraries.filter(col("core").isNotNull())
    return edges.union(
        core_members.select(
            struct(*DOCUMENT_KEY), "core.first", col("core.n_copies") - col("n_copies")
        )
    )


def _find_linked_documents(
    keyed_docs: DataFrame, similarity: SimilarityConfig, texts_per_tile: int
) -> DataFrame:
    """Return ``doc_id, variant, leader, n_links`` per linked document. ``leader`` is its cluster's smallest key."""
    texts = keyed_docs.filter(
        col("doc_id").isNotNull() & col("text").rlike(r"\S")
    ).select(*DOCUMENT_KEY, "text")
    digest = unhex(sha2("text", 256)).alias("digest")
    with working_tables(keyed_docs.sparkSession, "jaccard-join") as keep:
        sketches = keep(
            texts.select(
                *DOCUMENT_KEY, digest, sketch(col("text"), similarity).alias("sketch")
            ),
            "sketches",
        )
        distinct_texts = sketches.groupBy("digest").agg(
            F.min(struct(*DOCUMENT_KEY)).alias("doc"),
            count("*").alias("n_copies"),
            first("sketch").alias("sketch"),
        )
        distinct_texts = keep(
            distinct_texts.select("digest", "doc.*", "n_copies", "sketch.*"), "distinct"
        )

        assignments = _build_bucket_assignments(
            texts,
            _assign_home_groups(distinct_texts, keep),
            similarity,
            texts_per_tile,
            keep,
        )
        forests = keep(
            _forests(texts, _find_candidate_tiles(assignments, keep), similarity),
            "forests",
        )
        clusters = connected_components(forests, "doc", "root", keep).select(
            "node.*", "component"
        )
        degrees = (
            forests.select("doc.*", "n_links")
            .groupBy(*DOCUMENT_KEY)
            .agg(F.sum("n_links").alias("n_others"))
        )

        links_by_digest = distinct_texts.join(
            clusters.join(degrees, DOCUMENT_KEY), DOCUMENT_KEY, "left"
        ).select(
            "digest",
            coalesce("component", struct(*DOCUMENT_KEY)).alias("leader"),
            (col("n_copies") - 1 + coalesce("n_others", lit(0))).alias("n_links"),
        )
        links_by_digest = keep(links_by_digest.filter("n_links > 0"), "outcomes")
        linked_docs = lookup_join(
            sketches.drop("sketch"),
            links_by_digest,
            ["digest"],
            "inner",
            spread_by="doc_id",
        )
        return materialize(linked_docs.drop("digest").distinct(), "linked")


def link_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    texts_per_tile: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id, class_id, n_links`` per row: the smallest id in its cluster and the number of rows it matches.

    Words are compared without normalisation, in texts of any length. A text with too few words for a shingle counts as
    one shingle. There are no false positives. A pair exactly at the threshold is missed with a probability of a few
    times the tolerance, and more similar pairs far less often. ``texts_per_tile`` only affects how work is partitioned.

    Null, empty and blank texts have no links. Rows with a null id have no links and a null ``class_id``. Duplicate rows
    match each other. Columns other than ``doc_id`` and ``text`` are ignored. Empty input gives empty output.
    """
    keyed_docs = to_keyed_documents(documents)
    return keyed_docs.join(
        _find_linked_documents(keyed_docs, similarity, texts_per_tile),
        DOCUMENT_KEY,
        "left",
    ).select(
        "doc_id",
        coalesce("leader.doc_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    texts_per_tile: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`link_near_duplicates` cluster, preserving all columns.

    Ties between different texts with the same id are broken by their hashes. All rows without links are kept.
    """
    keyed_docs = to_keyed_documents(documents)
    linked_docs = _find_linked_documents(keyed_docs, similarity, texts_per_tile)
    representatives = join_deduplicated(
        keyed_docs,
        linked_docs.filter(col("leader") == struct(*DOCUMENT_KEY)),
        "left_semi",
    )
    return from_keyed_documents(
        bloom_filter_join(keyed_docs, linked_docs, DOCUMENT_KEY, "left_anti").union(
            representatives
        ),
        documents.columns,
    )
