"""Cluster tags into content niches by co-occurrence.

Linked tags are found with an exact similarity join on each tag's set of videos. Five optimizations avoid generating
every tag pair of every video, without affecting the result:

* Videos with identical tags are deduplicated into one tag set with a count of copies.
* Tags with identical video sets link to each other and to the same other tags, so one representative is used.
* Tags on a single video and pairs with very different frequencies are pruned, since they cannot be linked.
* Prefix filtering skips large tag sets that could not produce a link on their own. They are looked up afterwards.
* In large sets, each tag is first compared with one neighbour. Tags that this already connects are not paired again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from reeltide.operators.components import connected_components
from reeltide.operators.joins import lookup_join
from reeltide.operators.series import integers_between
from reeltide.reports.tags import extract_tag_sets
from reeltide.runtime.scratch import materialize

# Two tags are linked when they share at least two videos and their Jaccard similarity is at least 1/5.
MIN_SHARED_VIDEOS = 2
MAX_UNION_TO_OVERLAP_RATIO = 5

# Sets with more tags than this are treated as large. The value affects only performance.
LARGE_SET_THRESHOLD = 100

_TAGS_PER_BLOCK = 200
_TIERS_PER_SET_SIZE = 16
_PAIR_COLUMNS = ["rarer", "commoner", "uses"]


def _meets_link_threshold(n_shared: Column, n_videos: Column) -> Column:
    return (n_shared >= MIN_SHARED_VIDEOS) & (
        n_shared * MAX_UNION_TO_OVERLAP_RATIO >= n_videos
    )


def _compute_tag_stats(occurrences: DataFrame) -> DataFrame:
    """Return each tag's ``n_videos`` and a 128-bit fingerprint of its set IDs, equal for tags with identical videos."""
    fingerprint = struct(
        *(
            bit_xor(xxhash64(lit(half), "set_id")).alias(half)
            for half in ("high", "low")
        )
    )
    return occurrences.groupBy("tag").agg(
        F.sum("copies").alias("n_videos"), fingerprint.alias("fingerprint")
    )


def _build_pair_columns(left: Column, right: Column) -> list[Column]:
    """Build :data:`_PAIR_COLUMNS` from two ``n_videos, tag`` structs."""
    less_frequent = least(left, right)
    more_frequent = greatest(left, right)
    total_uses = left["n_videos"] + right["n_videos"]
    return [
        less_frequent["tag"].alias("rarer"),
        more_frequent["tag"].alias("commoner"),
        total_uses.alias("uses"),
    ]


def _has_comparable_frequency(left: Column, right: Column) -> Column:
    counts = left["n_videos"], right["n_videos"]
    return greatest(*counts) <= MAX_UNION_TO_OVERLAP_RATIO * least(*counts)


def _generate_small_set_pairs(members: DataFrame) -> DataFrame:
    """Pair tags of comparable frequency within each set."""
    tag_sets = members.groupBy("set_id", "copies").agg(
        collect_list(struct("n_videos", "tag")).alias("tags")
    )
    left = col("one")
    following_tags = F.slice("tags", col("place") + 2, size("tags"))
    return (
        tag_sets.select("*", posexplode("tags").alias("place", "one"))
        .select(
            "copies",
            "one",
            explode(
                F.filter(
                    following_tags, lambda right: _has_comparable_frequency(left, right)
                )
            ).alias("other"),
        )
        .select(*_build_pair_columns(left, col("other")), "copies")
    )


def _apply_prefix_filter(large_set_members: DataFrame) -> DataFrame:
    """Return ``set_id, one`` for each tag's large sets, dropping its largest while they total too few videos for a link.

    This is the prefix filter used in set similarity joins: two linked tags still share a set in both prefixes. Sets are
    bucketed by size into a few hundred tiers, so a very frequent tag does not create a large window partition.
    """
    tier = _TIERS_PER_SET_SIZE * floor(log2("width")) + pmod(
        xxhash64("set_id"), _TIERS_PER_SET_SIZE
    )
    tiered = large_set_members.withColumn("tier", tier)
    sort_key = struct("set_id", "copies")
    tier_stats = tiered.groupBy("tag", "tier").agg(
        F.sum("copies").alias("within"), F.max(sort_key).alias("last")
    )
    higher_tier_count = F.sum("within").over(
        Window.partitionBy("tag").orderBy(desc("tier"))
    ) - col("within")
    with_counts = lookup_join(
        tiered,
        tier_stats.withColumn("beyond", higher_tier_count),
        ["tag", "tier"],
        "inner",
        spread_by="set_id",
    )
    max_overlap = col("beyond") + when(
        sort_key == col("last"), col("copies")
    ).otherwise(col("within"))
    prefix_members = with_counts.filter(
        _meets_link_threshold(max_overlap, col("n_videos"))
    )
    return prefix_members.select("set_id", struct("n_videos", "tag").alias("one"))


def _pair_adjacent_tags(prefix_members: DataFrame) -> DataFrame:
    """Pair each tag with the next tag in its set, ordered by frequency."""
    by_frequency = Window.partitionBy("set_id").orderBy(
        "one.n_videos", xxhash64("set_id", "one")
    )
    paired = prefix_members.withColumn("other", lead("one").over(by_frequency)).filter(
        col("other").isNotNull()
    )
    return paired.select(*_build_pair_columns(col("one"), col("other")))


def _find_unconnected_pairs(prefix_members: DataFrame, links: DataFrame) -> DataFrame:
    """Return pairs within a set that ``links`` do not yet connect. Each has a tag outside the set's largest component."""
    components = connected_components(links, *links.columns).toDF("tag", "component")
    tagged = prefix_members.withColumn("tag", col("one.tag"))
    component = coalesce("component", "tag")
    set_window = Window.partitionBy("set_id")
    component_size = count("*").over(
        set_window.orderBy(component).rangeBetween(Window.currentRow, Window.currentRow)
    )
    members = (
        lookup_join(tagged, components, ["tag"], "left", spread_by="set_id")
        .select(
            "set_id",
            "one",
            struct(component_size.alias("size"), component.alias("name")).alias(
                "party"
            ),
        )
        .withColumn("outside", col("party") < F.max("party").over(set_window))
        .withColumn(
            "n_blocks", ceil(count_if("outside").over(set_window) / _TAGS_PER_BLOCK)
        )
    )
    members = materialize(members, "tag-parties")
    minor_component_tags = members.filter("outside").withColumn(
        "block", pmod(xxhash64("one"), "n_blocks")
    )
    blocks = explode(integers_between(lit(0), col("n_blocks") - 1))
    replicated_tags = members.select("set_id", "one", "party", blocks).toDF(
        "set_id", "other", "other_party", "block"
    )
    left, right = col("one"), col("other")
    pairs = minor_component_tags.join(replicated_tags, ["set_id", "block"]).filter(
        col("party") < col("other_party")
    )
    return pairs.filter(_has_comparable_frequency(left, right)).select(
        *_build_pair_columns(left, right)
    )


def _match_pairs_to_large_sets(
    large_set_members: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and large set that contains both of its tags."""
    distinct_pairs = materialize(candidate_pairs.distinct(), "tag-pairs")
    less_frequent_tag_sets = large_set_members.select(
        col("tag").alias("rarer"), "set_id", "copies"
    )
    more_frequent_tag_sets = large_set_members.select(
        col("tag").alias("commoner"), "set_id"
    )
    candidate_sets = lookup_join(
        less_frequent_tag_sets, distinct_pairs, ["rarer"], "inner", spread_by="set_id"
    )
    return candidate_sets.join(
        more_frequent_tag_sets, ["commoner", "set_id"], "left_semi"
    ).select(*_PAIR_COLUMNS, "copies")


def _filter_linked_pairs(pairs: DataFrame) -> DataFrame:
    overlaps = pairs.groupBy(*_PAIR_COLUMNS).agg(F.sum("copies").alias("both"))
    return overlaps.filter(
        _meets_link_threshold(col("both"), col("uses") - col("both"))
    ).select("rarer", "commoner")


def _links(members: DataFrame, large_set_threshold: int) -> DataFrame:
    """Return a subset of the links between the tags in ``members`` that preserves their connected components."""
    small_set_pairs = _generate_small_set_pairs(
        members.filter(col("width") <= large_set_threshold)
    )
    large_set_members = members.filter(col("width") > large_set_threshold)
    if large_set_members.isEmpty():
        return _filter_linked_pairs(small_set_pairs)
    large_set_members = materialize(large_set_members, "long-tag-sets")
    prefix_members = materialize(
        _apply_prefix_filter(large_set_members), "decisive-tags"
    )
    candidate_pairs = small_set_pairs.select(*_PAIR_COLUMNS).union(
        _pair_adjacent_tags(prefix_members)
    )
    links = materialize(
        _filter_linked_pairs(
            small_set_pairs.union(
                _match_pairs_to_large_sets(large_set_members, candidate_pairs)
            )
        ),
        "tag-links",
    )
    # All pairs that share a small set have been evaluated, so the remaining pairs depend only on the large sets.
    return links.union(
        _filter_linked_pairs(
            _match_pairs_to_large_sets(
                large_set_members, _find_unconnected_pairs(prefix_members, links)
            )
        )
    )


def cluster_tags_into_niches(
    raw: DataFrame, large_set_threshold: int = LARGE_SET_THRESHOLD
) -> DataFrame:
    """Assign each tag to a niche: its connected component of linked tags, named after the tag that sorts first."""
    tag_sets = extract_tag_sets(raw).groupBy("tags").agg(count("*").alias("copies"))
    numbered = tag_sets.withColumns(
        {"set_id": monotonically_increasing_id(), "width": size("tags")}
    )
    occurrences = materialize(
        numbered.withColumn("tag", explode("tags")).drop("tags"), "tag-uses"
    )
    tag_stats = materialize(_compute_tag_stats(occurrences), "tags")

    linkable = tag_stats.filter(col("n_videos") >= MIN_SHARED_VIDEOS)
    representatives = linkable.groupBy("fingerprint", "n_videos").agg(
        F.min("tag").alias("speaker")
    )
    tag_to_representative = lookup_join(
        linkable, representatives, ["fingerprint", "n_videos"], "inner", spread_by="tag"
    )
    representative_tags = representatives.select(
        col("speaker").alias("tag"), "n_videos"
    )
    members = lookup_join(
        occurrences, representative_tags, ["tag"], "inner", spread_by="set_id"
    )
    links = _links(members, large_set_threshold).union(
        tag_to_representative.select("tag", "speaker")
    )

    niches = connected_components(links, *links.columns).toDF("tag", "niche")
    niche_sizes = niches.groupBy("niche").agg(count("*").alias("niche_size"))
    niches_with_size = lookup_join(
        niches, niche_sizes, ["niche"], "inner", spread_by="tag"
    )
    return tag_stats.join(niches_with_size, "tag", "left").select(
        "tag",
        "n_videos",
        coalesce("niche", "tag").alias("niche"),
        coalesce("niche_size", lit(1)).alias("niche_size"),
    )
