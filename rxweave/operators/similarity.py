"""Jaccard similarity between sets, given as distinct ``(id, item)`` rows.

A self-join on item is quadratic when one item appears in many sets. These operators avoid the
full self-join for high-frequency items (hubs), but still count them towards the overlap.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.operators.overlap import find_shared_groups
from rxweave.operators.ranking import collect_in_rank_order, rank_within, top_k
from rxweave.operators.skew import (
    repeat_rows,
    skew_join,
    get_hub_threshold,
    lookup,
    with_group_size,
)
from rxweave.workspace import materialize

# Maximum hub items inlined as an array per set; additional hubs are joined like regular items.
MAX_INLINE_HUBS = 64

# Growth factor between successive batches when scanning a hub's candidates.
_DEPTH_GROWTH_FACTOR = 4

# 64-bit words of the bitmap signature that prunes dissimilar pairs before they are shuffled.
_SIGNATURE_WORDS = [f"word{index}" for index in range(4)]


def find_nearest_sets(
    members: DataFrame, k: int, max_inline_hubs: int = MAX_INLINE_HUBS
) -> DataFrame:
    """Return ``(id, other_id, shared, jaccard, rank_no)`` for each set's exact ``k`` nearest sets.

    Ties are broken by larger overlap, then by lower id. Each set inlines its most frequent hubs in
    an array, so hubs inlined by both sets are counted without a join. Among sets that inline a hub
    and match on all more frequent hubs, only the ``k + 1`` smallest are candidates: for a set whose
    rarest shared item is that hub, ``k`` of those are at least as similar as the rest.
    """
    enriched_members = _with_size_and_hubs(materialize(members), max_inline_hubs)
    is_inlined = F.col("carried")

    def tag_join_key(df: DataFrame, inline_flag: Column) -> DataFrame:
        return df.withColumn("item", F.concat_ws(":", inline_flag, "item"))

    overflow_hubs = enriched_members.filter(F.col("is_hub") & ~is_inlined)
    candidates = tag_join_key(enriched_members, F.lit(False)).union(
        tag_join_key(overflow_hubs, F.lit(True))
    )
    shared = F.count("*") + F.max(_shared_hub_count())
    union_size = F.max(F.col("size") + F.col("other_size")) - shared
    scored_pairs = (
        skew_join(
            tag_join_key(enriched_members, is_inlined),
            _add_other_prefix(candidates),
            "item",
        )
        .filter(F.col("id") != F.col("other_id"))
        .groupBy("id", "other_id")
        .agg(shared.alias("shared"), (shared / union_size).alias("jaccard"))
    )
    return _add_hub_neighbours(
        _top_k_by_jaccard(scored_pairs, k), enriched_members.filter(is_inlined), k
    )


def _add_hub_neighbours(
    nearest: DataFrame, hub_members: DataFrame, k: int
) -> DataFrame:
    """Update ``nearest`` with neighbours that share only inlined hubs.

    Each hub's candidates are scanned by ascending set size, in growing batches. A set stops probing
    a hub once the next candidate cannot reach the similarity of its k-th nearest neighbour, even if
    that candidate also shared all the more frequent hubs.
    """
    if hub_members.isEmpty():
        return nearest
    probes = hub_members.withColumn(
        "most", F.array_position("hubs", F.col("item")).cast("int")
    )
    probes = probes.select("item", "id", "size", "hubs", "most")
    hub_prefixes = probes.withColumn("commoner_hubs", F.slice("hubs", 1, F.col("most")))
    smallest_sets = top_k(hub_prefixes, "commoner_hubs", ["size", "id"], k + 1).select(
        *probes.columns
    )
    candidates = rank_within(
        _add_other_prefix(smallest_sets), "item", ["other_size", "other_id"], "rank"
    )
    upper_bound = F.col("most") / (
        F.col("size") + F.greatest("other_size", "most") - F.col("most")
    )
    jaccard = _shared_hub_count() / (
        F.col("size") + F.col("other_size") - _shared_hub_count()
    )

    start_rank = 1
    batch_size = _DEPTH_GROWTH_FACTOR * (k + 1)
    while True:
        nearest = materialize(nearest)
        kth_scores = nearest.filter(F.col("rank_no") == k).select("id", "jaccard")
        next_pairs = lookup(
            probes, candidates.filter(F.col("rank") == start_rank), "item"
        )
        active_probes = lookup(next_pairs, kth_scores, "id", "left").filter(
            upper_bound >= F.zeroifnull("jaccard")
        )
        probes = materialize(active_probes.select(*probes.columns))
        if probes.isEmpty():
            return nearest
        batch = repeat_rows(probes, F.lit(batch_size), "rank").withColumn(
            "rank", F.col("rank") + start_rank
        )
        pairs = lookup(batch, candidates, ["item", "rank"]).filter(
            F.col("id") != F.col("other_id")
        )
        combined = nearest.drop("rank_no").union(
            pairs.select("id", "other_id", _shared_hub_count(), jaccard)
        )
        max_scores = [F.max(name).alias(name) for name in ("shared", "jaccard")]
        nearest = _top_k_by_jaccard(
            combined.groupBy("id", "other_id").agg(*max_scores), k
        )
        start_rank = start_rank + batch_size
        batch_size = batch_size * _DEPTH_GROWTH_FACTOR


def _top_k_by_jaccard(scored_pairs: DataFrame, k: int) -> DataFrame:
    return top_k(
        scored_pairs, "id", [F.desc("jaccard"), F.desc("shared"), "other_id"], k
    )


def _shared_hub_count() -> Column:
    return F.size(F.array_intersect("hubs", "other_hubs"))


def _with_size_and_hubs(members: DataFrame, max_inline_hubs: int) -> DataFrame:
    """Add each set's ``size`` and inlined ``hubs`` (most frequent first) to its member rows."""
    item_counts = members.groupBy("item").count()
    hubs = item_counts.filter(F.col("count") > get_hub_threshold(members.sparkSession))
    tagged_members = lookup(members, hubs, "item", "left").withColumn(
        "is_hub", F.isnotnull("count")
    )
    top_hubs = top_k(
        tagged_members.filter("is_hub"),
        "id",
        [F.desc("count"), "item"],
        max_inline_hubs,
    )
    inline_hubs = top_hubs.groupBy("id").agg(
        collect_in_rank_order("item").alias("hubs")
    )
    set_stats = (
        members.groupBy("id")
        .agg(F.count("*").alias("size"))
        .join(inline_hubs, "id", "left")
    )
    enriched_members = lookup(
        tagged_members,
        set_stats.withColumn("hubs", F.coalesce("hubs", F.array())),
        "id",
    )
    is_inlined = F.array_contains("hubs", F.col("item"))
    return materialize(enriched_members.drop("count").withColumn("carried", is_inlined))


@dataclass(frozen=True)
class SimilarityThreshold:
    """The minimum overlap and Jaccard similarity required for two sets to match."""

    shared: int
    jaccard: Fraction

    def met_by(self, shared: Column) -> Column:
        """Check whether sets of ``size`` and ``other_size`` with this overlap meet the threshold."""
        union_size = F.col("size") + F.col("other_size") - shared
        meets_jaccard = (
            shared * self.jaccard.denominator >= union_size * self.jaccard.numerator
        )
        return meets_jaccard & (shared >= self.shared)


def similar_pairs(members: DataFrame, threshold: SimilarityThreshold) -> DataFrame:
    """Return ``(id, other_id, shared, jaccard)`` for all pairs meeting the threshold, lower id first.

    Uses prefix filtering: with items sorted by ascending frequency, a matching pair must share an
    item followed in both sets by enough others to reach the threshold. Only those items are used as
    join keys (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007); the full
    overlap is then computed for each candidate pair.
    """
    members = materialize(members)
    return _find_matching_pairs(
        _rank_items_by_frequency(members, threshold).filter(_in_prefix(threshold)),
        members,
        threshold,
    )


def likely_similar_pairs(
    members: DataFrame, threshold: SimilarityThreshold, probes: int = 16
) -> DataFrame:
    """Approximate :func:`similar_pairs`, with full recall for pairs where both sets contain a hub.

    Each set joins on its ``probes`` non-hub items with the lowest hashes. This is lossless for
    small sets; two large sets that share no hub are missed with a probability of about
    ``(1 - jaccard) ** probes``. Sets that share hubs may have too few other items in common for one
    to be sampled, so sets with a hub also use the exact prefix join. Returned pairs are exact.
    """
    members = materialize(members)
    ranked = _rank_items_by_frequency(members, threshold)
    is_hub = F.col("frequency") > get_hub_threshold(members.sparkSession)
    sampled_probes = top_k(
        ranked.filter(~is_hub), "id", [F.xxhash64("item"), "item"], probes
    )
    # The sample may omit rarer shared items, so an item's position does not bound the overlap.
    sampled_probes = sampled_probes.drop("rank_no").withColumn(
        "remaining", F.col("size")
    )
    hubs = members.groupBy("item").agg(F.count("*").alias("frequency")).filter(is_hub)
    sets_with_hubs = lookup(members, hubs, "item", "left_semi").select("id").distinct()
    prefix_probes = lookup(
        ranked.filter(_in_prefix(threshold)), sets_with_hubs, "id", "left_semi"
    )
    return _find_matching_pairs(
        sampled_probes.unionByName(prefix_probes), members, threshold
    )


def _rank_items_by_frequency(
    members: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Rank each set's items rarest first, keeping shared items with enough items ``remaining``."""
    ranked = rank_within(
        _with_set_stats(members, threshold), "id", ["frequency", "item"], "position"
    )
    ranked = ranked.withColumn("remaining", F.col("size") - F.col("position") + 1)
    return ranked.filter(
        (F.col("remaining") >= threshold.shared) & (F.col("frequency") > 1)
    )


def _in_prefix(threshold: SimilarityThreshold) -> Column:
    min_jaccard = threshold.jaccard
    return (
        F.col("remaining") * min_jaccard.denominator
        >= F.col("size") * min_jaccard.numerator
    )


def _with_set_stats(members: DataFrame, threshold: SimilarityThreshold) -> DataFrame:
    """Add item frequency, set size and signature, dropping sets smaller than the minimum overlap."""
    bit_index = F.pmod(F.hash("item"), F.lit(64 * len(_SIGNATURE_WORDS)))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    signature_words = [
        F.bit_xor(
            F.when(F.shiftright(bit_index, 6) == word_index, bit_mask).otherwise(0)
        ).alias(word)
        for word_index, word in enumerate(_SIGNATURE_WORDS)
    ]
    set_stats = members.groupBy("id").agg(F.count("*").alias("size"), *signature_words)
    eligible_sets = set_stats.filter(F.col("size") >= threshold.shared)
    return lookup(with_group_size(members, "item", "frequency"), eligible_sets, "id")


def _find_matching_pairs(
    probes: DataFrame, members: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return the pairs of sets that share a probe item and meet the threshold.

    The overlap is bounded by the items remaining in either set, starting at their rarest shared
    item. Sets containing an item are therefore bucketed by size and remaining count, and a probe
    joins only to buckets of equal or smaller sets that could meet the threshold. This avoids
    generating pairs that share just a few hubs.

    Each item flips one signature bit, so the Hamming distance between two signatures is at most the
    size of the sets' symmetric difference. This upper-bounds the overlap with no false negatives.
    """
    bucket_cols = ["item", "size", "remaining"]
    set_cols = ["id", "size", *_SIGNATURE_WORDS]
    probes = materialize(probes.select("item", "remaining", *set_cols))
    smaller_side = probes.withColumn("other_size", F.col("size"))
    indexed = smaller_side.filter(threshold.met_by(F.col("remaining")))
    bucketed_probes = materialize(
        skew_join(
            probes, _add_other_prefix(indexed.select(*bucket_cols).distinct()), "item"
        )
        .filter(F.col("other_size") <= F.col("size"))
        .filter(threshold.met_by(F.least("remaining", "other_remaining")))
        .select(
            F.xxhash64("item", "other_size", "other_remaining").alias("item"), *set_cols
        )
    )
    buckets = _add_other_prefix(
        indexed.select(F.xxhash64(*bucket_cols).alias("item"), *set_cols)
    )
    hamming_distance = sum(
        F.bit_count(F.col(word).bitwiseXOR(F.col(f"other_{word}")))
        for word in _SIGNATURE_WORDS
    )
    max_overlap = F.shiftright(
        F.col("size") + F.col("other_size") - hamming_distance, 1
    )
    candidates = (
        skew_join(bucketed_probes, buckets, "item")
        .filter(
            (F.col("other_size") < F.col("size")) | (F.col("other_id") < F.col("id"))
        )
        .filter(threshold.met_by(F.least("other_size", max_overlap)))
        .select(
            F.least("id", "other_id"),
            F.greatest("id", "other_id"),
            "size",
            "other_size",
        )
        .toDF("src", "dst", "size", "other_size")
        .distinct()
    )
    shared = F.col("count")
    return (
        find_shared_groups(candidates, members, "item")
        .groupBy(*candidates.columns)
        .count()
        .filter(threshold.met_by(shared))
        .select(
            "src",
            "dst",
            shared,
            shared / (F.col("size") + F.col("other_size") - shared),
        )
        .toDF("id", "other_id", "shared", "jaccard")
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *[name if name == "item" else f"other_{name}" for name in df.columns]
    )
