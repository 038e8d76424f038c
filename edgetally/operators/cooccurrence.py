"""Exact clustering of items that frequently co-occur in the same baskets.

Counting every pair in every basket is quadratic in basket size. Five optimizations avoid that, and none of
them changes the clusters:

* Items with identical basket sets are linked directly and deduplicated to one representative.
* Linked items share enough baskets that at least one must fall outside their largest ones. Candidate pairs are
  therefore generated only from each item's smaller baskets (prefix filtering), then verified against the rest.
* Where the prefix includes hot baskets, the long tail of rare items is linked by grouping instead of a self-join.
* A few MinHash candidates per item then connect most of a dense cluster. Pairs within it are redundant and are
  never generated.
* Mid-frequency items are joined on a pair of baskets, which few share by chance, rather than on one hot basket.
  If baskets are hashed into fewer classes than the required overlap, two shared baskets must be in the same class,
  so only same-class pairs are join keys (Wang et al., "Local Similarity Search for Unstructured Text", 2016).

The remaining comparisons are distributed across tasks with a tiled join.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_size,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from edgetally.operators.components import connected_components
from edgetally.operators.skew import explode_tile_ids, skew_join_aggregate, join_tiles
from edgetally.sources.scratch import materialize

HOT_BASKET_SIZE = 256
"""Baskets with more items than this are treated as hot keys."""

_NUM_MINHASHES = 4
_RARE_ITEM_MAX_BASKETS = 8
_MID_FREQUENCY_ITEM_MAX_BASKETS = 128
_SKETCH_WORDS = 8
_PAIR_COLUMNS = ["item", "other", "needed"]


@dataclass(frozen=True)
class SimilarityThreshold:
    """Minimum shared basket count and Jaccard similarity required to link two items."""

    min_shared: int
    min_jaccard: Fraction

    def needed_by(self, basket_count: Column, other_basket_count: Column) -> Column:
        """Return the minimum overlap required to link two items with these basket counts."""
        return self._at_least(
            basket_count + other_basket_count, self.min_jaccard / (1 + self.min_jaccard)
        )

    def needed_by_any(self, basket_count: Column) -> Column:
        """Return a lower bound on the overlap between an item and any item linked to it."""
        return self._at_least(basket_count, self.min_jaccard)

    def is_rare(self, basket_count: Column) -> Column:
        """Check whether an item has so few baskets that ``min_shared`` alone decides if two such items are linked."""
        return (basket_count <= _RARE_ITEM_MAX_BASKETS) & (
            self.needed_by(basket_count, basket_count) == self.min_shared
        )

    def is_modest(self, basket_count: Column) -> Column:
        """Check whether an item is at most mid-frequency. Linking two such items needs no join on hot baskets."""
        return (
            basket_count <= _MID_FREQUENCY_ITEM_MAX_BASKETS
            if self.min_shared > 1
            else self.is_rare(basket_count)
        )

    def _at_least(self, basket_count: Column, ratio: Fraction) -> Column:
        return greatest(
            ceil(basket_count * ratio.numerator / ratio.denominator),
            lit(self.min_shared),
        )


def cluster_by_cooccurrence(
    memberships: DataFrame,
    threshold: SimilarityThreshold,
    crowd_size: int = HOT_BASKET_SIZE,
) -> DataFrame:
    """Return ``item`` and ``component`` for every linked item, given distinct ``item`` and ``basket`` rows.

    ``memberships`` is read twice, so materialize it first.
    """
    identical_items = materialize(_group_identical_items(memberships, threshold))
    representatives = identical_items.filter(col("item") == col("other")).select("item")
    postings = materialize(
        _build_postings(memberships.join(representatives, "item"), threshold)
    )
    prefix = postings.filter(col("crowd") <= col("cutoff"))
    cold_prefix = prefix.filter(col("crowd") <= crowd_size)
    hot_prefix = prefix.filter(col("crowd") > crowd_size)

    links = identical_items
    candidates = (
        _build_join_side(cold_prefix, "a")
        .join(_build_join_side(cold_prefix, "b"), "basket")
        .filter(col("a") < col("b"))
        .select("a", "b")
    )
    if not hot_prefix.isEmpty():
        hot_item_postings = materialize(
            skew_join_aggregate(postings, hot_prefix.select("item").distinct(), "item")
        )
        known = connected_components(
            _find_rare_item_links(hot_item_postings, threshold).union(
                _find_minhash_links(hot_item_postings, threshold)
            )
        )
        pruned_pairs = materialize(
            _prune_by_sketch(
                _find_basket_pair_candidates(
                    hot_item_postings, known, threshold, crowd_size
                ),
                threshold,
            )
        )
        links = links.union(known).union(
            _verify_pairs(pruned_pairs, hot_item_postings, hot_item_postings)
        )
        candidates = candidates.union(
            _find_hot_basket_candidates(hot_prefix, known, threshold, crowd_size)
        )
    return connected_components(
        links.union(_find_links_among_candidates(candidates, postings, threshold))
    )


def _group_identical_items(
    memberships: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Map each item with enough baskets for a link to ``other``, the smallest item with the same basket set.

    Basket sets are compared by size and a 128-bit fingerprint.
    """
    fingerprint_parts = [bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2)]
    items = (
        memberships.groupBy("item")
        .agg(
            count("*").alias("baskets"), array(*fingerprint_parts).alias("fingerprint")
        )
        .filter(col("baskets") >= threshold.min_shared)
    )
    dedup_key = ["baskets", "fingerprint"]
    return skew_join_aggregate(
        items, items.groupBy(dedup_key).agg(F.min("item").alias("other")), dedup_key
    ).select("item", "other")


def _build_postings(
    memberships: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Add the basket size as ``crowd``, and the item's ``baskets``, ``cutoff`` and ``skipped``.

    ``cutoff`` ends the item's prefix: it is the smallest basket size above which too few baskets remain for a link.
    ``skipped`` counts those suffix baskets. The cutoff is computed from a histogram of basket sizes, so a frequent
    item's baskets are never sorted in a single task.
    """
    basket_sizes = memberships.groupBy("basket").agg(count("*").alias("crowd"))
    postings = materialize(
        skew_join_aggregate(
            memberships.select("item", "basket"), basket_sizes, "basket"
        )
    )
    item_window = Window.partitionBy("item")
    cutoffs = (
        postings.groupBy("item", "crowd")
        .count()
        .withColumn("baskets", F.sum("count").over(item_window))
        .withColumn(
            "skipped",
            col("baskets") - F.sum("count").over(item_window.orderBy("crowd")),
        )
        .filter(col("skipped") < threshold.needed_by_any(col("baskets")))
        .groupBy("item", "baskets")
        .agg(F.min("crowd").alias("cutoff"), F.max("skipped").alias("skipped"))
    )
    return skew_join_aggregate(postings.filter(col("crowd") > 1), cutoffs, "item")


def _build_join_side(
    postings: DataFrame, name: str, *extra_columns: Column | str
) -> DataFrame:
    """Build one side of a self-join on ``basket``. The struct sorts by cutoff and then by item."""
    return postings.select(
        "basket",
        struct("cutoff", "item", "baskets", "skipped").alias(name),
        *extra_columns
    )


def _find_links_among_candidates(
    candidates: DataFrame, postings: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold.

    Each pair ``a < b`` appears once per shared basket up to a's cutoff, so only a's suffix baskets need a lookup.
    """
    pruned_pairs = (
        candidates.select(
            col("a.item").alias("item"),
            col("b.item").alias("other"),
            threshold.needed_by(col("a.baskets"), col("b.baskets")).alias("needed"),
            least("a.baskets", "b.baskets").alias("possible"),
            "a.skipped",
        )
        .filter(col("possible") >= col("needed"))
        .groupBy(*_PAIR_COLUMNS, "skipped")
        .agg(count("*").alias("shared"))
        .filter(col("shared") + col("skipped") >= col("needed"))
    )
    return _verify_pairs(
        materialize(pruned_pairs),
        postings.filter(col("crowd") > col("cutoff")),
        postings,
    )


def _verify_pairs(
    pairs: DataFrame, unchecked_postings: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the pairs with enough overlap after looking up ``other`` in the unchecked baskets of ``item``."""
    matches = (
        pairs.filter(col("shared") < col("needed"))
        .join(unchecked_postings.select("item", "basket"), "item")
        .join(
            postings.select(col("item").alias("other"), "basket"), ["other", "basket"]
        )
        .select(*_PAIR_COLUMNS, lit(1).alias("shared"))
    )
    totals = (
        pairs.select(*_PAIR_COLUMNS, "shared")
        .union(matches)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
    return totals.filter(col("shared") >= col("needed")).select("item", "other")


def _find_rare_item_links(
    postings: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Link rare items by grouping on every combination of ``min_shared`` of their baskets."""
    index_combinations = list(
        map(list, combinations(range(_RARE_ITEM_MAX_BASKETS), threshold.min_shared))
    )
    keys = materialize(
        postings.filter(threshold.is_rare(col("baskets")))
        .groupBy("item")
        .agg(sort_array(collect_list("basket")).alias("own"))
        .withColumn(
            "choice", explode(lit(index_combinations).cast("array<array<int>>"))
        )
        .filter(array_max("choice") < array_size("own"))
        .select(
            "item", transform("choice", lambda index: get("own", index)).alias("key")
        )
    )
    return skew_join_aggregate(
        keys, keys.groupBy("key").agg(F.min("item").alias("other")), "key"
    ).select("item", "other")


def _find_minhash_links(
    postings: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Find verified links in linear time by comparing each item with one pivot from each of its MinHash buckets."""
    minhashes = [F.min(xxhash64(lit(seed), "basket")) for seed in range(_NUM_MINHASHES)]
    buckets = materialize(
        postings.groupBy("item", "baskets")
        .agg(array(*minhashes).alias("buckets"))
        .select("item", "baskets", explode("buckets").alias("bucket"))
    )
    pivot = min_by(struct("item", "baskets"), xxhash64("bucket", "item")).alias("pivot")
    candidates = skew_join_aggregate(
        buckets, buckets.groupBy("bucket").agg(pivot), "bucket"
    ).select(
        "item",
        col("pivot.item").alias("other"),
        threshold.needed_by(col("baskets"), col("pivot.baskets")).alias("needed"),
        lit(0).alias("shared"),
    )
    return _verify_pairs(
        candidates.filter(col("item") != col("other")).distinct(), postings, postings
    )


def _find_hot_basket_candidates(
    hot_prefix: DataFrame,
    known: DataFrame,
    threshold: SimilarityThreshold,
    tile_size: int,
) -> DataFrame:
    """Return candidate pairs from hot baskets that include a frequent item and span two ``known`` components.

    Every such pair has an item outside the basket's largest component, so only those items are on the probe side.
    """
    labeled = _attach_components(_build_join_side(hot_prefix, "side", "item"), known)
    is_infrequent = threshold.is_modest(col("side.baskets"))
    outside_largest = ~col("side.is_inside")
    is_symmetric = ~col("met.is_inside") & ~threshold.is_modest(col("met.baskets"))
    frequent_pairs = _meet(
        labeled.filter(outside_largest & ~is_infrequent), labeled, tile_size
    )
    infrequent_pairs = _meet(
        labeled.filter(outside_largest & is_infrequent),
        labeled.filter(~outside_largest & ~is_infrequent),
        tile_size,
    )
    candidates = frequent_pairs.filter(
        ~is_symmetric | (col("seeker") < col("met"))
    ).union(infrequent_pairs)
    sides = [
        col(name).dropFields("component", "is_inside") for name in ("seeker", "met")
    ]
    return candidates.select(least(*sides).alias("a"), greatest(*sides).alias("b"))


def _find_basket_pair_candidates(
    postings: DataFrame,
    known: DataFrame,
    threshold: SimilarityThreshold,
    tile_size: int,
) -> DataFrame:
    """Return candidates for all links between items up to mid-frequency, unless both are rare or share a ``known`` component.

    A higher required overlap allows more basket classes, so each pair is generated in the tier that contains its
    required overlap. The item with fewer baskets is on the probe side (``seeker``).
    """
    tier_bounds = [threshold.min_shared]
    while tier_bounds[-1] <= _MID_FREQUENCY_ITEM_MAX_BASKETS:
        tier_bounds.append(tier_bounds[-1] * 3 // 2 + 1)
    tiers = array(
        *(
            struct(lit(low).alias("tier"), lit(high).alias("next"))
            for low, high in pairwise(tier_bounds)
        )
    )
    basket_count = col("baskets")
    tier = col("tier")
    max_baskets = lit(_MID_FREQUENCY_ITEM_MAX_BASKETS)
    same_size_overlap = threshold.needed_by(basket_count, basket_count)
    min_overlap = threshold.needed_by_any(basket_count)
    side_flags = {
        "seeks": (same_size_overlap < col("next"))
        & (least(threshold.needed_by(basket_count, max_baskets), basket_count) >= tier),
        "is_met": (same_size_overlap >= tier)
        & (min_overlap < col("next"))
        & ~threshold.is_rare(basket_count),
    }

    def is_later_in_same_class(basket_hash: Column, index: Column) -> Column:
        return (index > col("place")) & (
            pmod(basket_hash, tier - 1) == pmod("first", tier - 1)
        )

    keys = (
        postings.filter(threshold.is_modest(basket_count))
        .groupBy("item", "baskets")
        .agg(sort_array(collect_list(xxhash64("basket"))).alias("own"))
        .withColumn("sketch", _build_bit_sketch(col("own")))
        .select("*", inline(tiers))
        .withColumns(side_flags)
        .filter((tier > 1) & (col("seeks") | col("is_met")))
        .select("*", posexplode("own").alias("place", "first"))
        .withColumn("second", explode(F.filter("own", is_later_in_same_class)))
    )
    side = struct("baskets", "item", "sketch", "tier", "next", *side_flags).alias(
        "side"
    )
    labeled = _attach_components(
        keys.select(xxhash64("tier", "first", "second").alias("basket"), side, "item"),
        known,
    )
    probe_side = labeled.filter("side.seeks")
    match_side = labeled.filter("side.is_met")
    in_largest = col("side.is_inside")
    candidates = _meet(probe_side.filter(~in_largest), match_side, tile_size)
    candidates = candidates.union(
        _meet(probe_side.filter(in_largest), match_side.filter(~in_largest), tile_size)
    )
    required_overlap = threshold.needed_by(col("seeker.baskets"), col("met.baskets"))
    in_tier = (
        (required_overlap >= col("met.tier"))
        & (required_overlap < col("met.next"))
        & (required_overlap <= col("seeker.baskets"))
    )
    return candidates.filter(in_tier & (col("seeker") < col("met")))


def _build_bit_sketch(hashes: Column) -> Column:
    """Build a bitmap of the hashes. The Hamming distance of two sketches is at most the size of their sets' symmetric difference."""

    def build_word(word_index: Column) -> Column:
        word_hashes = F.filter(
            hashes,
            lambda value: pmod(shiftright(value, 32), _SKETCH_WORDS) == word_index,
        )
        bits = transform(
            word_hashes,
            lambda value: call_function(
                "shiftleft", expr("1L"), pmod(value, 64).cast("int")
            ),
        )
        return aggregate(bits, expr("0L"), lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(_SKETCH_WORDS - 1)), build_word)


def _prune_by_sketch(
    candidates: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Drop candidate pairs whose sketches rule out a link. The filter runs in the join stage, before any shuffle."""
    probe, matched = col("seeker"), col("met")
    required_overlap = threshold.needed_by(probe["baskets"], matched["baskets"])
    hamming_distance = sum(
        bit_count(probe["sketch"][i].bitwiseXOR(matched["sketch"][i]))
        for i in range(_SKETCH_WORDS)
    )
    pairs = candidates.filter(
        probe["baskets"] + matched["baskets"] - hamming_distance >= 2 * required_overlap
    )
    return (
        pairs.select(probe["item"], matched["item"], required_overlap, lit(0))
        .toDF(*_PAIR_COLUMNS, "shared")
        .distinct()
    )


def _attach_components(sides: DataFrame, known: DataFrame) -> DataFrame:
    """Add to each ``side`` its known ``component`` and an ``is_inside`` flag for the basket's largest component."""
    labeled = sides.join(known, "item", "left").withColumn(
        "component", coalesce("component", "item")
    )
    largest_component = F.max(struct("count", "component"))["component"].alias(
        "largest"
    )
    basket_stats = (
        labeled.groupBy("basket", "component")
        .count()
        .groupBy("basket")
        .agg(largest_component, count("*").alias("parts"))
    )
    side = col("side").withField("component", col("component"))
    side = side.withField("is_inside", col("component") == col("largest")).alias("side")
    return materialize(
        skew_join_aggregate(
            labeled, basket_stats.filter(col("parts") > 1), "basket"
        ).select("basket", side)
    )


def _meet(seekers: DataFrame, others: DataFrame, tile_size: int) -> DataFrame:
    """Run a tiled join on ``basket`` and return the (``seeker``, ``met``) pairs that span different components."""
    tile_counts = seekers.groupBy("basket").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )

    def assign_tiles(df: DataFrame, name: str, is_salted: bool) -> DataFrame:
        tiled = skew_join_aggregate(df, tile_counts, "basket")
        return tiled.select(
            "basket", col("side").alias(name), explode_tile_ids(is_salted, "side.item")
        )

    pairs = join_tiles(
        assign_tiles(seekers, "seeker", True),
        assign_tiles(others, "met", False),
        ["basket"],
    )
    return pairs.filter(col("seeker.component") != col("met.component")).select(
        "seeker", "met"
    )
