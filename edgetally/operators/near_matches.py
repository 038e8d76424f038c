"""Exact edit-distance similarity join that uses blocking to avoid a cross join.

If a target is split into ``d + 1`` segments, any string within ``d`` edits contains one of them unchanged at nearly
the same offset (Li et al., "Pass-Join", 2011). Strings are therefore compared only within blocks sharing a segment.

Paths often share long substrings, which creates hot blocks that are large on both sides. Instead of cross joining
or truncating a hot block, we strip its common prefix and suffix, which never increases an edit distance, and
re-block the remainders. Short remainders are finally blocked by their variants with up to ``d`` deletions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    concat,
    count_if,
    explode,
    floor,
    least,
    length,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    substr,
    when,
    xxhash64,
    zip_with,
)

from edgetally.functions.evaluation import with_pushdown_barrier
from edgetally.operators.skew import explode_tile_ids, skew_join_aggregate, join_tiles
from edgetally.sources.scratch import materialize

HOT_BLOCK_SIZE = 64
"""A block is split further if it has more than this many rows on each side."""

_SHORT_REMAINDER_LENGTH = 16
_CHARS_PER_TILE = 8192


def find_near_matches(
    queries: DataFrame,
    targets: DataFrame,
    max_distance: int,
    hot_block_size: int = HOT_BLOCK_SIZE,
) -> DataFrame:
    """Return ``scope``, ``query``, ``target`` and Levenshtein ``distance`` for all pairs within ``max_distance``.

    Both inputs have two columns: the scope and the text. Only rows with the same scope can match.
    """
    return _match_within_blocks(
        _build_initial_blocks(queries, targets, max_distance),
        max_distance,
        hot_block_size,
    )


def find_nearest_matches(
    queries: DataFrame,
    targets: DataFrame,
    max_distance: int,
    hot_block_size: int = HOT_BLOCK_SIZE,
) -> DataFrame:
    """Return a subset of ``find_near_matches`` that includes all of each query's nearest matches.

    In dense data, such as numbered posts, each additional edit multiplies the number of matches. In that case the
    search increases the distance one step at a time, carrying forward only the queries that are still unmatched.
    """
    blocked = _build_initial_blocks(queries, targets, max_distance)
    if max_distance <= 1 or blocked.filter(_is_hot_block(hot_block_size)).isEmpty():
        return _match_within_blocks(blocked, max_distance, hot_block_size)
    closer_matches = materialize(
        find_nearest_matches(queries, targets, max_distance - 1, hot_block_size)
    )
    unmatched = queries.toDF("scope", "query").join(
        closer_matches, ["scope", "query"], "left_anti"
    )
    return closer_matches.union(
        find_near_matches(unmatched, targets, max_distance, hot_block_size)
    )


def _build_initial_blocks(
    queries: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    def prepare_side(df: DataFrame, is_target: bool) -> DataFrame:
        initial_columns = {
            "is_target": lit(is_target),
            "block": xxhash64("scope"),
            "rest": col("text"),
        }
        return df.toDF("scope", "text").withColumns(initial_columns)

    return _with_block_sizes(
        _block_by_segment(
            prepare_side(queries, False).union(prepare_side(targets, True)),
            max_distance,
        )
    )


def _match_within_blocks(
    blocked: DataFrame, max_distance: int, hot_block_size: int
) -> DataFrame:
    """Split hot blocks until none remain, then compare the candidate pairs within each block."""
    final_blocks = []
    is_hot = _is_hot_block(hot_block_size)
    while not blocked.filter(is_hot).isEmpty():
        trimmed = _strip_common_affixes(blocked.filter(is_hot))
        final_blocks.append(blocked.filter(~is_hot))
        final_blocks.append(
            _with_block_sizes(
                _block_by_deletions(trimmed.filter("is_short"), max_distance)
            )
        )
        blocked = _with_block_sizes(
            _block_by_segment(trimmed.filter(~col("is_short")), max_distance)
        )
    return _compare_candidates(
        reduce(DataFrame.unionByName, final_blocks, blocked), max_distance
    )


def _is_hot_block(hot_block_size: int) -> Column:
    return least("queries", "targets") > hot_block_size


def _block_by_segment(blocked: DataFrame, max_distance: int) -> DataFrame:
    """Assign each target to one block per segment, and each query to every block that could contain a match.

    A match always has an unchanged segment preceded by no more edits than segments, with the remaining edits
    after it. This bounds the segment's shift, given the length difference between the query and the target.
    """
    offsets = range(-max_distance, max_distance + 1)
    target_specs = [[segment, 0, 0] for segment in range(max_distance + 1)]
    query_specs = [
        [segment, length_diff, shift]
        for segment in range(max_distance + 1)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    segment_specs = when(col("is_target"), lit(target_specs)).otherwise(
        lit(query_specs)
    )
    segment, length_diff, shift = (col("cut")[index] for index in range(3))
    target_length = length("rest") - length_diff
    start, end = (
        floor(target_length * boundary / (max_distance + 1)).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    return (
        blocked.withColumn("cut", explode(segment_specs))
        .filter((target_length >= 0) & (start >= 0) & (end <= length("rest")))
        .select(
            "scope",
            "text",
            "is_target",
            xxhash64(
                "block", target_length, segment, substr("rest", start + 1, end - start)
            ).alias("block"),
            concat(F.left("rest", start), substr("rest", end + 1)).alias("rest"),
        )
    )


def _with_block_sizes(blocked: DataFrame) -> DataFrame:
    """Add per-block ``queries``, ``targets`` and ``tiles`` counts. Drop one-sided blocks, which cannot match."""
    blocked = materialize(blocked)
    query_count = count_if(~col("is_target"))
    target_count = count_if("is_target")
    tile_count = ceil(F.sum(length("rest") + 1) / _CHARS_PER_TILE)
    sizes = blocked.groupBy("block").agg(
        query_count.alias("queries"),
        target_count.alias("targets"),
        tile_count.alias("tiles"),
    )
    return blocked.join(
        materialize(sizes.filter(least("queries", "targets") > 0)), "block"
    )


def _strip_common_affixes(blocked: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix, and flag blocks whose remainders are all short."""
    block_stats = blocked.groupBy("block").agg(
        _common_prefix_length(col("rest")).alias("head"),
        _common_prefix_length(reverse("rest")).alias("tail"),
        F.min(length("rest")).alias("shortest"),
        F.max(length("rest")).alias("longest"),
    )
    affix_length = least(col("head") + col("tail"), "shortest")
    trimmed = skew_join_aggregate(blocked, block_stats, "block").select(
        "scope",
        "text",
        "is_target",
        "block",
        substr("rest", col("head") + 1, length("rest") - affix_length).alias("rest"),
        (col("longest") - affix_length <= _SHORT_REMAINDER_LENGTH).alias("is_short"),
    )
    return materialize(trimmed.distinct())


def _common_prefix_length(text: Column) -> Column:
    """Aggregate to the group's common prefix length in code points. Comparing its min and max is sufficient."""
    min_text, max_text = F.min(text), F.max(text)
    char_matches = zip_with(
        split(min_text, ""),
        split(max_text, ""),
        lambda left, right: left.eqNullSafe(right),
    )
    return (
        when(min_text == max_text, length(min_text))
        .otherwise(array_position(char_matches, False) - 1)
        .cast("int")
    )


def _block_by_deletions(blocked: DataFrame, max_distance: int) -> DataFrame:
    """Block by deletion variant. Strings within ``max_distance`` are equal after at most that many deletions each."""
    variants = blocked.withColumns({"variant": col("rest"), "kept": lit(0)})
    for _ in range(max_distance):
        # Delete left to right so each set of positions is generated once. The position past the end is a no-op.
        variants = variants.withColumn(
            "kept", explode(sequence("kept", length("variant")))
        ).withColumn(
            "variant",
            concat(F.left("variant", "kept"), substr("variant", col("kept") + 2)),
        )
    return variants.select(
        "scope",
        "text",
        "is_target",
        xxhash64("block", "variant").alias("block"),
        "rest",
    )


def _compare_candidates(blocked: DataFrame, max_distance: int) -> DataFrame:
    """Verify candidate pairs. One side of each block is small by now; the other is unbounded and split into tiles.

    Remainders are compared first. Full strings, which can be long, are compared once per pair that passes.
    """
    on_larger_side = col("is_target") == (col("targets") > col("queries"))
    tiled = blocked.select("*", explode_tile_ids(on_larger_side, "text"))

    def select_side(is_target: bool, name: str) -> DataFrame:
        renamed = [col("text").alias(name), col("rest").alias(f"{name}_rest")]
        return tiled.filter(col("is_target") == is_target).select(
            "scope", "block", "tile", *renamed
        )

    return (
        join_tiles(
            select_side(False, "query"), select_side(True, "target"), ["scope", "block"]
        )
        .filter(levenshtein("query_rest", "target_rest", max_distance) >= 0)
        .select("scope", "query", "target")
        .distinct()
        .withColumn(
            "distance",
            with_pushdown_barrier(levenshtein("query", "target", max_distance)),
        )
        .filter(col("distance") >= 0)
    )
