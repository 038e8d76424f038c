"""Aggregate the intervals that contain each point, without a range join.

A range join would send all of a key's rows to one task and compare every pair. Instead, each interval is split
into a few aligned power-of-two blocks (dyadic decomposition), the blocks are aggregated, and each point is joined
to its containing block at each level. The work is ``n log(range)`` and is evenly distributed even for skewed keys.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    when,
)

from edgetally.operators.skew import skew_join_aggregate


def aggregate_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    position: str,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each distinct point, aggregate ``measures`` over the intervals with its key that contain its ``position``.

    Intervals are ``[start, end)`` over integers, and a null bound means unbounded. ``measures`` maps interval columns
    to functions that can be reapplied to partial aggregates, such as ``sum``, ``min`` or ``max``. Measures are null
    for a point that no interval contains.
    """
    key_ranges = points.groupBy(key).agg(
        F.min(position).alias("origin"),
        (F.max(position) - F.min(position) + 1).alias("length"),
    )
    levels = explode(sequence(lit(0), length(F.bin("length")) - 1))

    def to_block_index(offset: Column) -> Column:
        return call_function("shiftright", offset, col("level"))

    start = greatest(col("start") - col("origin"), lit(0))
    end = least(col("end") - col("origin"), "length")
    start_block = -to_block_index(-start)
    end_block = to_block_index(end)
    # Only the first and last blocks inside an interval can lack a sibling. The rest are covered by their parent
    # blocks at the next level.
    unpaired_blocks = array(
        when(start_block % 2 == 1, start_block), when(end_block % 2 == 1, end_block - 1)
    )
    aggregates = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    blocks = (
        skew_join_aggregate(intervals, key_ranges, key)
        .withColumn("level", levels)
        .filter(start_block < end_block)
        .withColumn("block", explode(unpaired_blocks))
        .filter(col("block").isNotNull())
        .groupBy(key, "level", "block")
        .agg(*aggregates)
    )
    return (
        skew_join_aggregate(points, key_ranges, key)
        .withColumn("level", levels)
        .withColumn("block", to_block_index(col(position) - col("origin")))
        .join(blocks, [key, "level", "block"], "left")
        .groupBy(points.columns)
        .agg(*aggregates)
    )
