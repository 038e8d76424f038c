"""Join, window and partitioning helpers that mitigate data skew from hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from edgetally.session import fixed_task_count


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to an aggregate so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate grouped by the join
    key does not, because Spark reuses its partitioning, so all rows for the hot key would go to one task, as they
    do in a window. Rebalancing the aggregate, which is the smaller side, restores that shuffle.
    """
    return df.join(
        agg_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def with_adjacent_value(
    df: DataFrame,
    output_col: str,
    offset_fn: Callable[[Column], Column],
    value_col: str,
    keys: Sequence[str],
    order_col: str,
    stretch_bits: int = 16,
) -> DataFrame:
    """Add ``output_col`` with the ``value_col`` of the previous or next row for the same key.

    ``offset_fn`` is ``F.lag`` for the previous row or ``F.lead`` for the next. ``order_col`` is a sequence number
    that is unique within a key, with nulls first. To avoid skew, each key is sorted in buckets of
    ``2 ** stretch_bits`` sequence numbers, and only each bucket's first and last rows move to a shared partition.
    """
    window = Window.partitionBy(*keys, "stretch").orderBy(order_col)
    is_interior = lag(lit(True)).over(window) & lead(lit(True)).over(window)
    # Wrap the value in a struct to distinguish a null value from a missing row.
    adjacent = offset_fn(struct(value_col)).over(window)
    bucketed = df.withColumn("stretch", shiftright(order_col, stretch_bits))
    boundaries_merged = bucketed.withColumns(
        {output_col: adjacent, "stretch": when(is_interior, col("stretch"))}
    )
    return boundaries_merged.withColumn(
        output_col, coalesce(output_col, adjacent)[value_col]
    ).drop("stretch")


def explode_tile_ids(is_salted: Column | bool, hash_col: str) -> Column:
    """Generate the ``tile`` IDs (salts) for a salted join. The ``tiles`` column gives the number of tiles per key.

    Where ``is_salted`` is true, a row is assigned to one tile by hashing ``hash_col``. Rows on the other side are
    replicated to every tile. Joining on key and tile then produces each pair of rows exactly once.
    """
    salt = array(pmod(xxhash64(hash_col), "tiles"))
    return explode(
        when(lit(is_salted), salt).otherwise(sequence(lit(0), col("tiles") - 1))
    ).alias("tile")


def join_tiles(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Sort-merge join on the key and ``tile``. Avoids a broadcast, as planner size estimates miss replicated rows."""
    join_keys = [*on, "tile"]
    return spread(left, *join_keys).join(
        spread(right, *join_keys).hint("merge"), join_keys
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count before compute-heavy work that AQE would coalesce into too few tasks."""
    return df.repartition(fixed_task_count(df.sparkSession), *keys)
