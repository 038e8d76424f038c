"""Ranks and shares within groups of pre-aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct, when

from edgetally.functions.numbers import percentage


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    tiebreakers: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank`` by ``order_col`` descending, then ``tiebreakers`` ascending, and keep the top ``limit``.

    With a limit, every task trims each group before the shuffle, so no task sorts an entire large group.
    Omit the limit only for inherently small groups, such as a zone's countries.
    """
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc(order_col), *tiebreakers)
    )
    df = df.withColumn("rank", rank)
    return df if limit is None else df.filter(col("rank") <= limit)


def share_of_total(group_cols: Sequence[str]) -> Column:
    """Return each row's percentage of its group's ``requests``."""
    return percentage(
        col("requests"), F.sum("requests").over(Window.partitionBy(*group_cols))
    )


def most_requested(item_col: str) -> Column:
    """Aggregate to the non-null ``item_col`` value with the most ``requests``, taking the smallest value on ties."""
    sort_key = struct((-col("requests")).alias("order"), col(item_col))
    return F.min(when(col(item_col).isNotNull(), sort_key))[item_col]
