"""Archive totals aggregated across all paths."""

from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    grouping,
    grouping_id,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from edgetally.functions.times import utc_day, utc_month
from edgetally.operators.periods import within
from edgetally.operators.ranking import rank_within_groups
from edgetally.schemas import ZONE_HOUR_KEY


def hourly_totals(facts: DataFrame) -> DataFrame:
    """Aggregate each zone and hour into a ``total`` row, one row per ``country`` and one row per ``status``."""
    grouping_sets = [
        ZONE_HOUR_KEY,
        [*ZONE_HOUR_KEY, "country"],
        [*ZONE_HOUR_KEY, "status"],
    ]
    breakdown = (
        when(grouping("country") == 0, "country")
        .when(grouping("status") == 0, "status")
        .otherwise("total")
    )
    totals = facts.groupingSets(grouping_sets, *ZONE_HOUR_KEY, "country", "status").agg(
        breakdown.alias("breakdown"),
        F.sum("est_requests").alias("requests"),
        F.sum("bytes").alias("bytes"),
    )
    return totals.select(
        *ZONE_HOUR_KEY,
        "breakdown",
        coalesce("country", col("status").cast("string"), lit("")).alias("item"),
        "requests",
        when(col("breakdown") == "total", col("bytes")).alias("bytes"),
    )


def nest_hourly_totals(totals: DataFrame) -> DataFrame:
    """Nest ``hourly_totals`` output into one record per zone and hour, with country and status arrays."""

    def collect_entries(breakdown: str, item: Column) -> Column:
        entry = when(
            col("breakdown") == breakdown, struct(item.alias(breakdown), "requests")
        )
        return sort_array(collect_list(entry))

    return totals.groupBy(ZONE_HOUR_KEY).agg(
        F.max(when(col("breakdown") == "total", col("requests"))).alias("requests"),
        F.max("bytes").alias("bytes"),
        collect_entries("country", col("item")).alias("countries"),
        collect_entries("status", col("item").try_cast("smallint")).alias("statuses"),
    )


def latest_hours(
    facts: DataFrame, since: datetime, until: datetime, limit: int = 50
) -> DataFrame:
    """Return requests and bytes for each zone's latest ``limit`` hours with traffic in ``[since, until)``."""
    hours = (
        within(facts, since, until)
        .groupBy(ZONE_HOUR_KEY)
        .agg(F.sum("est_requests").alias("requests"), F.sum("bytes").alias("bytes"))
    )
    return rank_within_groups(hours, ["zone_id"], "ts", limit=limit).select(
        *ZONE_HOUR_KEY, "rank", "requests", "bytes"
    )


def compute_control_totals(facts: DataFrame) -> DataFrame:
    """Compute counts and sums per zone and day for reconciling two copies of an archive."""
    return facts.groupBy("zone_id", utc_day("ts").alias("d")).agg(
        count("*").alias("row_count"),
        count_distinct("path").alias("paths"),
        F.sum("count").alias("hits"),
        F.sum("est_requests").alias("requests"),
        F.sum("bytes").alias("bytes"),
    )


def build_traffic_cube(classified: DataFrame) -> DataFrame:
    """Build a cube of requests, bytes and exact distinct zone counts over month, category, country and status.

    A rolled-up dimension is null and has its bit set in ``level``. Facts are pre-aggregated per block of 64 zone
    IDs, with each block's zones stored as a bitmap. Only these aggregates are expanded into the 16 grouping sets,
    and merging bitmaps gives exact zone counts without a row for every zone in every cell.

    Aggregates are rebalanced by block before expansion, since only rows of the same block can be combined. If they
    were scattered across tasks, most expanded rows would stay in memory. Regardless of traffic, a block has no more
    aggregate rows than level 0 does, and adaptive query execution can still split it.
    """
    dimensions = ["month", "category", "country", "status"]
    sum_exprs = [F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")]
    zone_bits = bit_or("zone_bits").alias("zone_bits")
    keyed = classified.withColumns(
        {
            "month": utc_month("ts"),
            "requests": col("est_requests"),
            "zone_block": shiftright("zone_id", 6),
            "zone_bits": expr("shiftleft(1L, int(zone_id & 63))"),
        }
    )
    grouping_sets = [
        ["zone_block", *cols]
        for n in range(len(dimensions) + 1)
        for cols in combinations(dimensions, n)
    ]
    return (
        keyed.groupBy("zone_block", *dimensions)
        .agg(*sum_exprs, zone_bits)
        .hint("rebalance", "zone_block")
        .groupingSets(grouping_sets, "zone_block", *dimensions)
        .agg(grouping_id().cast("int").alias("level"), *sum_exprs, zone_bits)
        .groupBy("level", *dimensions)
        .agg(*sum_exprs, F.sum(bit_count("zone_bits")).alias("zones"))
    )
