"""The five datasets behind a zone's dashboard. Each computes one or more periods in a single pass."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    unix_millis,
    unix_seconds,
    when,
)

from edgetally.functions.categories import is_legitimate, is_post_read
from edgetally.functions.times import day_start, hour_start, utc_day, utc_month
from edgetally.operators.periods import (
    GRANULARITIES,
    PERIOD_DAYS,
    PERIODS,
    validate_choices,
    filter_to_periods,
    is_recent,
    sum_by_period,
)
from edgetally.operators.ranking import rank_within_groups, share_of_total
from edgetally.operators.reports import SPLIT_COLUMNS, category_columns
from edgetally.schemas import ZONE_HOUR_KEY

DASHBOARD_LIMIT = 15
DEFAULT_PERIOD = "week"
DEFAULT_GRANULARITY = "day"

_ZONE_PERIOD_KEY = ["zone_id", "period"]


def summary(
    classified: DataFrame, as_of: datetime, periods: str | Sequence[str] = PERIODS
) -> DataFrame:
    """Return each zone's request count and percentage per category."""
    totals = sum_by_period(
        classified,
        ["zone_id", "category"],
        as_of,
        periods,
        requests=col("est_requests"),
    )
    shares = totals.withColumn("pct", share_of_total(_ZONE_PERIOD_KEY))
    ranked = rank_within_groups(shares, _ZONE_PERIOD_KEY, "requests", ["category"])
    return ranked.select(*_ZONE_PERIOD_KEY, "category", "rank", "requests", "pct")


def traffic(
    classified: DataFrame,
    as_of: datetime,
    periods: str | Sequence[str] = PERIODS,
    granularities: str | Sequence[str] = GRANULARITIES,
) -> DataFrame:
    """Return each zone's blog, site and spam time series. A period's first bucket can be partial; gaps are not filled.

    When hours are requested along with days or months, the coarser buckets are rolled up from the hourly totals.
    """
    granularities = validate_choices(granularities, GRANULARITIES, "granularity")
    facts = filter_to_periods(
        classified, as_of, validate_choices(periods, PERIODS, "period")
    ).withColumns(category_columns())
    if "hour" in granularities and len(granularities) > 1:
        facts = facts.groupBy(ZONE_HOUR_KEY).agg(
            *(F.sum(name).alias(name) for name in SPLIT_COLUMNS)
        )
    buckets = [
        struct(
            lit(name).alias("granularity"),
            unix_millis(_bucket_start(name)).alias("ts_ms"),
        )
        for name in granularities
    ]
    bucketed = facts.select("*", inline(array(*buckets)))
    measures = {name: col(name) for name in SPLIT_COLUMNS}
    points = sum_by_period(
        bucketed, ["zone_id", "granularity", "ts_ms"], as_of, periods, **measures
    )
    return points.select(*_ZONE_PERIOD_KEY, "granularity", "ts_ms", *SPLIT_COLUMNS)


def _bucket_start(granularity: str) -> Column:
    if granularity == "hour":
        return hour_start("ts")
    return day_start(utc_day("ts") if granularity == "day" else utc_month("ts"))


def top_posts(
    classified: DataFrame,
    as_of: datetime,
    periods: str | Sequence[str] = PERIODS,
    limit: int = DASHBOARD_LIMIT,
) -> DataFrame:
    """Return each zone's most-read posts."""
    return _rank_top_items(
        classified.filter(is_post_read()), "path", as_of, periods, limit
    )


def top_countries(
    classified: DataFrame,
    as_of: datetime,
    periods: str | Sequence[str] = PERIODS,
    limit: int = DASHBOARD_LIMIT,
) -> DataFrame:
    """Return each zone's top countries by legitimate traffic. Codes are used as stored, including the empty code."""
    return _rank_top_items(
        classified.filter(is_legitimate()), "country", as_of, periods, limit
    )


def _rank_top_items(
    facts: DataFrame,
    dimension: str,
    as_of: datetime,
    periods: str | Sequence[str],
    limit: int,
) -> DataFrame:
    totals = sum_by_period(
        facts, ["zone_id", dimension], as_of, periods, requests=col("est_requests")
    )
    return rank_within_groups(
        totals, _ZONE_PERIOD_KEY, "requests", [dimension], limit
    ).select(*_ZONE_PERIOD_KEY, "rank", dimension, "requests")


def compute_health(facts: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Return the row count and time range of each zone's archive. Zones in ``zones`` appear even without rows."""
    return compute_health_from_aggregates(
        facts.withColumns({"rows": lit(1), "until": col("ts")}), zones
    )


def preaggregate_facts(
    classified: DataFrame, as_of: datetime, hourly_period: str
) -> DataFrame:
    """Pre-aggregate the facts so that ``summary``, ``traffic`` and ``compute_health_from_aggregates`` share one scan.

    Rows keep an hourly grain within ``hourly_period``. Earlier rows are rolled up by day, and a day is split if a
    period starts within it. ``ts`` and ``until`` are the first and last hours that a row covers.
    """
    hour = when(is_recent(as_of, PERIOD_DAYS[hourly_period]), col("ts"))
    period_count = sum(
        is_recent(as_of, days).cast("int") for days in PERIOD_DAYS.values()
    )
    aggregates = classified.groupBy(
        "zone_id", "category", utc_day("ts"), hour, period_count
    ).agg(
        F.min("ts").alias("ts"),
        F.max("ts").alias("until"),
        count("*").alias("rows"),
        F.sum("est_requests").alias("est_requests"),
    )
    return aggregates.select(
        "zone_id", "category", "ts", "until", "rows", "est_requests"
    )


def compute_health_from_aggregates(
    aggregates: DataFrame, zones: DataFrame | None = None
) -> DataFrame:
    zone_stats = aggregates.groupBy("zone_id").agg(
        F.sum("rows").alias("rows"),
        F.min("ts").alias("since"),
        F.max("until").alias("until"),
    )
    if zones is not None:
        zone_stats = zone_stats.join(zones.select("zone_id"), "zone_id", "full").fillna(
            0, "rows"
        )
    return zone_stats.withColumn("until_ts", unix_seconds("until"))
