"""Standard reports: traffic breakdowns by category and rankings for the last 30 days.

Every report takes the output of ``classify`` and sums the stored ``est_requests``, never recomputing it.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from edgetally.functions.categories import (
    CATEGORIES,
    DEFAULT_RULES,
    is_legitimate,
    is_post_read,
    is_spam,
    path_category,
)
from edgetally.functions.times import utc_day
from edgetally.operators.periods import RECENT_DAYS, filter_recent
from edgetally.operators.ranking import rank_within_groups, share_of_total
from edgetally.operators.rules import Rules, classify_by_join

SPLIT_COLUMNS = [*CATEGORIES, "total"]
REPORT_LIMIT = 50


def classify(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a ``category`` column using the first rule that matches each row's path."""
    if isinstance(rules, DataFrame):
        return classify_by_join(df, rules)
    return df.withColumn("category", path_category(rules))


def category_columns(measure: str = "est_requests") -> dict[str, Column]:
    """Split a measure into ``blog``, ``site``, ``spam`` and ``total`` columns. The total includes custom categories."""
    columns = {
        name: when(col("category") == name, col(measure)).otherwise(0)
        for name in CATEGORIES
    }
    return columns | {"total": col(measure)}


def split_by_category(measure: str = "est_requests") -> list[Column]:
    """Return a sum aggregate for each of the ``category_columns``."""
    return [
        F.sum(column).alias(name) for name, column in category_columns(measure).items()
    ]


def category_hourly(
    classified: DataFrame, by: Sequence[str] = ("zone_id",)
) -> DataFrame:
    """Sum requests and bytes per zone, hour and category. An empty ``by`` aggregates across all zones."""
    return classified.groupBy(*by, "ts", "category").agg(
        F.sum("est_requests").alias("requests"), F.sum("bytes").alias("bytes")
    )


def compute_daily_split(classified: DataFrame) -> DataFrame:
    """Pivot requests into blog, site and spam columns for each zone and day that has rows."""
    return classified.groupBy("zone_id", utc_day("ts").alias("d")).agg(
        *split_by_category()
    )


def compute_overall_split(hourly: DataFrame) -> DataFrame:
    """Compute each category's all-time requests and share across zones from ``category_hourly`` output."""
    totals = hourly.groupBy("category").agg(F.sum("requests").alias("requests"))
    shares = totals.withColumn("pct", share_of_total([]))
    return rank_within_groups(shares, [], "requests", ["category"]).select(
        "category", "rank", "requests", "pct"
    )


def recent_top_posts(
    classified: DataFrame,
    as_of: datetime,
    days: int = RECENT_DAYS,
    limit: int = REPORT_LIMIT,
) -> DataFrame:
    """Return each zone's most-read posts."""
    return _rank_top_items(
        filter_recent(classified, as_of, days).filter(is_post_read()), ["path"], limit
    )


def recent_countries(
    classified: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Return each zone's legitimate traffic by country, with no row limit."""
    return _rank_top_items(
        filter_recent(classified, as_of, days).filter(is_legitimate()),
        ["country"],
        None,
    )


def recent_top_spam(
    classified: DataFrame,
    as_of: datetime,
    days: int = RECENT_DAYS,
    limit: int = REPORT_LIMIT,
) -> DataFrame:
    """Return each zone's most-requested spam paths, broken down by response status."""
    return _rank_top_items(
        filter_recent(classified, as_of, days).filter(is_spam()),
        ["path", "status"],
        limit,
    )


def _rank_top_items(
    facts: DataFrame, item_cols: Sequence[str], limit: int | None
) -> DataFrame:
    totals = facts.groupBy("zone_id", *item_cols).agg(
        F.sum("est_requests").alias("requests")
    )
    return rank_within_groups(totals, ["zone_id"], "requests", item_cols, limit).select(
        "zone_id", "rank", *item_cols, "requests"
    )
