"""Post analytics: trending posts, lifecycle metrics, broken links and redirect suggestions."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, min_by, struct, when

from edgetally.functions.categories import (
    BLOG,
    is_content,
    is_not_found,
    is_post_read,
    is_served,
)
from edgetally.functions.numbers import sum_where
from edgetally.functions.times import add_hours, utc_day
from edgetally.operators.dashboard import DASHBOARD_LIMIT
from edgetally.operators.near_matches import find_nearest_matches
from edgetally.operators.periods import is_recent, filter_recent
from edgetally.operators.ranking import rank_within_groups
from edgetally.sources.scratch import materialize

_POST_KEY = ["zone_id", "path"]


def trending_posts(
    classified: DataFrame, as_of: datetime, limit: int = DASHBOARD_LIMIT
) -> DataFrame:
    """Return each zone's posts with the largest gain in reads over the last seven days versus the previous seven."""
    is_this_week = is_recent(as_of, 7)
    gains = (
        filter_recent(classified, as_of, 14)
        .filter(is_post_read())
        .groupBy(_POST_KEY)
        .agg(
            sum_where(is_this_week).alias("this_week"),
            sum_where(~is_this_week).alias("last_week"),
        )
        .withColumn("gain", col("this_week") - col("last_week"))
        .filter(col("gain") > 0)
    )
    ranked = rank_within_groups(gains, ["zone_id"], "gain", ["path"], limit)
    return ranked.select("zone_id", "rank", "path", "this_week", "last_week", "gain")


def post_lifecycle(classified: DataFrame) -> DataFrame:
    """Return each post's first and last read times, first-week reads, median read time and peak day.

    Reads are pre-aggregated by hour, so even the most popular post's window partition has at most one row per hour.
    """
    post_window = Window.partitionBy(_POST_KEY)
    hourly = (
        classified.filter(is_post_read())
        .groupBy(*_POST_KEY, "ts")
        .agg(F.sum("est_requests").alias("reads"))
        .withColumn("day", utc_day("ts"))
        .withColumns(
            {
                "in_first_week": col("ts")
                < add_hours(F.min("ts").over(post_window), 7 * 24),
                "past_half": 2 * F.sum("reads").over(post_window.orderBy("ts"))
                >= F.sum("reads").over(post_window),
            }
        )
    )
    daily = hourly.groupBy(*_POST_KEY, "day").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.sum("reads").alias("reads"),
        sum_where(col("in_first_week"), "reads").alias("first_week_reads"),
        F.min(when(col("past_half"), col("ts"))).alias("half_at"),
    )
    return daily.groupBy(_POST_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("reads").alias("requests"),
        F.sum("first_week_reads").alias("first_week_requests"),
        F.min("half_at").alias("half_at"),
        min_by("day", struct(-col("reads"), "day")).alias("peak_day"),
        F.max("reads").alias("peak_requests"),
    )


def failing_content_paths(classified: DataFrame, as_of: datetime) -> DataFrame:
    """Return blog and site paths with recent 404s and no recently served requests, with their last served time."""
    in_recent_window = is_recent(as_of)
    paths = (
        classified.filter(
            is_content() & (is_served() | (is_not_found() & in_recent_window))
        )
        .groupBy(*_POST_KEY, "category")
        .agg(
            F.sum(when(is_not_found(), col("est_requests"))).alias("not_found"),
            F.max(when(is_served(), col("ts"))).alias("last_served"),
            bool_or(is_served() & in_recent_window).alias("works"),
        )
    )
    return paths.filter(col("not_found").isNotNull() & ~col("works")).drop("works")


def suggest_redirects(classified: DataFrame, max_distance: int = 2) -> DataFrame:
    """Match each never-served blog path with 404s to the nearest post in its zone within ``max_distance`` edits.

    Ties are broken by reads descending, then by path ascending.
    """
    paths = materialize(
        classified.filter((col("category") == BLOG) & (is_served() | is_not_found()))
        .groupBy(_POST_KEY)
        .agg(
            bool_or(is_served()).alias("is_live"),
            sum_where(is_served()).alias("reads"),
            sum_where(is_not_found()).alias("not_found"),
        )
    )
    broken_paths = paths.filter(~col("is_live")).select(*_POST_KEY, "not_found")
    live_posts = paths.filter("is_live").select(
        "zone_id", col("path").alias("target"), "reads"
    )
    best_match = F.min(struct("distance", -col("reads"), "target")).alias("best")
    return (
        find_nearest_matches(
            broken_paths.drop("not_found"), live_posts.drop("reads"), max_distance
        )
        .toDF(*_POST_KEY, "target", "distance")
        .join(live_posts, ["zone_id", "target"])
        .groupBy(_POST_KEY)
        .agg(best_match)
        .join(broken_paths, _POST_KEY)
        .select(*_POST_KEY, "best.target", "best.distance", "not_found")
    )
