"""Presentation data derived from the dashboard datasets: KPIs, labels, chart series and map regions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    inline,
    lit,
    lower,
    map_from_entries,
    nullif,
    pmod,
    sequence,
    struct,
    try_element_at,
    unix_seconds,
    zeroifnull,
)

from edgetally.functions import labels
from edgetally.functions.categories import BLOG, CATEGORIES, SITE, SPAM, is_post_read
from edgetally.functions.times import to_timestamp_column
from edgetally.operators.dashboard import summary
from edgetally.operators.lookups import as_struct_array, is_small
from edgetally.operators.periods import PERIODS, validate_choices
from edgetally.operators.skew import skew_join_aggregate

LABEL_WIDTH = 30

MAX_REGIONS = 10_000
"""Maps with up to this many regions are sent to every task. Larger maps are joined in blocks of about this size."""


def compute_kpis(
    classified: DataFrame,
    zones: DataFrame,
    as_of: datetime,
    periods: str | Sequence[str] = PERIODS,
) -> DataFrame:
    """Compute blog requests, site requests and the spam percentage, with labels, for every known zone and period."""
    periods = validate_choices(periods, PERIODS, "period")
    # Include the all-time period to retain zones that have rows but no traffic in the selected periods.
    shares = summary(classified, as_of, [*periods, "all"])
    entry = struct(struct("period", "category"), struct("requests", "pct"))
    per_zone = shares.groupBy("zone_id").agg(
        map_from_entries(collect_list(entry)).alias("shares")
    )

    def get_metric(category: str, name: str):
        key = struct("period", lit(category).alias("category"))
        return zeroifnull(try_element_at("shares", key)[name]).alias(
            f"{category}_{name}"
        )

    kpis = (
        per_zone.join(zones.select("zone_id"), "zone_id", "full")
        .withColumn("period", explode(lit(periods)))
        .select(
            "zone_id",
            "period",
            get_metric(BLOG, "requests"),
            get_metric(SITE, "requests"),
            get_metric(SPAM, "pct"),
        )
    )
    return kpis.select(
        "*",
        labels.format_compact_number(col("blog_requests")).alias("blog_label"),
        labels.format_compact_number(col("site_requests")).alias("site_label"),
        labels.percent_label(col("spam_pct")).alias("spam_label"),
    )


def compute_freshness(health: DataFrame, as_of: datetime) -> DataFrame:
    """Classify each zone's collection as healthy, behind or dead by the time since its latest hour started."""
    latest_ts = nullif("until_ts", lit(0))
    age_minutes = floor((unix_seconds(to_timestamp_column(as_of)) - latest_ts) / 60)
    return health.select(
        "zone_id", "until_ts", age_minutes.alias("age_minutes")
    ).select(
        "*",
        labels.age_label(col("age_minutes")).alias("age_label"),
        labels.collection_status(col("age_minutes")).alias("status"),
    )


def label_posts(classified: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every post that has been read, with its slug, a label truncated to fit a chart axis, and its URL."""
    posts = (
        classified.filter(is_post_read())
        .groupBy("zone_id", "path")
        .agg(F.sum("est_requests").alias("requests"))
    )
    slug = labels.post_slug(col("path"))
    return posts.join(zones, "zone_id", "left").select(
        "zone_id",
        "path",
        "requests",
        slug.alias("slug"),
        labels.truncate_text(slug, LABEL_WIDTH).alias("label"),
        concat("origin", "path").alias("url"),
    )


def build_chart_series(traffic: DataFrame, show_spam: bool = True) -> DataFrame:
    """Unpivot ``traffic`` rows for a single period and granularity into one series per category."""
    series = [category for category in CATEGORIES if show_spam or category != SPAM]
    points = traffic.unpivot(["zone_id", "ts_ms"], series, "series", "requests")
    return points.select("zone_id", "series", "ts_ms", "requests")


def build_map_regions(top_countries: DataFrame, regions: DataFrame) -> DataFrame:
    """Return requests per zone and map region from one period's ``top_countries``, or null for unmatched regions.

    Country codes are matched case-insensitively, and codes without a region are dropped.
    """
    country_requests = collect_list(
        struct(lower("country").alias("region_key"), "requests")
    )
    per_zone = top_countries.groupBy("zone_id").agg(country_requests.alias("countries"))
    if is_small(regions, MAX_REGIONS):
        zone_regions = per_zone.withColumn(
            "regions", as_struct_array(regions.select("region_key", "name"))
        )
    else:
        block_count = regions.count() // MAX_REGIONS + 1
        block = pmod(F.hash("region_key"), lit(block_count)).alias("block")
        region_blocks = regions.groupBy(block).agg(
            collect_list(struct("region_key", "name")).alias("regions")
        )
        zone_blocks = per_zone.withColumn(
            "block", explode(sequence(lit(0), lit(block_count - 1)))
        )
        zone_regions = skew_join_aggregate(zone_blocks, region_blocks, "block")
    requests = aggregate(
        F.filter(
            "countries", lambda country: country["region_key"] == col("region_key")
        ),
        lit(None).cast("bigint"),
        lambda total, country: coalesce(total, lit(0)) + country["requests"],
    )
    return zone_regions.select("zone_id", "countries", inline("regions")).select(
        "zone_id", "region_key", "name", requests.alias("requests")
    )
