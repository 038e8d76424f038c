"""Plans for the standard reports, the dashboard datasets and their derived outputs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from edgetally.operators import dashboard, presentation, reports, site_health, totals
from edgetally.operators.dashboard import DEFAULT_GRANULARITY, DEFAULT_PERIOD
from edgetally.plans.inputs import (
    as_of,
    read_classified_facts,
    read_classified_posts,
    facts,
    zones,
)
from edgetally.schemas import PARTITION_COLUMNS
from edgetally.sources.inputs import read_input
from edgetally.sources.scratch import ScratchFolder
from edgetally.sources.table import Layout, overwrite_table


def classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each archive row as blog, site or spam."""
    return read_classified_facts(spark, folder).drop(*PARTITION_COLUMNS)


def category_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate requests and bytes by zone, hour and category to compare legitimate and scanner traffic."""
    return reports.category_hourly(read_classified_facts(spark, folder))


def daily_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily requests per zone, pivoted into blog, site and spam columns."""
    return reports.compute_daily_split(read_classified_facts(spark, folder))


def top_blog_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's 50 most-read posts in the last 30 days."""
    return reports.recent_top_posts(read_classified_posts(spark, folder), as_of(spark))


def countries_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's non-spam traffic by country for the last 30 days."""
    return reports.recent_countries(read_classified_facts(spark, folder), as_of(spark))


def top_spam_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's top 50 path and status pairs by scanner requests in the last 30 days."""
    return reports.recent_top_spam(read_classified_facts(spark, folder), as_of(spark))


def summary_from_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the blog, site and spam breakdown of the entire archive."""
    return reports.compute_overall_split(
        reports.category_hourly(read_classified_facts(spark, folder), by=())
    )


def summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's request count and share per category for all six periods."""
    return dashboard.summary(read_classified_facts(spark, folder), as_of(spark))


def traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's hourly, daily and monthly time series for all six periods."""
    return dashboard.traffic(read_classified_facts(spark, folder), as_of(spark))


def top_blog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's 15 most-read posts for all six periods."""
    return dashboard.top_posts(read_classified_posts(spark, folder), as_of(spark))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's top 15 countries by non-spam traffic for all six periods."""
    return dashboard.top_countries(read_classified_facts(spark, folder), as_of(spark))


def bandwidth_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's top 15 paths by bandwidth in the last 30 days."""
    return site_health.rank_paths_by_bandwidth(
        read_classified_facts(spark, folder), as_of(spark)
    )


def health(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive's row count and time range for each zone."""
    return dashboard.compute_health(facts(spark, folder), zones(spark, folder))


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's three dashboard KPIs and their labels for all six periods."""
    return presentation.compute_kpis(
        read_classified_facts(spark, folder), zones(spark, folder), as_of(spark)
    )


def freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age of each zone's latest hour and its freshness status: ok, warning or dead."""
    return presentation.compute_freshness(health(spark, folder), as_of(spark))


def label_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the slug, short label and URL of each post that was read."""
    return presentation.label_posts(
        read_classified_posts(spark, folder), zones(spark, folder)
    )


def traffic_series(
    spark: SparkSession, folder: str, show_spam: bool = True
) -> DataFrame:
    """Build each zone's default chart data: one daily series per category for the last week."""
    traffic_df = dashboard.traffic(
        read_classified_facts(spark, folder),
        as_of(spark),
        DEFAULT_PERIOD,
        DEFAULT_GRANULARITY,
    )
    return presentation.build_chart_series(traffic_df, show_spam)


def country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Build each zone's world map data from its top countries in the last week."""
    top_countries_df = dashboard.top_countries(
        read_classified_facts(spark, folder), as_of(spark), DEFAULT_PERIOD
    )
    return presentation.build_map_regions(
        top_countries_df, read_input(spark, folder, "geo_regions")
    )


def hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each zone's hourly requests across all paths: in total, by country and by status."""
    return totals.hourly_totals(facts(spark, folder))


def nested_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Nest the hourly totals into one record per zone and hour, with country and status arrays."""
    return totals.nest_hourly_totals(hourly_totals(spark, folder))


def latest_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's latest 50 hours with traffic in the last week."""
    return totals.latest_hours(
        facts(spark, folder), as_of(spark) - timedelta(weeks=1), as_of(spark)
    )


def traffic_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a cube of requests, bytes and zones by month, category, country and status."""
    cube_df = totals.build_traffic_cube(read_classified_facts(spark, folder))
    return overwrite_table(
        cube_df,
        ScratchFolder(spark) / "cube",
        Layout(sort_by=("level", "month", "category")),
    )
