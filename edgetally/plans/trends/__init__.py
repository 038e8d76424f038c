"""Plans for traffic and post trends and forecasts."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from edgetally.operators import forecast, posts, site_health, trends
from edgetally.plans.inputs import as_of, read_classified_facts, read_classified_posts
from edgetally.sources.scratch import materialize

logger = logging.getLogger(__name__)


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a daily series per zone and category, with a seven-day moving average and a running total."""
    return trends.daily_trend(read_classified_facts(spark, folder))


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth per zone and category."""
    return trends.monthly_growth(read_classified_facts(spark, folder))


def weekly_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each zone's reader and scanner traffic by day of week and hour."""
    return trends.weekly_rhythm(read_classified_facts(spark, folder))


def traffic_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days with over five times a category's baseline requests, and return the top path for each."""
    return trends.traffic_spikes(read_classified_facts(spark, folder))


def server_error_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of hours in which a zone's non-spam traffic had a server error rate of at least 25%."""
    return site_health.find_server_error_incidents(read_classified_facts(spark, folder))


def trending_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's top 15 posts by week-over-week growth."""
    return posts.trending_posts(read_classified_posts(spark, folder), as_of(spark))


def post_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how quickly each post accumulated reads, to distinguish news from evergreen content."""
    return posts.post_lifecycle(read_classified_posts(spark, folder))


def redirect_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely existing post as a redirect target for each mistyped URL."""
    return posts.suggest_redirects(read_classified_posts(spark, folder))


def forecast_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the last week from earlier data, log the backtest errors, and return the forecasts with actuals."""
    forecasts_df = materialize(_last_week(spark, folder))
    overall_errors = (
        forecast.compute_forecast_errors(forecasts_df)
        .filter("category = 'all'")
        .first()
    )
    logger.info(
        "forecast against repeating the week before: %s",
        overall_errors and overall_errors.asDict(),
    )
    return forecasts_df


def forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compare last week's forecast error with a seasonal naive (prior week) baseline, per category and overall."""
    return forecast.compute_forecast_errors(_last_week(spark, folder))


def _last_week(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_week(
        read_classified_facts(spark, folder), as_of(spark).date() - timedelta(weeks=1)
    )
