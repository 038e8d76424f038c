"""Forecast a week of daily requests and evaluate the forecast against actuals.

Most series are low-volume and spiky, and for those the median of the last four weeks is hard to beat. Larger ones
can have weekly seasonality, which a per-weekday median captures. Both models are backtested on each series' last
observed week, and the weekday model is used only if it was clearly better.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_diff,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from edgetally.functions.numbers import array_median
from edgetally.functions.times import to_timestamp_column, utc_day
from edgetally.operators.trends import WEEK_DAYS

HISTORY_DAYS = 4 * WEEK_DAYS

WEEKDAY_MARGIN = 0.5
"""The weekday model's error must be below this fraction of the flat model's, as a one-week backtest is noisy."""

_SERIES_KEY = ["zone_id", "category"]
_OLDEST_DAY = -(HISTORY_DAYS + WEEK_DAYS)


def forecast_week(classified: DataFrame, start: date) -> DataFrame:
    """Return ``forecast``, ``actual`` and ``baseline`` (a week earlier) for the seven days from ``start``.

    Each zone and category with rows before ``start`` forms a series, and only those rows are used to forecast it.
    """
    end = datetime.combine(start + timedelta(days=WEEK_DAYS), time(), UTC)
    # Days are offsets from the start. Those older than the required history are clamped to a single offset.
    day_offset = greatest(date_diff(utc_day("ts"), lit(start)), lit(_OLDEST_DAY - 1))
    series = (
        classified.filter(col("ts") < to_timestamp_column(end))
        .groupBy(*_SERIES_KEY, day_offset.alias("day"))
        .agg(F.sum("est_requests").alias("requests"))
        .groupBy(_SERIES_KEY)
        .agg(
            map_from_entries(collect_list(struct("day", "requests"))).alias("daily"),
            F.min("day").alias("first_day"),
        )
        .filter(col("first_day") < 0)
    )
    is_seasonal = _last_week_error(
        _weekday_forecast(-WEEK_DAYS)
    ) < WEEKDAY_MARGIN * _last_week_error(_flat_forecast(-WEEK_DAYS))
    forecasts = when(is_seasonal, _weekday_forecast(0)).otherwise(_flat_forecast(0))
    return series.select("*", posexplode(forecasts).alias("day", "forecast")).select(
        *_SERIES_KEY,
        date_add(lit(start), "day").alias("d"),
        greatest("forecast", lit(0.0)).alias("forecast"),
        _requests_on(col("day")).alias("actual"),
        _requests_on(col("day") - WEEK_DAYS).alias("baseline"),
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Sum the absolute forecast and baseline errors per category, with a grand total labeled ``all``."""
    errors = forecasts.rollup("category").agg(
        count("*").alias("days"),
        F.sum(F.abs(col("forecast") - col("actual"))).alias("forecast_error"),
        F.sum(F.abs(col("baseline") - col("actual"))).alias("baseline_error"),
    )
    return errors.fillna("all", "category").withColumn(
        "ratio", try_divide("forecast_error", "baseline_error")
    )


def _requests_on(day: Column) -> Column:
    return coalesce(try_element_at("daily", day), lit(0))


def _median_requests(first_offset: Column, last_offset: int, step: int) -> Column:
    """Return the median request count over every ``step``-th day, excluding days before the series began."""
    days = F.filter(
        sequence(first_offset, lit(last_offset), lit(step)),
        lambda day: day >= col("first_day"),
    )
    return array_median(transform(days, _requests_on))


def _flat_forecast(start_offset: int) -> Column:
    return array_repeat(
        _median_requests(lit(start_offset - HISTORY_DAYS), start_offset - 1, 1),
        WEEK_DAYS,
    )


def _weekday_forecast(start_offset: int) -> Column:
    days = sequence(lit(start_offset), lit(start_offset + WEEK_DAYS - 1))
    return transform(
        days,
        lambda day: _median_requests(day - HISTORY_DAYS, start_offset - 1, WEEK_DAYS),
    )


def _last_week_error(forecasts: Column) -> Column:
    errors = transform(
        forecasts,
        lambda forecast, index: F.abs(forecast - _requests_on(index - WEEK_DAYS)),
    )
    return aggregate(errors, lit(0.0), lambda acc, error: acc + error)
