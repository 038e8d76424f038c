"""Long-term traffic trends computed from the archive.

Facts are aggregated by day, month or hour of the week before any window function runs. A zone's window partition
size therefore depends on the date range, not on its traffic volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_diff,
    date_sub,
    explode,
    floor,
    inline,
    lead,
    lit,
    map_from_entries,
    month,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
    when,
    year,
    zeroifnull,
)

from edgetally.functions.categories import CATEGORIES, is_legitimate, is_spam
from edgetally.functions.numbers import array_median, sum_where
from edgetally.functions.times import epoch_hour, utc_day, utc_month
from edgetally.operators.ranking import most_requested
from edgetally.operators.reports import compute_daily_split

WEEK_DAYS = 7
WEEK_HOURS = WEEK_DAYS * 24


def daily_trend(classified: DataFrame) -> DataFrame:
    """Build a zero-filled daily series per zone and category, with a 7-day moving average and a running total."""
    zone_window = Window.partitionBy("zone_id").orderBy("d")
    fill_dates = sequence("d", coalesce(date_sub("next_day", 1), "d"))
    series = (
        compute_daily_split(classified)
        .withColumn("next_day", lead("d").over(zone_window))
        .select("zone_id", *CATEGORIES, posexplode(fill_dates).alias("days_later", "d"))
        .withColumns(
            {
                name: when(col("days_later") == 0, col(name)).otherwise(0)
                for name in CATEGORIES
            }
        )
    )
    window_7d = zone_window.rowsBetween(1 - WEEK_DAYS, 0)
    cumulative_window = zone_window.rowsBetween(Window.unboundedPreceding, 0)
    trends = [
        struct(
            lit(name).alias("category"),
            "d",
            col(name).alias("requests"),
            when(
                count("*").over(window_7d) == WEEK_DAYS,
                F.sum(name).over(window_7d) / WEEK_DAYS,
            ).alias("avg_7d"),
            F.sum(name).over(cumulative_window).alias("running_total"),
        )
        for name in CATEGORIES
    ]
    return series.select("zone_id", array(*trends).alias("trends")).select(
        "zone_id", inline("trends")
    )


def monthly_growth(classified: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year request growth per zone and category."""
    monthly_totals = classified.groupBy(
        "zone_id", "category", utc_month("ts").alias("month")
    ).agg(F.sum("est_requests").alias("requests"))
    month_window = Window.partitionBy("zone_id", "category").orderBy(
        year("month") * 12 + month("month")
    )

    def lag_requests(months: int) -> Column:
        return F.max("requests").over(month_window.rangeBetween(-months, -months))

    def compute_growth(baseline_col: str) -> Column:
        return try_divide(col("requests") - col(baseline_col), baseline_col)

    return monthly_totals.withColumns(
        {"prev_month": lag_requests(1), "prev_year": lag_requests(12)}
    ).withColumns(
        {
            "month_growth": compute_growth("prev_month"),
            "year_growth": compute_growth("prev_year"),
        }
    )


def weekly_rhythm(classified: DataFrame) -> DataFrame:
    """Sum each zone's legitimate and spam requests for all 168 hours of the UTC week. Monday is weekday 1."""
    hour_of_week = weekday(utc_day("ts")) * 24 + pmod(epoch_hour("ts"), 24).cast("int")
    hourly_counts = classified.groupBy("zone_id", hour_of_week.alias("slot")).agg(
        sum_where(is_legitimate()).alias("legit"), sum_where(is_spam()).alias("spam")
    )
    weekly_profiles = hourly_counts.groupBy("zone_id").agg(
        map_from_entries(collect_list(struct("slot", struct("legit", "spam")))).alias(
            "week"
        ),
        F.sum("legit").alias("all_legit"),
    )
    slot_counts = try_element_at("week", "slot")
    return weekly_profiles.withColumn(
        "slot", explode(sequence(lit(0), lit(WEEK_HOURS - 1)))
    ).select(
        "zone_id",
        (floor(col("slot") / 24) + 1).cast("int").alias("weekday"),
        (col("slot") % 24).alias("hour"),
        zeroifnull(slot_counts["legit"]).alias("legit_requests"),
        zeroifnull(slot_counts["spam"]).alias("spam_requests"),
        try_divide(zeroifnull(slot_counts["legit"]), "all_legit").alias("legit_share"),
    )


def traffic_spikes(
    classified: DataFrame,
    baseline_days: int = 28,
    min_requests: int = 50,
    min_ratio: float = 5,
) -> DataFrame:
    """Find days above ``min_ratio`` times the median of the preceding ``baseline_days``, with each day's top path.

    Missing days count as 0, and a zone's first ``baseline_days`` are never flagged.
    """
    daily_totals = (
        classified.groupBy("zone_id", "category", utc_day("ts").alias("d"), "path")
        .agg(F.sum("est_requests").alias("requests"))
        .groupBy("zone_id", "category", "d")
        .agg(
            F.sum("requests").alias("requests"),
            most_requested("path").alias("top_path"),
            F.max("requests").alias("top_requests"),
        )
    )
    window = (
        Window.partitionBy("zone_id", "category")
        .orderBy(unix_date("d"))
        .rangeBetween(-baseline_days, -1)
    )
    zero_padding = array_repeat(
        lit(0).cast("bigint"), baseline_days - array_size("history")
    )
    return (
        daily_totals.withColumn(
            "age", date_diff("d", F.min("d").over(Window.partitionBy("zone_id")))
        )
        .withColumn("history", collect_list("requests").over(window))
        .filter((col("age") >= baseline_days) & (col("requests") >= min_requests))
        .withColumn("baseline", array_median(concat("history", zero_padding)))
        .filter(col("requests") > min_ratio * col("baseline"))
        .select(
            "zone_id",
            "category",
            "d",
            "requests",
            "baseline",
            "top_path",
            "top_requests",
        )
    )
