"""Measure the accuracy of sampling-corrected estimates and downsample the request log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from edgetally.functions.numbers import correct_for_sampling, sum_where, sample_weight
from edgetally.functions.times import utc_day
from edgetally.operators.periods import filter_recent, filter_to_slot_range
from edgetally.operators.rollup import unique_requests
from edgetally.schemas import FACT_KEY, ZONE_HOUR_KEY
from edgetally.sources.scratch import materialize

Z_95 = 1.96
ROWS_PER_ZONE_DAY = 50

BUSIEST_DAYS = 100_000
"""Number of zone-days whose downsampling factors are broadcast (a few megabytes)."""


def _recomputed_estimate() -> Column:
    return correct_for_sampling(col("count"), col("sample_interval"))


def with_recomputed_estimates(facts: DataFrame) -> DataFrame:
    """Recompute ``est_requests`` from ``count`` and ``sample_interval``, leaving other columns unchanged."""
    return facts.withColumn("est_requests", _recomputed_estimate())


def find_stale_estimates(facts: DataFrame) -> DataFrame:
    """Return the rows that ``with_recomputed_estimates`` would change, with their old and new estimates."""
    return facts.filter(col("est_requests") != _recomputed_estimate()).select(
        *FACT_KEY,
        "count",
        "sample_interval",
        col("est_requests").alias("old_estimate"),
        _recomputed_estimate().alias("new_estimate"),
    )


def sampling_activity(facts: DataFrame) -> DataFrame:
    """Count sampled rows, hours and requests per zone and day, with the maximum and effective sample intervals."""
    is_sampled = col("sample_interval") > 1
    # Track each day's sampled hours in a bitmask to avoid the extra shuffle of a distinct count.
    hour_bit = expr("shiftleft(1, int(pmod(unix_seconds(ts), 86400) div 3600))")
    daily_stats = facts.groupBy("zone_id", utc_day("ts").alias("d")).agg(
        count("*").alias("row_count"),
        count_if(is_sampled).alias("sampled_rows"),
        bit_count(bit_or(when(is_sampled, hour_bit).otherwise(0)))
        .cast("bigint")
        .alias("sampled_hours"),
        F.sum("count").alias("hits"),
        F.sum("est_requests").alias("requests"),
        sum_where(is_sampled).alias("sampled_requests"),
        F.max("sample_interval").alias("max_interval"),
    )
    return daily_stats.withColumn("effective_interval", try_divide("requests", "hits"))


def estimate_confidence(
    classified: DataFrame, as_of: datetime, z_score: float = Z_95
) -> DataFrame:
    """Compute confidence intervals for recent request totals per zone and category.

    A hit sampled with probability ``1 / s`` adds ``s * (s - 1)`` to the variance of the estimated total.
    """
    interval = greatest("sample_interval", lit(1.0))
    totals = (
        filter_recent(classified, as_of)
        .groupBy("zone_id", "category")
        .agg(
            F.sum("count").alias("hits"),
            F.sum("est_requests").alias("requests"),
            sqrt(F.sum(col("count") * interval * (interval - 1))).alias("std_error"),
        )
    )
    margin = z_score * col("std_error")
    return totals.withColumns(
        {
            "low": greatest(col("requests") - margin, lit(0.0)),
            "high": col("requests") + margin,
        }
    )


def reconcile_totals(facts: DataFrame, totals: DataFrame) -> DataFrame:
    """Compare estimates with the unsampled ``totals`` per zone and day, using only hours that have a total."""
    actuals = totals.filter(col("requests").isNotNull()).select(
        *ZONE_HOUR_KEY, "requests"
    )
    estimates = (
        filter_to_slot_range(facts, actuals)
        .groupBy(ZONE_HOUR_KEY)
        .agg(F.sum("est_requests").alias("estimate"))
    )
    estimate = zeroifnull("estimate")
    return (
        actuals.join(estimates, ZONE_HOUR_KEY, "left")
        .groupBy("zone_id", utc_day("ts").alias("d"))
        .agg(
            count("*").alias("hours"),
            count_if(col("estimate").isNull()).alias("missing_hours"),
            F.sum("requests").alias("exact_requests"),
            F.sum(estimate).alias("est_requests"),
            F.sum(F.abs(estimate - col("requests"))).alias("abs_error"),
        )
        .withColumn("ratio", try_divide("est_requests", "exact_requests"))
    )


def resample_log(
    log: DataFrame,
    rows_per_day: int = ROWS_PER_ZONE_DAY,
    busiest_days: int = BUSIEST_DAYS,
) -> DataFrame:
    """Downsample each zone-day to about ``rows_per_day`` requests, scaling sample intervals to keep sums unbiased.

    Sampling uses a hash of the request ID, so it is deterministic and the output can be deduplicated after
    filtering. The hash also includes the previous interval, so resampling a downsampled log is an independent draw.

    The top ``busiest_days`` zone-days are pre-filtered with a broadcast join, so only low-volume days reach the
    join with the full factor table unfiltered.
    """
    log_df = log.withColumn("day", utc_day("ts"))
    keys = ["zone_id", "day"]
    factor = ceil(count("*") / rows_per_day).alias("factor")
    factors = materialize(unique_requests(log_df, *keys).groupBy(keys).agg(factor))
    top_factors = broadcast(factors.orderBy(desc("factor")).limit(busiest_days))
    weight = sample_weight(col("sample_interval"))
    is_sampled = pmod(xxhash64("request_id", weight), "factor") == 0
    candidates = (
        log_df.join(top_factors, keys, "left")
        .filter(col("factor").isNull() | is_sampled)
        .drop("factor")
    )
    return (
        candidates.join(factors, keys)
        .filter(is_sampled)
        .select(
            "request_id",
            *FACT_KEY,
            "bytes",
            "factor",
            (weight * col("factor")).alias("sample_interval"),
        )
        .distinct()
    )
