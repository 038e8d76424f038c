"""Roll up individual sampled requests into hourly fact rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, lit, zeroifnull

from edgetally.functions.numbers import exact_weight
from edgetally.functions.times import hour_start, to_timestamp_column
from edgetally.operators.ranking import share_of_total
from edgetally.schemas import FACT_COLUMNS, FACT_KEY

SUM_COLUMNS = ["count", "weight", "bytes"]


def unique_requests(request_log: DataFrame, *columns: str) -> DataFrame:
    """Return distinct requests with ``request_id`` and the given columns, or all columns if none are given.

    Duplicates are identical in every column. Comparing whole rows keeps this a hash aggregate, so each task
    deduplicates its own partition before the shuffle.
    """
    return (
        request_log.select("request_id", *columns) if columns else request_log
    ).distinct()


def fill_unknowns(requests: DataFrame) -> DataFrame:
    """Replace null paths and countries with empty strings to match the archive."""
    return requests.fillna("", ["path", "country"])


def to_additive_measures(requests: DataFrame) -> DataFrame:
    """Map each request to its fact key and additive measures: a count of one, its exact weight and its bytes."""
    columns = {
        "ts": hour_start("ts"),
        "count": lit(1).cast("bigint"),
        "weight": exact_weight(col("sample_interval")),
        "bytes": zeroifnull("bytes"),
    }
    return fill_unknowns(requests).withColumns(columns).select(*FACT_KEY, *SUM_COLUMNS)


def sum_by_fact_key(measures: DataFrame) -> DataFrame:
    """Sum the measures per fact key. Unlike fact rows, these partial aggregates can be updated incrementally."""
    return measures.groupBy(FACT_KEY).agg(
        *(F.sum(column).alias(column) for column in SUM_COLUMNS)
    )


def with_estimates(sums: DataFrame) -> DataFrame:
    """Add the mean sample interval and the request estimate, which is rounded half to even once per row."""
    return sums.withColumns(
        {
            "sample_interval": col("weight").cast("double") / col("count"),
            "est_requests": bround("weight").cast("bigint"),
        }
    )


def rollup_hourly(request_log: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate requests with a non-null status into fact rows for the hours that are complete at ``as_of``."""
    eligible = request_log.filter(
        col("status").isNotNull() & (col("ts") < hour_start(to_timestamp_column(as_of)))
    )
    requests = unique_requests(eligible, *FACT_KEY, "sample_interval", "bytes")
    return with_estimates(sum_by_fact_key(to_additive_measures(requests))).select(
        FACT_COLUMNS
    )


def filter_missing_status(request_log: DataFrame) -> DataFrame:
    """Return distinct requests with a null status, which cannot be rolled up because status is part of the fact key."""
    return unique_requests(request_log.filter(col("status").isNull()))


def compute_category_shares(classified: DataFrame) -> DataFrame:
    """Compute each zone's sampled hits, estimated requests and percentage per category over all the given facts."""
    totals = classified.groupBy("zone_id", "category").agg(
        F.sum("count").alias("hits"), F.sum("est_requests").alias("requests")
    )
    return totals.withColumn("pct", share_of_total(["zone_id"]))
