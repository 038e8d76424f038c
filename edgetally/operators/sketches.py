"""Approximate aggregations using bounded-memory sketches."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    substring_index,
    xxhash64,
)

from edgetally.functions.categories import is_spam
from edgetally.functions.times import utc_day
from edgetally.operators.ranking import rank_within_groups
from edgetally.operators.rollup import unique_requests

HLL_BITS = 14
"""HyperLogLog precision: 16,384 registers give a standard error under 1% in at most 16 KB."""

MISRA_GRIES_COUNTERS = 10_000
"""Counters per summary. A heavy hitter is undercounted by at most the total requests divided by this value."""

QUANTILE_ACCURACY = 10_000
"""Approximate quantiles have a relative rank error of at most ``1 / QUANTILE_ACCURACY``."""

SIZE_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def build_daily_path_sketches(classified: DataFrame, bits: int = HLL_BITS) -> DataFrame:
    """Return the request total and a mergeable HyperLogLog sketch of paths for each category and day."""
    # Hash paths first, because the sketch ignores empty strings.
    return classified.groupBy("category", utc_day("ts").alias("d")).agg(
        F.sum("est_requests").alias("requests"),
        hll_sketch_agg(xxhash64("path"), bits).alias("sketch"),
    )


def estimate_distinct_paths(sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and all-time distinct paths per category by merging the daily sketches."""
    day = col("d").cast("string")
    buckets = {"day": day, "month": substring_index(day, "-", 2), "all": lit("all")}
    entries = [
        struct(lit(name).alias("granularity"), label.alias("bucket"))
        for name, label in buckets.items()
    ]
    return (
        sketches.select("*", inline(array(*entries)))
        .groupBy("category", "granularity", "bucket")
        .agg(
            F.sum("requests").alias("requests"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("paths"),
        )
    )


def estimate_top_spam_paths(
    classified: DataFrame, limit: int = 50, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Estimate the all-time top spam paths across all zones using weighted Misra-Gries summaries.

    Each task keeps at most ``counters`` paths, and only those are shuffled. On overflow, the largest evicted count
    is subtracted from every counter, so a task's decrements sum to less than ``1 / counters`` of its requests.
    """
    if counters < limit:
        raise ValueError("there must be at least as many counters as paths to report")

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list[pa.RecordBatch] = []
        for batch in batches:
            grouped = pa.Table.from_batches([*state, batch]).group_by(
                "path", use_threads=False
            )
            totals = grouped.aggregate([("requests", "sum")]).sort_by(
                [("requests_sum", "descending")]
            )
            cutoff = totals["requests_sum"][counters] if len(totals) > counters else 0
            top = totals.slice(0, counters)
            state = pa.table(
                [top["path"], pc.subtract(top["requests_sum"], cutoff)],
                schema=batch.schema,
            ).to_batches()
        yield from state

    spam = classified.filter(is_spam()).select(
        "path", col("est_requests").alias("requests")
    )
    merged = (
        spam.mapInArrow(summarize, spam.schema)
        .groupBy("path")
        .agg(F.sum("requests").alias("requests"))
    )
    top_paths = merged.orderBy(desc("requests"), "path").limit(limit)
    return rank_within_groups(top_paths, [], "requests", ["path"]).select(
        "path", "rank", "requests"
    )


def estimate_response_size_quantiles(
    classified_log: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Return approximate response size quantiles and the maximum size per zone and category, ignoring nulls."""
    requests = unique_requests(
        classified_log.filter(col("bytes").isNotNull()), "zone_id", "category", "bytes"
    )
    size_stats = requests.groupBy("zone_id", "category").agg(
        count("*").alias("hits"),
        percentile_approx("bytes", list(SIZE_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
        F.max("bytes").alias("max_bytes"),
    )
    quantiles = [
        col("quantiles")[index].alias(name) for index, name in enumerate(SIZE_QUANTILES)
    ]
    return size_stats.select("zone_id", "category", "hits", *quantiles, "max_bytes")
