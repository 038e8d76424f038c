"""Roll up a streaming request log into an archive, appending each hour once it is final.

An hour is final when the latest valid request is ``LATENESS_HOURS`` past its end. A watermarked aggregation closes
hours the same way, but silently drops a valid request if its file arrives out of order. Here open hours are
buffered in a table, and out-of-order requests are merged into the already published hour instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when
from pyspark.sql.streaming import StreamingQuery

from edgetally.functions.numbers import EXACT_WEIGHT_TYPE
from edgetally.functions.times import HOUR_SECONDS, epoch_hour, hour_start, add_hours
from edgetally.jobs.derived import QUARANTINE_DIR
from edgetally.limits import LATENESS_HOURS
from edgetally.operators.rollup import (
    SUM_COLUMNS,
    sum_by_fact_key,
    to_additive_measures,
    with_estimates,
)
from edgetally.schemas import FACT_KEY, FACTS_SCHEMA
from edgetally.sources.archive import DAILY
from edgetally.sources.table import Layout, Table, by_month
from edgetally.streaming.requests import start_log_job
from edgetally.streaming.runner import MicroBatch


def start_hourly_rollup(
    log: DataFrame, location: str, every: str | None = None, layout: Layout = DAILY
) -> StreamingQuery:
    """Maintain an archive of finalized hours at ``location``. Rejected requests are quarantined with a ``reason``.

    In addition to the standard columns, each fact row stores its exact ``weight`` to support incremental updates.
    """
    spark = log.sparkSession
    requests = _with_quarantine_reason(log)
    quarantine_table = Table.open_or_create(
        spark,
        f"{location}/{QUARANTINE_DIR}",
        requests.schema,
        Layout(by_month("received_at")),
    )
    facts_table = Table.open_or_create(
        spark, location, f"{FACTS_SCHEMA}, weight {EXACT_WEIGHT_TYPE}", layout
    )
    open_hours_table = Table.open_or_create(
        spark, f"{location}/open_hours", to_additive_measures(requests).schema
    )

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(quarantine_table):
            quarantine_table.write(
                batch.rows.filter(col("reason").isNotNull()), batch_id=batch.id
            )
        if not batch.is_in(open_hours_table):
            _finalize_hours(batch, open_hours_table, facts_table)

    valid_request_hour = when(col("reason").isNull(), epoch_hour("ts"))
    hour_bounds = [
        F.min(valid_request_hour).alias("oldest"),
        F.max(valid_request_hour).alias("newest"),
    ]
    return start_log_job(
        log,
        _with_quarantine_reason,
        process_batch,
        location,
        every,
        layout,
        hour_bounds,
    )


def _with_quarantine_reason(requests: DataFrame) -> DataFrame:
    is_too_late = col("received_at") >= add_hours(hour_start("ts"), 1 + LATENESS_HOURS)
    return requests.withColumn(
        "reason",
        when(col("status").isNull(), "no_status").when(is_too_late, "too_late"),
    )


def _finalize_hours(
    batch: MicroBatch, open_hours_table: Table, facts_table: Table
) -> None:
    """Publish final hours. Open hours are written last, so a replay sees the same state as the first attempt."""
    valid_requests = batch.rows.filter(col("reason").isNull())
    min_hour = batch.measured["oldest"]
    max_hour = batch.measured["newest"]
    if max_hour is None:
        return
    prev_watermark = open_hours_table.properties.get(
        "open_from", min(min_hour, max_hour - LATENESS_HOURS)
    )
    watermark = max(prev_watermark, max_hour - LATENESS_HOURS)
    buffered = open_hours_table.read()
    is_final = _is_before(watermark)

    def union_measures(hour_filter: Column) -> DataFrame:
        return buffered.filter(hour_filter).unionByName(
            to_additive_measures(valid_requests.filter(hour_filter))
        )

    if not batch.is_in(facts_table):
        restated_partitions = (
            facts_table.partitions_of(valid_requests.filter(_is_before(prev_watermark)))
            if min_hour < prev_watermark
            else set()
        )
        published = facts_table.read(restated_partitions).select(
            *FACT_KEY, *SUM_COLUMNS
        )
        finalized = with_estimates(
            sum_by_fact_key(union_measures(is_final).unionByName(published))
        )
        facts_table.write(finalized, replacing=restated_partitions, batch_id=batch.id)
    open_hours_table.overwrite(
        sum_by_fact_key(union_measures(~is_final)),
        batch_id=batch.id,
        open_from=watermark,
    )


def _is_before(hour: int) -> Column:
    """Check if ``ts`` precedes ``hour``. Unlike an ``epoch_hour`` filter, this is pushed down to skip data pages."""
    return col("ts") < timestamp_seconds(lit(hour * HOUR_SECONDS))
