"""Deduplicate a streaming request log, however late the duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from edgetally.functions.times import MINUTE_MICROS
from edgetally.sources.table import Layout, Table
from edgetally.streaming.runner import (
    MicroBatch,
    BatchTransform,
    Sink,
    start_job,
    materialize_batch,
)

_DEDUP_STATE_SCHEMA = "request_id bigint, zone_id bigint, ts timestamp, batch_id bigint"


def start_log_job(
    log: DataFrame,
    transform: BatchTransform,
    sink: Sink,
    location: str,
    every: str | None,
    layout: Layout,
    metrics: Sequence[Column] = (),
) -> StreamingQuery:
    """Like ``start_job``, but pass each request to the sink only in the first batch that contains it.

    Seen ids are retained indefinitely in a table partitioned like ``layout``. Duplicates match on every column, so a
    batch is only checked against its own partitions and minutes. ``transform`` must preserve the id, zone and time.
    """
    seen_table = Table.open_or_create(
        log.sparkSession,
        f"{location}/seen",
        _DEDUP_STATE_SCHEMA,
        Layout(layout.partition_by, ("ts",)),
    )
    minute = floor(unix_micros("ts") / MINUTE_MICROS).alias("minute")

    def deduplicate_and_write(batch: MicroBatch) -> None:
        if batch_partitions := seen_table.partitions_of(batch.rows):
            seen_ids = (
                seen_table.read(batch_partitions)
                .filter(col("batch_id") < batch.id)
                .select("request_id", minute)
            )
            batch_minutes = batch.scratch.materialize(
                batch.rows.select(minute).distinct()
            )
            new_requests = batch.rows.join(
                seen_ids.join(batch_minutes, "minute", "left_semi"),
                "request_id",
                "left_anti",
            )
            batch = materialize_batch(batch.id, new_requests, batch.scratch, metrics)
        if not batch.is_in(seen_table):
            seen_table.write(
                batch.rows.withColumn("batch_id", lit(batch.id)), batch_id=batch.id
            )
        sink(batch)

    return start_job(
        log,
        lambda df: transform(df).distinct(),
        deduplicate_and_write,
        location,
        every,
        metrics,
    )
