"""Track each zone's last successful fetch, to distinguish a site with no traffic from a collector outage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from edgetally.functions.labels import collection_status
from edgetally.functions.times import MINUTE_MICROS, to_timestamp_column, micros_between
from edgetally.operators.chunks import judge_responses
from edgetally.operators.responses import is_valid_response
from edgetally.operators.skew import skew_join_aggregate
from edgetally.sources.table import Layout, Table, by_hash
from edgetally.streaming.live_totals import BUCKETS
from edgetally.streaming.runner import MicroBatch, start_job

_STATUS_SCHEMA = (
    "zone_id bigint, last_good_at timestamp, fetched_until timestamp, failures bigint"
)
_FAILURES_SCHEMA = (
    "zone_id bigint, run_seq bigint, chunk_since timestamp, landed_at timestamp"
)


def start_collector_status(
    landed: DataFrame, location: str, every: str | None = None, buckets: int = BUCKETS
) -> StreamingQuery:
    """Maintain a table of each zone's last valid response and the number of chunks that have failed since.

    A valid response can arrive out of order, after failures that happened later. Failures since the last known
    success are therefore stored as rows rather than a counter. Updates use max and set union, so they are idempotent.
    """
    spark = landed.sparkSession
    layout = Layout(by_hash("zone_id", buckets))
    status_table = Table.open_or_create(spark, location, _STATUS_SCHEMA, layout)
    failures_table = Table.open_or_create(
        spark, f"{location}/failures", _FAILURES_SCHEMA, layout
    )

    def update_status(batch: MicroBatch) -> None:
        status_partitions = status_table.partitions_of(batch.rows)
        successes = batch.rows.select(
            "zone_id",
            when(is_valid_response(), col("landed_at")).alias("last_good_at"),
            when(is_valid_response(), col("chunk_until")).alias("fetched_until"),
        )
        zone_status = (
            successes.unionByName(status_table.read(status_partitions).drop("failures"))
            .groupBy("zone_id")
            .agg(
                F.max("last_good_at").alias("last_good_at"),
                F.max("fetched_until").alias("fetched_until"),
            )
        )
        failure_partitions = failures_table.partitions_of(batch.rows)
        failures = (
            batch.rows.filter(~is_valid_response())
            .select(failures_table.schema.names)
            .union(failures_table.read(failure_partitions))
            .distinct()
        )
        unresolved_failures = batch.scratch.materialize(
            skew_join_aggregate(failures, zone_status, "zone_id").filter(
                col("last_good_at").isNull() | (col("landed_at") > col("last_good_at"))
            )
        )
        failure_counts = unresolved_failures.groupBy("zone_id").agg(
            count("*").alias("failures")
        )
        failures_table.write(unresolved_failures, replacing=failure_partitions)
        status_table.write(
            zone_status.join(failure_counts, "zone_id", "left").fillna(0, "failures"),
            replacing=status_partitions,
        )

    return start_job(landed, judge_responses, update_status, location, every)


def read_collector_status(
    spark: SparkSession, location: str, as_of: datetime
) -> DataFrame:
    """Read the table and add each zone's ``status``, which is computed at read time because it changes with age."""
    age_minutes = (
        micros_between("last_good_at", to_timestamp_column(as_of)) / MINUTE_MICROS
    )
    return (
        Table.open(spark, location)
        .read()
        .withColumn("status", collection_status(age_minutes))
    )
