"""Incrementally load collector runs into an archive as they land.

A run may span any number of batches. The ``waiting`` table buffers the chunks of incomplete runs, and ``settled``
records the chunk keys of completed runs so that a late duplicate is not buffered again. Both are archive side tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from edgetally.functions.categories import DEFAULT_RULES
from edgetally.jobs.collect import load_chunks, log_runs
from edgetally.jobs.views import publish_views
from edgetally.operators.audits import get_complete_runs, validate_runs
from edgetally.operators.chunks import CHUNK_KEY, parse_responses
from edgetally.operators.rules import Rules
from edgetally.operators.skew import spread
from edgetally.schemas import FACTS_SCHEMA
from edgetally.sources.archive import DAILY, get_collected_metrics, open_side_table
from edgetally.sources.table import Layout, Table, by_day
from edgetally.streaming.runner import MicroBatch, start_job

_SETTLED_SCHEMA = "zone_id bigint, run_seq bigint, ts timestamp, batch_id bigint"
_WAITING_LAYOUT = Layout(by_day("landed_at"))


def start_ingest(
    landed: DataFrame,
    location: str,
    every: str | None = None,
    layout: Layout = DAILY,
    rules: Rules = DEFAULT_RULES,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Load each run into the archive at ``location`` once all its chunks have arrived and it passes validation.

    Fact rows carry the ``run_seq`` that took precedence for their hour. Rejected runs go to the run log and do not
    block others. Report views are refreshed after every batch and use the current time unless ``as_of`` is given.
    """
    spark = landed.sparkSession

    def open_archive() -> Table:
        return Table.open_or_create(
            spark, location, f"{FACTS_SCHEMA}, run_seq bigint", layout
        )

    def refresh_views(archive: Table) -> None:
        publish_views(archive.scan(), as_of, rules)

    def parse_batch(responses: DataFrame) -> DataFrame:
        # Shuffling response bodies only pays off when the batch has too few files to use all cores.
        needs_repartition = (
            responses.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
        )
        return parse_responses(
            spread(responses) if needs_repartition else responses,
            get_collected_metrics(open_archive()),
        )

    def process_batch(batch: MicroBatch) -> None:
        # Reopen the archive for every batch, since a repair or migration may have run in between.
        archive = open_archive()
        _load_finished_runs(archive, batch)
        refresh_views(archive)

    refresh_views(open_archive())
    return start_job(landed, parse_batch, process_batch, location, every)


def _load_finished_runs(archive: Table, batch: MicroBatch) -> None:
    """Load completed runs. Every step is idempotent, and ``waiting`` is written last to mark the batch as done."""
    waiting_table = Table.open_or_create(
        archive.spark, f"{archive.location}/waiting", batch.rows.schema, _WAITING_LAYOUT
    )
    settled_table = open_side_table(archive, "settled", _SETTLED_SCHEMA)
    if batch.is_in(waiting_table):
        return
    if waiting_table.schema != batch.rows.schema.toNullable():
        waiting_table.widen(batch.rows.schema)
    # Only reprocess days with a run that appears in this batch, so abandoned runs are not rewritten indefinitely.
    affected_partitions = waiting_table.partitions_of(
        waiting_table.read().join(batch.rows, "run_seq", "left_semi")
    )
    received_chunks = batch.rows.unionByName(
        waiting_table.read(affected_partitions)
    ).dropDuplicates(CHUNK_KEY)
    chunks = batch.scratch.materialize(
        received_chunks.join(
            _read_previously_settled(batch, settled_table), CHUNK_KEY, "left_anti"
        )
    )
    complete_runs = batch.scratch.materialize(get_complete_runs(chunks))
    ready_chunks = chunks.join(complete_runs, "run_seq", "left_semi")

    log_runs(archive, validate_runs(ready_chunks))
    load_chunks(archive, ready_chunks)
    settled_table.write(
        ready_chunks.withColumns({"ts": col("chunk_since"), "batch_id": lit(batch.id)})
    )
    waiting_table.write(
        chunks.join(complete_runs, "run_seq", "left_anti"),
        replacing=affected_partitions,
        batch_id=batch.id,
    )


def _read_previously_settled(batch: MicroBatch, settled_table: Table) -> DataFrame:
    batch_partitions = settled_table.partitions_of(
        batch.rows.withColumnRenamed("chunk_since", "ts")
    )
    return (
        settled_table.read(batch_partitions)
        .filter(col("batch_id") < batch.id)
        .withColumnRenamed("ts", "chunk_since")
    )
