"""Write a stream to stored tables, one micro-batch at a time.

A job keeps its tables and checkpoint under one location. On restart, Spark replays the unfinished micro-batch
with the same id and rows. A sink must therefore either write idempotently, or commit the batch id together with
its rows and skip batches it has already applied.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.streaming import StreamingQuery

from edgetally.sources.scratch import ScratchFolder
from edgetally.sources.table import Table


@dataclass(frozen=True)
class MicroBatch:
    """A materialized micro-batch that can be read repeatedly, with a scratch folder that is deleted afterwards."""

    id: int
    rows: DataFrame
    scratch: ScratchFolder
    measured: Mapping[str, Any]

    def is_in(self, table: Table) -> bool:
        """Return whether the table has already committed this ``batch_id`` or a later one."""
        return table.properties.get("batch_id", -1) >= self.id


BatchTransform = Callable[[DataFrame], DataFrame]
Sink = Callable[[MicroBatch], None]


def materialize_batch(
    batch_id: int, df: DataFrame, scratch: ScratchFolder, metrics: Sequence[Column]
) -> MicroBatch:
    """Materialize ``df``, observing the named aggregates in ``metrics`` in the same pass to avoid an extra scan."""
    if not metrics:
        return MicroBatch(batch_id, scratch.materialize(df), scratch, {})
    observation = Observation()
    materialized = scratch.materialize(df.observe(observation, *metrics))
    return MicroBatch(batch_id, materialized, scratch, observation.get)


def start_job(
    stream: DataFrame,
    transform: BatchTransform,
    sink: Sink,
    location: str,
    every: str | None,
    metrics: Sequence[Column] = (),
) -> StreamingQuery:
    """Start a query that passes each transformed micro-batch to the sink, with its ``metrics`` values in ``measured``.

    ``every`` is a trigger interval such as ``"5 minutes"``. Without it, the job processes the available files and stops.
    """
    spark = stream.sparkSession

    def process_batch(df: DataFrame, batch_id: int) -> None:
        with ScratchFolder(spark) as scratch:
            sink(materialize_batch(batch_id, transform(df), scratch, metrics))

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{location}/checkpoint").start()
