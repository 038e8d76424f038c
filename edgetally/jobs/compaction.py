"""Compact the small files that hourly loads leave in completed days, to keep archive reads fast."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod

from edgetally.schemas import FACT_KEY
from edgetally.sources.archive import get_partition_bounds
from edgetally.sources.files import Folder
from edgetally.sources.table import Table

TARGET_FILE_BYTES = 256 * 2**20


class StorageUsage(NamedTuple):
    files: int
    bytes: int


@dataclass(frozen=True)
class CompactionReport:
    """Storage usage before and after compaction, including superseded files, and the folders pending deletion."""

    merged_partitions: int
    before: StorageUsage
    after: StorageUsage
    expirable: list[str]

    def __str__(self) -> str:
        sizes = (
            f"{usage.files} files with {usage.bytes} bytes"
            for usage in (self.before, self.after)
        )
        heading = (
            f"{self.merged_partitions} partitions merged; {' became '.join(sizes)}"
        )
        return "\n".join(
            [
                f"{heading}; {len(self.expirable)} folders may be deleted",
                *self.expirable,
            ]
        )


def compact(
    spark: SparkSession,
    location: str,
    before: date,
    target_bytes: int = TARGET_FILE_BYTES,
    expire: Callable[[str], None] | None = None,
) -> CompactionReport:
    """Compact each partition with a UTC day before ``before`` that has more files than ``target_bytes`` requires.

    Rows are unchanged and the compacted files are committed atomically, so an interrupted run leaves the archive intact.

    The library never deletes data under a caller's location. Superseded folders for those days and orphan files from
    interrupted writes are passed to ``expire``, or listed in the report if it is not given. Delete them only after
    all readers that opened the archive earlier have finished. A concurrent load cannot end up referencing them: it
    fails on a conflict with the version published here and must be rerun.
    """
    archive = Table.open(spark, location)
    cutoff = datetime.combine(before, time(), UTC)

    def is_eligible(name: str) -> bool:
        return (
            name.endswith("/_temporary")
            or get_partition_bounds(archive, name)[0] < cutoff
        )

    def measure_partitions() -> dict[str, StorageUsage]:
        return {
            name: _measure_usage(spark, archive.folders(name))
            for name in filter(is_eligible, archive.partitions)
        }

    partition_usage = measure_partitions()
    superseded = list(filter(is_eligible, archive.superseded_folders()))
    usage_before = _sum_usage(
        [*partition_usage.values(), _measure_usage(spark, superseded)]
    )
    target_file_counts = {
        name: math.ceil(usage.bytes / target_bytes)
        for name, usage in partition_usage.items()
    }
    to_compact = {
        name: count
        for name, count in target_file_counts.items()
        if count < partition_usage[name].files
    }
    superseded += [folder for name in to_compact for folder in archive.folders(name)]
    if superseded:
        archive.write(
            _repartition_for_files(archive, to_compact),
            replacing=to_compact,
            rebalance=False,
        )
    while expire and superseded:
        expire(superseded.pop())
    return CompactionReport(
        len(to_compact),
        usage_before,
        _sum_usage([*measure_partitions().values(), _measure_usage(spark, superseded)]),
        superseded,
    )


def _repartition_for_files(archive: Table, file_counts: dict[str, int]) -> DataFrame:
    """Read the given partitions and repartition them into one task per target file."""
    df = archive.read(file_counts)
    if not file_counts:
        return df
    *task_offsets, num_tasks = accumulate(file_counts.values(), initial=0)
    task_ranges = pa.table(
        {
            "partition name": list(file_counts),
            "first task": task_offsets,
            "task count": list(file_counts.values()),
        }
    )
    keyed_df = df.withColumn("partition name", archive.layout.partition_name())
    task_id = col("first task") + pmod(F.hash(*FACT_KEY), "task count")
    joined_df = keyed_df.join(
        broadcast(archive.spark.createDataFrame(task_ranges)), "partition name"
    )
    return joined_df.repartitionById(num_tasks, task_id.cast("int"))


def _measure_usage(spark: SparkSession, locations: list[str]) -> StorageUsage:
    folders = [Folder(spark, location) for location in locations]
    return _sum_usage(
        [
            StorageUsage(folder.file_count(), folder.size_in_bytes())
            for folder in folders
        ]
    )


def _sum_usage(usages: list[StorageUsage]) -> StorageUsage:
    return StorageUsage(
        sum(usage.files for usage in usages), sum(usage.bytes for usage in usages)
    )
