"""The archive fact table: one row per zone, hour, path, country and status, retained indefinitely."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from edgetally.functions.times import HOUR_SECONDS, as_utc
from edgetally.operators.constraints import count_violations
from edgetally.operators.periods import in_window, within
from edgetally.schemas import (
    FACT_COLUMNS,
    FACTS_SCHEMA,
    PARTITION_DAY,
    PARTITION_HOUR,
    ZONE_HOUR_KEY,
    Metric,
)
from edgetally.sources.scratch import ScratchFolder
from edgetally.sources.table import Layout, Table, by_day, by_hash, by_hour, by_month

ADDED_COLUMNS = "added_columns"
"""Table property mapping each column added by a migration to the SQL expression that populates it."""

METRICS = "metrics"
"""Table property listing the added columns that are collected from the service."""

_MIN_PARTITION_BYTES = 128 * 2**10
_MIN_HOURLY_PARTITION_BYTES = 8 * 2**20
_MAX_PARTITION_BYTES = 4 * 2**30
_MAX_BUCKETS = 64
_SORT_COLUMNS = ("zone_id", "ts", "path")
HOURLY = Layout(by_hour("ts"), _SORT_COLUMNS)
DAILY = Layout(by_day("ts"), _SORT_COLUMNS)
MONTHLY = Layout(by_month("ts"), _SORT_COLUMNS)


class BatchValidationError(ValueError):
    """Raised when a batch violates the archive's constraints. No rows are written."""


def choose_layout(size_in_bytes: int, days: int = 365) -> Layout:
    """Choose a partition layout for an archive expected to reach ``size_in_bytes`` over ``days`` days.

    Large archives are partitioned by hour so that a load rewrites only the affected hours. Smaller archives are
    partitioned by day or month to avoid small files. Very large archives are also hash-partitioned by zone so that
    backfilling one zone doesn't rewrite the data of every other zone.
    """
    bytes_per_day = size_in_bytes // days
    if bytes_per_day < _MIN_PARTITION_BYTES:
        return MONTHLY
    if bytes_per_day < 24 * _MIN_HOURLY_PARTITION_BYTES:
        return DAILY
    buckets = min(bytes_per_day // 24 // _MAX_PARTITION_BYTES, _MAX_BUCKETS)
    return (
        Layout(by_hour("ts") | by_hash("zone_id", buckets), _SORT_COLUMNS)
        if buckets > 1
        else HOURLY
    )


def open_archive(spark: SparkSession, location: str, layout: Layout = DAILY) -> Table:
    """Open the archive for writing, creating an empty one if it does not exist."""
    return Table.open_or_create(spark, location, FACTS_SCHEMA, layout)


def open_side_table(archive: Table, name: str, schema: str) -> Table:
    """Open or create an auxiliary table partitioned like the archive. Requires ``zone_id`` and ``ts`` columns."""
    layout = Layout(archive.layout.partition_by)
    return Table.open_or_create(
        archive.spark, f"{archive.location}/{name}", schema, layout
    )


def open_hour_owners(archive: Table) -> Table:
    """Open the table that records which run owns each loaded zone-hour.

    Empty hours are tracked too, so that an older run cannot overwrite them later.
    """
    schema = "zone_id bigint, ts timestamp, run_seq bigint, at_cap boolean, cut_short boolean"
    return open_side_table(archive, "owners", schema)


def open_collection_progress(archive: Table) -> Table:
    """Open the table that tracks collection progress.

    It has one row per processed landing file, plus one row per run in that file with the run's completion status.
    """
    schema = "file string, size bigint, modified timestamp, run_seq bigint, is_finished boolean"
    return Table.open_or_create(
        archive.spark,
        f"{archive.location}/progress",
        schema,
        Layout(sort_by=("run_seq",)),
    )


def get_collected_metrics(archive: Table) -> list[Metric]:
    return [Metric(*metric) for metric in archive.properties.get(METRICS, ())]


def get_partition_bounds(archive: Table, partition: str) -> tuple[datetime, datetime]:
    """Return the half-open time window a partition covers, given its name or one of its folder paths."""
    partition_values = dict(
        segment.split("=", 1) for segment in partition.split("/") if "=" in segment
    )
    day = datetime.fromisoformat(partition_values[PARTITION_DAY]).replace(tzinfo=UTC)
    if PARTITION_HOUR in archive.layout.partition_by:
        hour = day + timedelta(hours=int(partition_values[PARTITION_HOUR]))
        return hour, hour + timedelta(hours=1)
    is_monthly = (
        archive.layout.partition_by[PARTITION_DAY]
        == MONTHLY.partition_by[PARTITION_DAY]
    )
    return day.replace(day=1) if is_monthly else day, day + timedelta(days=1)


def read_archive(
    spark: SparkSession, location: str, window: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """Read the current archive snapshot for reporting.

    Partition columns are included so that the filters in ``operators.periods`` can prune partitions. If a half-open
    ``window`` is given, only rows within it are returned and non-overlapping partitions are never listed.

    Raises ``NotPublishedError`` if the archive does not exist. An empty archive is valid.
    """
    archive = Table.open(spark, location)
    if window is None:
        return archive.scan()
    since, until = map(as_utc, window)
    spans = {name: get_partition_bounds(archive, name) for name in archive.partitions}
    return within(
        archive.scan(
            [
                name
                for name, span in spans.items()
                if span[0] < until and since < span[1]
            ]
        ),
        *window,
    )


def get_archive_stats(archive: Table) -> tuple[int, datetime | None, datetime | None]:
    """Return the row count and the earliest and latest hour.

    Only the first and last date partitions are scanned; the rest are counted from their Parquet footers.
    """
    days = sorted(name.partition("/")[0] for name in archive.partitions)
    boundary_partitions = {
        name
        for name in archive.partitions
        if name.partition("/")[0] in (days[0], days[-1])
    }
    interior_df = archive.read(archive.partitions - boundary_partitions).select(
        lit(None)
    )
    timestamps_df = archive.read(boundary_partitions).select("ts").union(interior_df)
    return tuple(timestamps_df.agg(F.count("*"), F.min("ts"), F.max("ts")).first())


def import_facts(facts: DataFrame, location: str, layout: Layout = DAILY) -> Table:
    """Overwrite the archive with the given facts and reset its collection progress and hour ownership."""
    archive = open_archive(facts.sparkSession, location, layout)
    archive.write(_fill_added_columns(archive, facts), replacing=archive.partitions)
    for state_table in (open_collection_progress(archive), open_hour_owners(archive)):
        if state_table.partitions:
            state_table.overwrite(state_table.read(partitions=()))
    return archive


def import_zone(
    spark: SparkSession, export_path: str, zone_id: int, location: str
) -> Table:
    """Import one site's history from a Parquet export of facts that has no zone column.

    Timestamps without an offset are treated as UTC. The export must pass ``validate_facts`` and overwrites only the
    zone-hours for which it has rows.
    """
    facts = (
        spark.read.schema(FACTS_SCHEMA)
        .parquet(export_path)
        .withColumn("zone_id", lit(zone_id).cast("bigint"))
    )
    validate_facts(facts)
    archive = open_archive(spark, location)
    replace_hours(archive, facts.select(ZONE_HOUR_KEY).distinct(), facts)
    return archive


def append_facts(archive: Table, facts: DataFrame) -> None:
    """Append facts for zone-hours that have no rows yet, so existing data does not need to be rewritten."""
    archive.write(_fill_added_columns(archive, facts))


def replace_hours(archive: Table, zone_hours: DataFrame, facts: DataFrame) -> None:
    """Replace all rows of the given zone-hours with ``facts``."""
    archive.replace(
        zone_hours.select(ZONE_HOUR_KEY), _fill_added_columns(archive, facts)
    )


def replace_window(
    batch: DataFrame, location: str, since: datetime, until: datetime
) -> Table:
    """Replace the rows in ``[since, until)`` with the batch, across all zones. An empty batch clears the window.

    Bounds must be hour-aligned because the archive has hourly granularity. Raises ``BatchValidationError`` if the
    batch contains nulls, duplicate keys or rows outside the window.
    """
    since, until = as_utc(since), as_utc(until)
    if since >= until or any(
        bound.timestamp() % HOUR_SECONDS for bound in (since, until)
    ):
        raise ValueError(
            f"[{since}, {until}) is not a window of one or more whole hours"
        )
    spark = batch.sparkSession
    with ScratchFolder(spark) as scratch:
        batch = scratch.materialize(batch)
        validate_facts(batch, in_window(since, until))
        archive = open_archive(spark, location)
        affected_partitions = archive.partitions_of(
            within(archive.scan(), since, until)
        )
        retained_df = archive.read(affected_partitions).filter(~in_window(since, until))
        archive.write(
            retained_df.unionByName(_fill_added_columns(archive, batch)),
            replacing=affected_partitions,
        )
    return archive


def validate_facts(facts: DataFrame, time_predicate: Column | bool = True) -> None:
    """Raise ``BatchValidationError`` if the facts contain nulls, duplicate keys or invalid timestamps.

    A valid ``ts`` is hour-aligned and satisfies ``time_predicate``.
    """
    violations = count_violations(facts, time_predicate).first().asDict()
    if any(violations.values()):
        raise BatchValidationError(
            ", ".join(f"{kind}: {count}" for kind, count in violations.items() if count)
        )


def _fill_added_columns(archive: Table, facts: DataFrame) -> DataFrame:
    """Populate columns added by migrations so that loaders are unaffected by schema evolution.

    Any other extra column missing from ``facts``, such as a streaming archive's ``run_seq``, is set to null.
    """
    if missing := [name for name in FACT_COLUMNS if name not in facts.columns]:
        raise BatchValidationError(f"missing columns: {', '.join(missing)}")
    for name, sql in archive.properties.get(ADDED_COLUMNS, {}).items():
        if name not in facts.columns:
            facts = facts.withColumn(name, expr(sql))
    return facts.to(archive.schema)
