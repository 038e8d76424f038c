"""Archive maintenance plans: gap detection, backfills, repairs, migrations and compaction."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from edgetally.jobs import collect, compaction, derived, imports, migrations
from edgetally.operators import coverage, loading, rollup
from edgetally.operators.constraints import count_violations
from edgetally.operators.periods import within
from edgetally.operators.reports import classify
from edgetally.operators.totals import compute_control_totals
from edgetally.plans.inputs import (
    copy_archive,
    as_of,
    read_chunks,
    read_classified_facts,
    load_current_rules,
    facts,
    get_feed_layout,
    landed_responses,
    request_log,
    materialize_chunks,
    zones,
)
from edgetally.sources import archive
from edgetally.sources.inputs import locate_input, read_input
from edgetally.sources.scratch import ScratchFolder, materialize

logger = logging.getLogger(__name__)

REPAIR_SINCE = datetime(2024, 1, 20, 6, tzinfo=UTC)
REPAIR_UNTIL = datetime(2024, 1, 23, 18, tzinfo=UTC)


def _load_hour_winners(spark: SparkSession, folder: str) -> DataFrame:
    return loading.select_hour_winners(read_chunks(spark, folder))


def audit_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Count archive rows per zone with nulls, duplicate keys or non-hour-aligned timestamps. All should be 0."""
    return count_violations(facts(spark, folder), by=["zone_id"])


def archive_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each zone's ranges of missing hours and how much of each range can still be fetched."""
    return coverage.archive_gaps(facts(spark, folder), as_of(spark))


def plan_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Plan requests for all uncollected hours still within the service's retention period."""
    return coverage.plan_backfill(
        zones(spark, folder),
        facts(spark, folder),
        _load_hour_winners(spark, folder),
        as_of(spark),
    )


def plan_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Plan one-hour requests to recover data missing from responses truncated at the group limit."""
    return coverage.plan_refetch(_load_hour_winners(spark, folder), as_of(spark))


def collector_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find each zone's outages (consecutive failed collector runs) and when they ended."""
    return coverage.collector_outages(
        read_input(spark, folder, "collector_runs"), read_chunks(spark, folder)
    )


def missed_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Find when each zone's hourly collector did not start and how many hours of data were lost."""
    return coverage.find_missed_starts(
        read_input(spark, folder, "collector_runs"), as_of(spark)
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the delay, in hours, before each zone's requests reach analytics."""
    return coverage.late_arrivals(request_log(spark, folder))


def rollup_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new archive from an hourly rollup of the request log."""
    log_df = request_log(spark, folder)
    layout = get_feed_layout(spark, folder, "request_log")
    return derived.archive_log(
        log_df, ScratchFolder(spark) / "archive", as_of(spark), layout
    ).read()


def log_to_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's blog, site and spam shares directly from the request log."""
    hourly_df = rollup.rollup_hourly(request_log(spark, folder), as_of(spark))
    return rollup.compute_category_shares(
        classify(hourly_df, load_current_rules(spark, folder))
    )


def replace_window(
    spark: SparkSession,
    folder: str,
    since: datetime = REPAIR_SINCE,
    until: datetime = REPAIR_UNTIL,
) -> DataFrame:
    """Overwrite one time window in a copy of the archive with rows rebuilt from the request log."""
    batch_df = rollup.rollup_hourly(
        within(request_log(spark, folder), since, until), as_of(spark)
    )
    return archive.replace_window(
        batch_df, copy_archive(spark, folder).location, since, until
    ).read()


def refresh_daily_split(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily table, then incrementally refresh only the days affected by the landed runs."""
    daily_table = derived.build_daily_table(
        read_classified_facts(spark, folder), ScratchFolder(spark) / "daily"
    )
    chunks_df = materialize_chunks(spark, folder)
    hour_winners_df = materialize(loading.select_hour_winners(chunks_df))
    updated_facts_df = loading.preview_load(
        facts(spark, folder), chunks_df, hour_winners_df
    )
    derived.refresh_daily_table(
        daily_table,
        classify(updated_facts_df, load_current_rules(spark, folder)),
        hour_winners_df,
    )
    return daily_table.read()


def migrate_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the default schema migrations, which add metric columns, to a copy of the archive."""
    archive_table = copy_archive(spark, folder)
    migrations.migrate(archive_table)
    return archive_table.read()


def import_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing hours in a copy of the archive from the unvalidated ``imported_hourly`` input."""
    source_location, file_format = locate_input(spark, folder, "imported_hourly")
    return imports.import_missing_hours(
        spark, source_location, copy_archive(spark, folder).location, file_format
    ).read()


def compact_archive(spark: SparkSession, folder: str, loads: int = 2) -> DataFrame:
    """Load the landed runs into a copy of the archive in batches, compact it, and return its control totals."""
    scratch = ScratchFolder(spark)
    archive_table = copy_archive(spark, folder, scratch)
    landed_df = landed_responses(spark, folder)
    for batch_index in range(loads):
        collect.load_landed(
            archive_table,
            landed_df.filter(pmod(F.hash("run_seq"), lit(loads)) == batch_index),
        )
    logger.info(
        "%s",
        compaction.compact(
            spark, archive_table.location, as_of(spark).date(), expire=scratch.discard
        ),
    )
    return compute_control_totals(archive.read_archive(spark, archive_table.location))
