"""Tables derived from the log, the archive or probes, materialized to avoid recomputation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from edgetally.functions.times import day_start, utc_day
from edgetally.operators.periods import filter_to_slot_range
from edgetally.operators.probes import get_latest_totals, parse_totals_records
from edgetally.operators.reports import compute_daily_split
from edgetally.operators.rollup import rollup_hourly, filter_missing_status
from edgetally.sources.archive import DAILY, import_facts
from edgetally.sources.scratch import ScratchFolder
from edgetally.sources.table import Layout, Table, by_month, overwrite_table

QUARANTINE_DIR = "set_aside"
"""The table under a job's location that holds its rejected rows."""

ZONE_DAY_KEY = ["zone_id", "d"]
DAILY_TABLE_LAYOUT = Layout({"month": "trunc(d, 'month')"}, ZONE_DAY_KEY)

_TOTALS_LAYOUT = Layout(by_month("ts"), ("zone_id", "ts"))


def archive_log(
    log: DataFrame, location: str, as_of: datetime, layout: Layout = DAILY
) -> Table:
    """Roll up a request log's complete hours into an archive. Requests without a status are quarantined."""
    overwrite_table(filter_missing_status(log), f"{location}/{QUARANTINE_DIR}")
    return import_facts(rollup_hourly(log, as_of), location, layout)


def build_daily_table(classified: DataFrame, location: str) -> Table:
    """Materialize ``compute_daily_split`` for all history. ``refreshed`` flags days updated after this build."""
    overwrite_table(
        compute_daily_split(classified).withColumn("refreshed", lit(False)),
        location,
        DAILY_TABLE_LAYOUT,
    )
    return Table.open(classified.sparkSession, location)


def refresh_daily_table(
    daily_table: Table, classified: DataFrame, loaded_hours: DataFrame
) -> None:
    """Incrementally refresh the zone-days affected by ``loaded_hours``, using the archive after that load.

    Days that no longer have any rows are deleted.
    """
    with ScratchFolder(daily_table.spark) as scratch:
        affected_days = scratch.materialize(
            loaded_hours.select("zone_id", utc_day("ts").alias("d")).distinct()
        )
        pruned_df = filter_to_slot_range(
            classified, affected_days.select(day_start("d").alias("ts")), slot_hours=24
        )
        updates_df = compute_daily_split(pruned_df).join(
            affected_days, ZONE_DAY_KEY, "left_semi"
        )
        daily_table.replace(
            affected_days, updates_df.withColumn("refreshed", lit(True))
        )


def merge_hourly_totals(probes: DataFrame, location: str) -> Table:
    """Upsert the unsampled totals in the probes, with their country and status lists, by zone and hour.

    Existing records keep their ``probe_id`` when deduplicated against new ones, so load order doesn't matter.
    Groups without a timestamp are quarantined.
    """
    spark = probes.sparkSession
    with ScratchFolder(spark) as scratch:
        records = scratch.materialize(parse_totals_records(probes))
        valid_df = records.filter(col("ts").isNotNull())
        missing_ts_df = records.filter(col("ts").isNull())
        quarantine_table = Table.open_or_create(
            spark, f"{location}/{QUARANTINE_DIR}", records.schema
        )
        quarantine_table.upsert(missing_ts_df, ["probe_id", "group_no"])
        totals_table = Table.open_or_create(
            spark, location, records.schema, _TOTALS_LAYOUT
        )
        partitions = totals_table.partitions_of(valid_df)
        totals_table.write(
            get_latest_totals(totals_table.read(partitions).unionByName(valid_df)),
            replacing=partitions,
        )
    return totals_table
