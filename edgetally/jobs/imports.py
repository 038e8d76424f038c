"""Backfill the archive's missing hours from a second, unvalidated archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when, zeroifnull

from edgetally.functions.numbers import correct_for_sampling, sample_weight
from edgetally.functions.times import is_whole_hour
from edgetally.operators.rollup import fill_unknowns
from edgetally.operators.skew import skew_join_aggregate
from edgetally.schemas import FACT_KEY, IMPORTED_FACTS_SCHEMA, ZONE_HOUR_KEY
from edgetally.sources.archive import append_facts, open_archive, open_side_table
from edgetally.sources.files import Folder
from edgetally.sources.inputs import read_files
from edgetally.sources.scratch import ScratchFolder
from edgetally.sources.table import Layout, Table, by_hash

_QUARANTINE_TABLE = "import_set_aside"
_QUARANTINE_LAYOUT = Layout(by_hash("origin", 64))


def import_missing_hours(
    spark: SparkSession, origin: str, location: str, file_format: str = "parquet"
) -> Table:
    """Import rows from ``origin`` for the zone-hours that are missing from the archive at ``location``.

    Nulls are filled where a default exists, and rows are deduplicated by key, keeping the highest ``row_id``. Rejected
    rows are quarantined unchanged with a reason (see ``read_quarantined_rows``). The origin is never modified.

    Rows are appended atomically as the last step, so an interrupted import is safe to retry.
    """
    source_df = read_files(spark, origin, IMPORTED_FACTS_SCHEMA, file_format)
    archive = open_archive(spark, location)
    origin_uri = lit(Folder(spark, origin).uri)
    imported_hours = open_side_table(
        archive, "imported_hours", "zone_id bigint, ts timestamp, origin string"
    )
    schema = f"origin string, reason string, {IMPORTED_FACTS_SCHEMA}"
    quarantine_table = Table.open_or_create(
        spark, f"{location}/{_QUARANTINE_TABLE}", schema, _QUARANTINE_LAYOUT
    )
    valid_df = _fill_defaults(source_df.filter(_rejection_reason().isNull()))

    with ScratchFolder(spark) as scratch:
        latest_per_key = valid_df.groupBy(FACT_KEY).agg(F.max("row_id").alias("row_id"))
        latest_ids = scratch.materialize(
            latest_per_key.select(*ZONE_HOUR_KEY, "row_id")
        )
        stored_hours = archive.read(archive.partitions_of(latest_ids)).select(
            *ZONE_HOUR_KEY, lit(True).alias("is_stored")
        )
        # Hours backfilled by an earlier import from the same origin do not count as conflicts.
        same_origin_hours = imported_hours.read(
            imported_hours.partitions_of(latest_ids)
        ).filter(col("origin") == origin_uri)
        candidates = skew_join_aggregate(
            latest_ids, stored_hours.distinct(), ZONE_HOUR_KEY, "left"
        ).join(same_origin_hours, ZONE_HOUR_KEY, "left")
        candidates = scratch.materialize(candidates.fillna(False, "is_stored"))
        not_yet_imported = col("origin").isNull()
        to_insert = candidates.filter(~col("is_stored"))

        conflict_flags = candidates.select(
            "row_id", (col("is_stored") & not_yet_imported).alias("has_lost_hour")
        )
        conflict_reason = when(isnull("has_lost_hour"), "later_row").when(
            col("has_lost_hour"), "hour_in_archive"
        )
        rejected_df = source_df.join(conflict_flags, "row_id", "left").withColumn(
            "reason", coalesce(_rejection_reason(), conflict_reason)
        )
        rejected_df = (
            rejected_df.filter(col("reason").isNotNull())
            .withColumn("origin", origin_uri)
            .to(quarantine_table.schema)
        )
        quarantine_table.replace(
            spark.range(1).select(origin_uri.alias("origin")), rejected_df
        )
        imported_hours.write(
            to_insert.filter(not_yet_imported)
            .select(ZONE_HOUR_KEY)
            .distinct()
            .withColumn("origin", origin_uri)
        )
        append_facts(archive, valid_df.join(to_insert, "row_id", "left_semi"))
    return archive


def read_quarantined_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read the rows rejected by imports, with their ``origin`` and ``reason``.

    A row is either invalid (no_time, no_status, no_count, off_the_hour) or superseded (later_row, hour_in_archive).
    """
    return Table.open(spark, f"{location}/{_QUARANTINE_TABLE}").read()


def _rejection_reason() -> Column:
    return (
        when(isnull("ts"), "no_time")
        .when(isnull("status"), "no_status")
        .when(isnull("count"), "no_count")
        .when(~is_whole_hour("ts"), "off_the_hour")
    )


def _fill_defaults(df: DataFrame) -> DataFrame:
    """Fill missing values with defaults. An existing estimate is kept even if it differs from count times interval."""
    interval = col("sample_interval")
    estimate = coalesce("est_requests", correct_for_sampling(col("count"), interval))
    defaults = {
        "bytes": zeroifnull("bytes"),
        "sample_interval": sample_weight(interval),
        "est_requests": estimate,
    }
    return fill_unknowns(df).withColumns(defaults)
