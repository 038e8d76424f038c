"""Ingestion plans: build requests from collector arguments, then fetch, validate and load the responses."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from edgetally.jobs import backfill, collect, derived, fallback
from edgetally.jobs.migrations import Migration, migrate
from edgetally.operators import audits, loading, probes, windows
from edgetally.operators.chunks import get_invalid_groups, parse_chunks, sum_chunks
from edgetally.plans.inputs import (
    copy_archive,
    read_chunks,
    facts,
    get_feed_layout,
    landed_responses,
    probe_responses,
    materialize_chunks,
    zones,
)
from edgetally.sources import landing, service
from edgetally.sources.archive import open_archive
from edgetally.sources.inputs import locate_input, read_input
from edgetally.sources.scratch import ScratchFolder, materialize
from edgetally.sources.table import Table

ENDPOINT_SETTING = "spark.edgetally.endpoint"

# Raw values from the service, before defaults are applied to ``bytes`` and ``sample_interval``.
RAW_METRICS = (
    Migration(1, "raw_bytes", "bigint", field="sum.edgeResponseBytes"),
    Migration(2, "raw_interval", "double", field="avg.sampleInterval"),
)
MIGRATED_AT = datetime(2024, 1, 30, 12, tzinfo=UTC)


def resolve_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the UTC window requested by each collector run and report whether it is valid."""
    windows_df = windows.resolve_windows(read_input(spark, folder, "collector_runs"))
    return windows_df.select("run_seq", "zone_id", "since", "until", "state")


def split_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Split each run's window into requests of at most 24 hours."""
    return windows.plan_chunks(read_input(spark, folder, "collector_runs"))


def scan_window(spark: SparkSession, folder: str) -> DataFrame:
    """Replay recorded responses for all planned chunks, land them, and return each chunk with its response."""
    planned_df = materialize(split_windows(spark, folder))
    source = landing.recorded_source(read_input(spark, folder, "landed_responses"))
    landed_df = landing.fetch_chunks(
        planned_df, source, ScratchFolder(spark) / "landing"
    )
    return landing.with_responses(planned_df.drop("chunk_total"), landed_df)


def fetch_live_window(
    spark: SparkSession, folder: str, transport: service.Transport | None = None
) -> DataFrame:
    """Send the planned requests to the service, land the responses, and return a verdict per request.

    Requests use ``transport``, or the URL configured in ``spark.edgetally.endpoint``. If neither is set, responses
    are read from the folder's ``landed_responses`` and flagged as ``replayed``. In addition to the standard verdicts,
    a request is ``unanswered`` if it has no response, or ``unlisted_zone`` if it was skipped for an unknown zone.
    """
    planned_df = materialize(split_windows(spark, folder))
    zones_df = zones(spark, folder)
    endpoint = spark.conf.get(ENDPOINT_SETTING, None)
    if is_live := bool(transport or endpoint):
        source = service.live_source(
            transport or service.http_transport(endpoint), zones_df
        )
    else:
        source = landing.recorded_source(read_input(spark, folder, "landed_responses"))
    landed_df = landing.fetch_chunks(
        planned_df.join(zones_df, "zone_id", "left_semi"),
        source,
        ScratchFolder(spark) / "landing",
    )
    requests_df = service.with_requests(planned_df, zones_df).join(
        audits.get_response_verdicts(landed_df), landing.REQUEST_KEY, "left"
    )
    requests_df = requests_df.withColumn(
        "replayed", isnotnull("verdict") & lit(not is_live)
    ).fillna("unanswered", "verdict")
    unlisted_df = planned_df.join(zones_df, "zone_id", "left_anti")
    unlisted_df = unlisted_df.withColumns(
        {"verdict": lit("unlisted_zone"), "replayed": lit(False)}
    )
    return requests_df.unionByName(unlisted_df, allowMissingColumns=True).select(
        *planned_df.columns,
        "request",
        "replayed",
        "verdict",
        "group_count",
        audits.is_truncated().alias("truncated"),
    )


def audit_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each landed response and return its verdict."""
    return audits.get_response_verdicts(landed_responses(spark, folder))


def audit_truncation(spark: SparkSession, folder: str) -> DataFrame:
    """Flag valid responses that reached the service's group limit and may be truncated."""
    return audits.flag_truncated_responses(audit_responses(spark, folder))


def normalize_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the valid groups of all landed responses into typed fact rows and quarantine invalid groups."""
    return collect.flatten_groups(
        materialize_chunks(spark, folder), ScratchFolder(spark) / "bad_groups"
    )


def audit_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location and rejection reason of each group that cannot be converted to a fact row."""
    return get_invalid_groups(
        parse_chunks(landed_responses(spark, folder), keep_groups=col("has_bad_group"))
    )


def audit_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs whose groups would write null or duplicate keys to the archive."""
    return audits.find_key_violations(landed_responses(spark, folder))


def audit_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each landed run can be loaded and, if not, its first validation failure."""
    return audits.validate_runs(read_chunks(spark, folder)).select(
        "run_seq", "zone_id", "chunks", "outcome"
    )


def archive_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the load and return the rows it would insert, update and delete."""
    chunks_df = materialize_chunks(spark, folder)
    return loading.archive_changes(
        facts(spark, folder),
        chunks_df,
        materialize(loading.select_hour_winners(chunks_df)),
    )


def collect_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed runs into a copy of the archive and return its contents."""
    location = copy_archive(spark, folder).location
    landing_location, landing_format = locate_input(spark, folder, "landed_responses")
    collect.collect(spark, landing_location, location, landing_format)
    return Table.open(spark, location).read()


def collect_new_metric(
    spark: SparkSession,
    folder: str,
    migrations: Sequence[Migration] = RAW_METRICS,
    migrated_at: datetime = MIGRATED_AT,
) -> DataFrame:
    """Add metric columns to a copy of the archive between two loads. The new columns are null for older hours."""
    archive = copy_archive(spark, folder)
    landed_df = landed_responses(spark, folder)
    run_end_times_df = (
        read_input(spark, folder, "landed_responses")
        .groupBy("run_seq")
        .agg(F.max("landed_at").alias("landed_at"))
    )
    pre_migration_runs_df = materialize(
        run_end_times_df.filter(col("landed_at") < migrated_at).select("run_seq")
    )
    collect.load_landed(
        archive, landed_df.join(pre_migration_runs_df, "run_seq", "left_semi")
    )
    migrate(archive, migrations)
    collect.load_landed(
        archive, landed_df.join(pre_migration_runs_df, "run_seq", "left_anti")
    )
    return archive.read()


def collect_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly totals by country and status from an archive copy, falling back to the unsampled dataset."""
    location = copy_archive(spark, folder).location
    fallback.load_fallback(location, probe_responses(spark, folder))
    return fallback.read_totals_with_fallback(spark, location)


def backfill_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a new archive from the multi-request runs that landed exactly as planned."""
    archive = open_archive(
        spark,
        ScratchFolder(spark) / "archive",
        get_feed_layout(spark, folder, "landed_responses"),
    )
    backfill.load_backfills(
        archive,
        read_input(spark, folder, "collector_runs"),
        landed_responses(spark, folder),
    )
    return archive.read()


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each accepted run fetched and the size of its zone's archive immediately after the run."""
    return loading.ingest_report(
        facts(spark, folder), materialize(sum_chunks(landed_responses(spark, folder)))
    )


def hour_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often later runs revised an hourly total, to check that the lookback window is long enough."""
    return loading.hour_revisions(
        loading.get_run_hourly_totals(sum_chunks(landed_responses(spark, folder)))
    )


def probe_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report which service dataset responded to each probe and whether the response included paths."""
    return probes.build_probe_report(probe_responses(spark, folder))


def preview_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten raw groups of each sampled probe."""
    return probes.preview_groups(probe_responses(spark, folder))


def unwrap_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the unsampled probes into hourly totals and their country and status breakdowns."""
    return probes.explode_totals(
        probes.parse_totals_records(probe_responses(spark, folder))
    )


def merge_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Merge unsampled hourly totals into a table, keeping the latest probe for each hour."""
    totals_table = derived.merge_hourly_totals(
        probe_responses(spark, folder), ScratchFolder(spark) / "totals"
    )
    return totals_table.read().select("zone_id", "ts", "probe_id", "requests", "bytes")
