"""Load landed collector runs into the archive and record each run's validation result in the archive's run log."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    explode,
    max_by,
    struct,
    when,
    zeroifnull,
)

from edgetally.functions.numbers import sum_where
from edgetally.limits import GROUP_CAP
from edgetally.operators.audits import is_accepted, validate_runs
from edgetally.operators.chunks import (
    get_invalid_groups,
    get_valid_groups,
    store_chunks,
)
from edgetally.operators.loading import (
    select_hour_winners,
    filter_newer_winners,
    get_winning_facts,
)
from edgetally.operators.lookups import lookup_by_keys
from edgetally.schemas import ZONE_HOUR_KEY
from edgetally.sources.archive import (
    get_archive_stats,
    get_collected_metrics,
    open_collection_progress,
    open_hour_owners,
    open_archive,
    replace_hours,
)
from edgetally.sources.landing import list_landed_files, read_landed_files
from edgetally.sources.scratch import ScratchFolder
from edgetally.sources.table import Layout, Table, by_month, overwrite_table

logger = logging.getLogger(__name__)

_RUN_LOG = "run_log"
_RUN_LOG_LAYOUT = Layout(by_month("logged_at"))


@dataclass(frozen=True)
class LoadReport:
    """Summary of one load: run counts, the time range and row count of accepted runs, and post-load archive stats."""

    accepted_runs: int
    rejected_runs: int
    truncated_chunks: int
    fetched_rows: int
    since: datetime | None
    until: datetime | None
    archive_rows: int
    archive_since: datetime | None
    archive_until: datetime | None

    def __str__(self) -> str:
        def format_range(start: datetime | None, end: datetime | None) -> str:
            return (
                f" from {start:%Y-%m-%d %H:%M} to {end:%Y-%m-%d %H:%M} UTC"
                if start
                else ""
            )

        return (
            f"{self.accepted_runs} runs accepted and {self.rejected_runs} rejected; "
            f"{self.fetched_rows} rows fetched{format_range(self.since, self.until)}; "
            f"the archive has {self.archive_rows} rows{format_range(self.archive_since, self.archive_until)}"
        )


def collect(
    spark: SparkSession,
    landing: str,
    archive: str,
    landing_format: str = "json",
    group_cap: int = GROUP_CAP,
) -> LoadReport:
    """Incrementally load all valid runs from the landing folder into the archive, creating it if needed.

    All runs are validated before anything is written, and the archive is then updated atomically. Overlapping runs,
    duplicate rows and reruns are all safe. Only new or changed files are read, along with any files containing the
    other chunks of their unfinished runs. Finished runs are never parsed again.
    """
    files = list_landed_files(spark, landing)
    table = open_archive(spark, archive)
    progress = open_collection_progress(table)
    processed_files = progress.read().filter(col("run_seq").isNull())
    new_files = (
        files.join(processed_files, files.columns, "left_anti")
        if progress.partitions
        else files
    )
    new_paths = [row.file for row in new_files.collect()]
    if not new_paths:
        return _build_load_report(table, (0, 0, 0, 0, None, None))
    with ScratchFolder(spark) as scratch:
        landed = _read_unfinished_runs(
            files, new_paths, landing_format, progress, scratch
        )
        chunks = store_chunks(landed, scratch, get_collected_metrics(table))
        runs = scratch.materialize(validate_runs(chunks, group_cap))
        report = load_runs(table, chunks, runs, group_cap)
        is_finished = (count("*") >= F.max("chunk_total")).alias("is_finished")
        run_files = chunks.groupBy("run_seq").agg(
            is_finished, explode(collect_set("file")).alias("file")
        )
        progress.write(run_files.unionByName(new_files, allowMissingColumns=True))
    return report


def _read_unfinished_runs(
    landing: DataFrame,
    new_paths: list[str],
    file_format: str,
    progress: Table,
    scratch: ScratchFolder,
) -> DataFrame:
    """Read all responses landed so far for runs that appear in the new files and were not already finished."""
    landed = read_landed_files(progress.spark, new_paths, file_format)
    if not progress.partitions:
        return landed
    incoming_runs = scratch.materialize(landed.select("run_seq").distinct())
    prior_progress = scratch.materialize(
        lookup_by_keys(progress.read(), incoming_runs, ["run_seq"])
    )
    pending_runs = scratch.materialize(
        incoming_runs.join(prior_progress.filter("is_finished"), "run_seq", "left_anti")
    )
    prior_files = landing.join(
        prior_progress.join(pending_runs, "run_seq", "left_semi"), "file", "left_semi"
    )
    paths = sorted({*new_paths, *(row.file for row in prior_files.collect())})
    return read_landed_files(progress.spark, paths, file_format).join(
        pending_runs, "run_seq", "left_semi"
    )


def load_landed(archive: Table, landed: DataFrame) -> LoadReport:
    """Validate and load the runs in a DataFrame of responses from any source."""
    with ScratchFolder(archive.spark) as scratch:
        chunks = store_chunks(landed, scratch, get_collected_metrics(archive))
        return load_runs(archive, chunks, scratch.materialize(validate_runs(chunks)))


def load_runs(
    archive: Table, chunks: DataFrame, runs: DataFrame, group_cap: int = GROUP_CAP
) -> LoadReport:
    """Load the chunks, log their validation results from ``runs``, and return a load report."""
    load_chunks(archive, chunks, group_cap)
    return _build_load_report(archive, log_runs(archive, runs))


def _build_load_report(archive: Table, run_stats: tuple) -> LoadReport:
    stats = (*run_stats, *get_archive_stats(archive))
    report = LoadReport(
        *(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in stats
        )
    )
    logger.info("%s", report)
    return report


def load_chunks(archive: Table, chunks: DataFrame, group_cap: int = GROUP_CAP) -> None:
    """Overwrite the hours for which an accepted run in ``chunks`` takes precedence, skipping hours it already owns.

    The hour owners table is written last, so an interrupted load is redone in full on retry.
    """
    owners = open_hour_owners(archive)
    with ScratchFolder(archive.spark) as scratch:
        winners = scratch.materialize(select_hour_winners(chunks, group_cap))
        if overlapping_partitions := owners.partitions_of(winners):
            winners = scratch.materialize(
                filter_newer_winners(winners, owners.read(overlapping_partitions))
            )
        replace_hours(archive, winners, get_winning_facts(chunks, winners))
        owners.upsert(winners, ZONE_HOUR_KEY)


def log_runs(archive: Table, runs: DataFrame) -> Row:
    """Append validation results to the run log, warn on rejections or truncation, and return ``LoadReport`` run stats."""
    entries = runs.withColumn("logged_at", current_timestamp())
    location = f"{archive.location}/{_RUN_LOG}"
    Table.open_or_create(
        archive.spark, location, entries.schema, _RUN_LOG_LAYOUT
    ).write(entries)
    totals = runs.agg(
        count_if(is_accepted()).alias("accepted_runs"),
        count_if(~is_accepted()).alias("rejected_runs"),
        zeroifnull(F.sum("truncated_chunks")).alias("truncated_chunks"),
        zeroifnull(sum_where(is_accepted(), "fetched_rows")).alias("fetched_rows"),
        F.min(when(is_accepted(), col("since"))).alias("since"),
        F.max(when(is_accepted(), col("until"))).alias("until"),
    ).first()
    if totals.rejected_runs:
        logger.warning(
            "%d runs were rejected; the run log has the reasons", totals.rejected_runs
        )
    if totals.truncated_chunks:
        logger.warning(
            "%d responses hit the group cap and may be incomplete",
            totals.truncated_chunks,
        )
    return totals


def run_log(spark: SparkSession, archive: str) -> DataFrame:
    """Return the latest validation result for each submitted run. An incomplete run can be accepted later."""
    entries = Table.open(spark, f"{archive}/{_RUN_LOG}").read()
    return (
        entries.groupBy("run_seq")
        .agg(max_by(struct("*"), "logged_at").alias("entry"))
        .select("entry.*")
    )


def rejected_runs(spark: SparkSession, archive: str) -> DataFrame:
    """Return the rejected runs, with the rejection reason in ``outcome``."""
    return run_log(spark, archive).filter(~is_accepted())


def flatten_groups(chunks: DataFrame, quarantine_path: str) -> DataFrame:
    """Return valid groups as fact rows regardless of run outcome, and write invalid groups to ``quarantine_path``."""
    overwrite_table(get_invalid_groups(chunks.filter("has_bad_group")), quarantine_path)
    return get_valid_groups(chunks)
