"""Backfill long time windows into the archive, each atomically, and repair coverage gaps."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from edgetally.jobs.collect import LoadReport, load_runs
from edgetally.operators.audits import is_accepted, validate_runs
from edgetally.operators.chunks import store_chunks
from edgetally.operators.coverage import plan_backfill, plan_refetch
from edgetally.operators.windows import plan_chunks, start_runs, start_single_runs
from edgetally.sources.archive import get_collected_metrics, open_hour_owners
from edgetally.sources.landing import (
    REQUEST_KEY,
    Source,
    fetch_chunks,
    get_attempt_folder,
)
from edgetally.sources.scratch import ScratchFolder
from edgetally.sources.table import Table

_RUN_KEY = ["run_seq", "zone_id"]


def backfill(
    archive: Table,
    zones: DataFrame,
    source: Source,
    landing: str,
    started_at: datetime,
    hours: int | None = None,
    since: str | None = None,
    until: str | None = None,
) -> LoadReport:
    """Fetch a time window for every zone in chunks and load it. See ``start_runs`` for the window arguments.

    Rerunning with the same arguments fetches only the chunks that are still missing.
    """
    plan_df = plan_chunks(start_runs(zones, started_at, hours, since, until))
    return load_planned(
        archive,
        plan_df,
        fetch_chunks(plan_df, source, get_attempt_folder(landing, started_at)),
    )


def repair(
    archive: Table, zones: DataFrame, source: Source, landing: str, started_at: datetime
) -> LoadReport:
    """Fetch and load missing hours, and refetch data truncated by the group cap one hour at a time.

    An hour with no traffic is recorded in the hour owners table once fetched, so it is not requested again.
    """
    owners = open_hour_owners(archive).scan()
    missing = plan_backfill(zones, archive.scan(), owners, started_at).drop("hours")
    truncated = plan_refetch(owners, started_at).drop("truncated_run_seq")
    with ScratchFolder(archive.spark) as scratch:
        plan_df = scratch.materialize(
            start_single_runs(missing.unionByName(truncated), zones, started_at)
        )
        return load_planned(
            archive,
            plan_df,
            fetch_chunks(plan_df, source, get_attempt_folder(landing, started_at)),
        )


def load_backfills(archive: Table, runs: DataFrame, landed: DataFrame) -> LoadReport:
    """Load the collector runs whose time window requires more than one request."""
    return load_planned(
        archive, plan_chunks(runs).filter(col("chunk_total") > 1), landed
    )


def load_planned(archive: Table, plan_df: DataFrame, landed: DataFrame) -> LoadReport:
    """Load each planned run that passes validation and whose landed chunks exactly match the plan.

    ``rejected_runs`` lists the rest. In addition to the usual outcomes, they can be ``not_landed`` or ``wrong_chunks``.
    """
    with ScratchFolder(archive.spark) as scratch:
        plan_df = scratch.materialize(plan_df)
        chunks = store_chunks(
            landed.join(plan_df, _RUN_KEY, "left_semi"),
            scratch,
            get_collected_metrics(archive),
        )
        runs = scratch.materialize(_validate_against_plan(plan_df, chunks))
        return load_runs(
            archive,
            chunks.join(runs.filter(is_accepted()), _RUN_KEY, "left_semi"),
            runs,
        )


def _validate_against_plan(plan_df: DataFrame, chunks: DataFrame) -> DataFrame:
    plan_stats = (
        plan_df.join(chunks.select(*REQUEST_KEY, "verdict"), REQUEST_KEY, "left")
        .groupBy(_RUN_KEY)
        .agg(
            count("*").alias("planned"),
            count("verdict").alias("answered"),
            F.min("chunk_since").alias("since"),
            F.max("chunk_until").alias("until"),
        )
    )
    matches_plan = (col("answered") == col("planned")) & (
        col("chunks") == col("planned")
    )
    outcome = when(is_accepted() & ~matches_plan, "wrong_chunks").otherwise(
        coalesce("outcome", lit("not_landed"))
    )
    validated_runs = validate_runs(chunks)
    results = plan_stats.join(
        validated_runs.drop("since", "until"), _RUN_KEY, "left"
    ).withColumn("outcome", outcome)
    return results.select(validated_runs.columns).fillna(0)
