"""Collection coverage checks for gaps, outages and late arrivals, plus backfill and refetch planning."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    min_by,
    shiftright,
    when,
)

from edgetally.functions.times import (
    epoch_hour,
    hour_start,
    hours_between,
    to_timestamp_column,
    add_hours,
)
from edgetally.limits import LATENESS_HOURS, RETENTION_DAYS
from edgetally.operators.audits import is_accepted, validate_runs
from edgetally.operators.periods import within
from edgetally.operators.rollup import unique_requests
from edgetally.operators.windows import resolve_windows, split_windows
from edgetally.schemas import ZONE_HOUR_KEY

_RUN_BLOCK_BITS = 16


def _retention_window(as_of: datetime) -> tuple[Column, Column]:
    """Return the bounds of the complete hours that the service still retains."""
    until = hour_start(to_timestamp_column(as_of))
    return add_hours(until, -24 * RETENTION_DAYS), until


def _find_hour_gaps(hours: DataFrame, until: Column) -> DataFrame:
    """Return each zone's maximal ``[since, until)`` gaps between its first hour and ``until``.

    Hours are deduplicated first, so a zone's window partition has one row per hour regardless of its traffic.
    """
    next_ts = lead("ts").over(Window.partitionBy("zone_id").orderBy("ts"))
    gaps = (
        hours.select(ZONE_HOUR_KEY)
        .distinct()
        .select(
            "zone_id",
            add_hours("ts", 1).alias("since"),
            coalesce(next_ts, until).alias("until"),
        )
    )
    return gaps.filter(col("since") < col("until"))


def archive_gaps(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Return each range of missing hours after a zone's first row, and how many of them can still be fetched."""
    retention_start, now = _retention_window(as_of)
    recoverable_hours = hours_between(greatest("since", retention_start), "until")
    return _find_hour_gaps(facts.filter(col("ts") < now), now).select(
        "zone_id",
        col("since").alias("gap_since"),
        col("until").alias("gap_until"),
        hours_between("since", "until").alias("hours"),
        greatest(recoverable_hours, lit(0)).alias("recoverable_hours"),
    )


def plan_backfill(
    zones: DataFrame, facts: DataFrame, winners: DataFrame, as_of: datetime
) -> DataFrame:
    """Plan requests for the hours within retention that have neither facts nor a winning run."""
    retention_start, now = _retention_window(as_of)
    stored = within(facts, retention_start, now).select(ZONE_HOUR_KEY)
    fetched = within(winners, retention_start, now).select(ZONE_HOUR_KEY)
    # Add a sentinel hour just before the window to detect leading gaps, including for zones without any data.
    sentinels = zones.select("zone_id", add_hours(retention_start, -1).alias("ts"))
    gaps = _find_hour_gaps(stored.union(fetched).union(sentinels), now).join(
        zones.select("zone_id"), "zone_id"
    )
    hours = hours_between("chunk_since", "chunk_until").cast("int")
    return split_windows(gaps).select(
        "zone_id", "chunk_since", "chunk_until", hours.alias("hours")
    )


def plan_refetch(winners: DataFrame, as_of: datetime) -> DataFrame:
    """Plan one-hour requests for the hours within retention whose winning multi-hour response was truncated."""
    truncated_hours = within(winners, *_retention_window(as_of)).filter("cut_short")
    return truncated_hours.select(
        "zone_id",
        col("ts").alias("chunk_since"),
        add_hours("ts", 1).alias("chunk_until"),
        col("run_seq").alias("truncated_run_seq"),
    )


def find_missed_starts(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ranges of hours in which a zone's hourly collector never started. These leave no failed run.

    The next run's lookback covers a short gap. ``lost_hours`` counts the hours beyond that lookback.
    """
    now = hour_start(to_timestamp_column(as_of))
    started_runs = runs.filter(col("started_at") < now).withColumn(
        "ts", hour_start("started_at")
    )
    missed_starts = hours_between("since", "until")
    lost_hours = greatest(missed_starts - LATENESS_HOURS, lit(0))
    return _find_hour_gaps(started_runs, now).withColumns(
        {"missed_starts": missed_starts, "lost_hours": lost_hours}
    )


def collector_outages(runs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each zone's streaks of runs that were not accepted, with the start time of the next accepted run.

    A streak and the success that ends it share the same count of prior successes. That count is computed
    within blocks of consecutive ``run_seq`` and then across blocks, so no task sorts all of a zone's runs.
    """
    accepted = (
        validate_runs(chunks)
        .filter(is_accepted())
        .select("run_seq", "zone_id", lit(1).alias("succeeded"))
    )
    attempts = (
        resolve_windows(runs)
        .filter(col("state") != "empty")
        .join(accepted, ["run_seq", "zone_id"], "left")
        .withColumn("block", shiftright("run_seq", _RUN_BLOCK_BITS))
    )
    failed = col("succeeded").isNull()
    run_outcomes = attempts.select(
        "zone_id",
        "block",
        _count_prior_recoveries(["zone_id", "block"], ["run_seq"], "succeeded").alias(
            "streak"
        ),
        when(failed, col("run_seq")).alias("first_run_seq"),
        when(failed, col("run_seq")).alias("last_run_seq"),
        failed.cast("int").alias("failed_runs"),
        when(failed, col("started_at")).alias("failed_at"),
        when(~failed, col("started_at")).alias("recovered_at"),
    )
    partial_streaks = _merge_partial_streaks(
        run_outcomes, ["zone_id", "block", "streak"]
    )
    # Only a block's first streak, or a last one with no recovery, can cross a block boundary.
    at_boundary = (col("streak") == 0) | col("recovered_at").isNull()
    boundary_streaks = partial_streaks.filter(at_boundary).withColumn(
        "streak",
        _count_prior_recoveries(["zone_id"], ["block", "streak"], "recovered_at"),
    )
    streaks = _merge_partial_streaks(
        boundary_streaks, ["zone_id", "streak"]
    ).unionByName(partial_streaks.filter(~at_boundary).drop("block"))
    return streaks.filter(col("failed_runs") > 0).select(
        "first_run_seq",
        "zone_id",
        "last_run_seq",
        "failed_runs",
        "failed_at",
        "recovered_at",
    )


def _count_prior_recoveries(
    partition_by: list[str], order_by: list[str], recovery_column: str
) -> Column:
    preceding_window = (
        Window.partitionBy(partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return count(recovery_column).over(preceding_window)


def _merge_partial_streaks(partial_streaks: DataFrame, keys: list[str]) -> DataFrame:
    return partial_streaks.groupBy(keys).agg(
        F.min("first_run_seq").alias("first_run_seq"),
        F.max("last_run_seq").alias("last_run_seq"),
        F.sum("failed_runs").alias("failed_runs"),
        min_by("failed_at", "first_run_seq").alias("failed_at"),
        F.max("recovered_at").alias("recovered_at"),
    )


def late_arrivals(
    request_log: DataFrame, lookback_hours: int = LATENESS_HOURS
) -> DataFrame:
    """Count each zone's requests by arrival delay in clock hours, and flag the delays that the lookback covers."""
    hours_late = greatest(epoch_hour("received_at") - epoch_hour("ts"), lit(0))
    requests = unique_requests(
        request_log.withColumn("hours_late", hours_late), "zone_id", "hours_late"
    )
    zone_window = Window.partitionBy("zone_id")
    cumulative_share = F.sum("hits").over(zone_window.orderBy("hours_late")) / F.sum(
        "hits"
    ).over(zone_window)
    return (
        requests.groupBy("zone_id", "hours_late")
        .agg(count("*").alias("hits"))
        .withColumns(
            {
                "cumulative_share": cumulative_share,
                "caught": col("hours_late") <= lookback_hours,
            }
        )
    )
