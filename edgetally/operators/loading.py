"""Compute the effect of loading parsed chunks into the archive.

Runs can overlap and conflict. For each zone and hour, the accepted run with the highest ``run_seq`` wins and
overwrites the whole hour: keys missing from it are deleted, and an empty response clears its hours.

Most functions here read ``chunks`` more than once. Materialize it first, so that no response body is parsed twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from edgetally.functions.times import hours_between, hour_sequence
from edgetally.limits import GROUP_CAP
from edgetally.operators.audits import (
    get_accepted_chunks,
    is_accepted,
    is_truncated,
    validate_runs,
)
from edgetally.operators.intervals import aggregate_covering_intervals
from edgetally.operators.periods import filter_to_slot_range
from edgetally.operators.skew import with_adjacent_value
from edgetally.schemas import FACT_COLUMNS, FACT_KEY, FACT_MEASURES, ZONE_HOUR_KEY


def select_hour_winners(chunks: DataFrame, group_cap: int = GROUP_CAP) -> DataFrame:
    """Return the highest accepted ``run_seq`` for each zone and hour covered by an accepted run.

    ``at_cap`` marks an hour that may have lost rows to the group cap. It is also ``cut_short`` if the response
    spanned multiple hours, in which case refetching that hour alone may recover rows.
    """
    at_cap = is_truncated(group_cap)
    flags = {
        "at_cap": at_cap,
        "cut_short": at_cap & (hours_between("chunk_since", "chunk_until") > 1),
    }
    winner_flags = [max_by(flag, "run_seq").alias(name) for name, flag in flags.items()]
    return (
        get_accepted_chunks(chunks)
        .withColumn("ts", explode(hour_sequence("chunk_since", "chunk_until")))
        .groupBy(ZONE_HOUR_KEY)
        .agg(F.max("run_seq").alias("run_seq"), *winner_flags)
    )


def filter_newer_winners(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the incoming winners whose hour has no existing winner, or one with a lower ``run_seq``."""
    joined = incoming.join(
        existing.select(*ZONE_HOUR_KEY, col("run_seq").alias("owner")),
        ZONE_HOUR_KEY,
        "left",
    )
    return joined.filter(col("owner").isNull() | (col("owner") < col("run_seq"))).drop(
        "owner"
    )


def get_winning_facts(chunks: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the fact rows from each hour's winning run, with their ``run_seq`` and any additional metrics."""
    groups = chunks.select("run_seq", "zone_id", inline("groups"))
    columns = dict.fromkeys([*FACT_COLUMNS, *groups.columns])
    return groups.join(winners, [*ZONE_HOUR_KEY, "run_seq"], "left_semi").select(
        *columns
    )


def preview_load(facts: DataFrame, chunks: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the facts as they would be after loading the winning runs."""
    unaffected_facts = facts.select(FACT_COLUMNS).join(
        winners, ZONE_HOUR_KEY, "left_anti"
    )
    return unaffected_facts.unionByName(
        get_winning_facts(chunks, winners).select(FACT_COLUMNS)
    )


def archive_changes(
    facts: DataFrame, chunks: DataFrame, winners: DataFrame
) -> DataFrame:
    """Return every key that loading would insert, update or delete, with its old and new measures."""
    measures = struct(*FACT_MEASURES)
    replaced_facts = filter_to_slot_range(facts, winners).join(
        winners, ZONE_HOUR_KEY, "left_semi"
    )
    before = replaced_facts.select(*FACT_KEY, measures.alias("old"))
    after = get_winning_facts(chunks, winners).select(*FACT_KEY, measures.alias("new"))
    old, new = col("old"), col("new")
    return (
        before.join(after, FACT_KEY, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *FACT_KEY,
            when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update")
            .alias("change"),
            old["est_requests"].alias("old_requests"),
            new["est_requests"].alias("new_requests"),
            old["bytes"].alias("old_bytes"),
            new["bytes"].alias("new_bytes"),
        )
    )


def get_run_hourly_totals(aggregated_chunks: DataFrame) -> DataFrame:
    """Return ``rows`` and ``requests`` for each accepted run and hour that it covers, with 0 for hours without data."""
    hours = get_accepted_chunks(aggregated_chunks).withColumn(
        "ts", explode(hour_sequence("chunk_since", "chunk_until"))
    )
    hour_entry = get(F.filter("readings", lambda entry: entry["ts"] == col("ts")), 0)
    totals = (zeroifnull(hour_entry[name]).alias(name) for name in ("rows", "requests"))
    return hours.select("zone_id", "run_seq", "ts", *totals)


def hour_revisions(hourly_totals: DataFrame) -> DataFrame:
    """Summarize how later runs revised each hour's total, and the run at which it stabilized."""
    is_changed = ~col("requests").eqNullSafe(col("previous"))
    return (
        with_adjacent_value(
            hourly_totals, "previous", lag, "requests", ZONE_HOUR_KEY, "run_seq"
        )
        .groupBy(ZONE_HOUR_KEY)
        .agg(
            count("*").alias("readings"),
            min_by("requests", "run_seq").alias("first_requests"),
            max_by("requests", "run_seq").alias("last_requests"),
            (count_if(is_changed) - 1).alias("revisions"),
            F.max(when(is_changed, col("run_seq"))).alias("settled_run_seq"),
        )
        .filter(col("readings") > 1)
    )


def ingest_report(facts: DataFrame, aggregated_chunks: DataFrame) -> DataFrame:
    """Report each accepted run's window and size, and its zone's row count and time range right after the load.

    No run is replayed. Each version of an hour is valid from the run that wrote it until the next run that covers it,
    so the archive after a run is the aggregate of the versions whose validity interval contains that run.
    """
    stored_counts = facts.groupBy(ZONE_HOUR_KEY).agg(count("*").alias("rows"))
    versions = stored_counts.unionByName(
        get_run_hourly_totals(aggregated_chunks).drop("requests"),
        allowMissingColumns=True,
    )
    validity_intervals = (
        with_adjacent_value(versions, "end", lead, "run_seq", ZONE_HOUR_KEY, "run_seq")
        .filter(col("rows") > 0)
        .groupBy("zone_id", col("run_seq").alias("start"), "end")
        .agg(
            F.sum("rows").alias("archive_rows"),
            F.min("ts").alias("archive_since"),
            F.max("ts").alias("archive_until"),
        )
    )
    runs = validate_runs(aggregated_chunks).filter(is_accepted())
    runs = runs.select("run_seq", "zone_id", "since", "until", "chunks", "fetched_rows")
    measures = {"archive_rows": F.sum, "archive_since": F.min, "archive_until": F.max}
    return aggregate_covering_intervals(
        runs, validity_intervals, "zone_id", "run_seq", measures
    ).fillna(0, "archive_rows")
