"""Validate parsed chunks and whole runs before loading."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from edgetally.functions.times import is_whole_hour
from edgetally.limits import GROUP_CAP
from edgetally.operators.chunks import (
    CHUNK_KEY,
    is_valid_group,
    judge_responses,
    explode_groups,
    parse_chunks,
)
from edgetally.operators.responses import is_valid_response

ACCEPTED = "accepted"
INCOMPLETE = "incomplete"

# Run outcomes in order of precedence. A run gets the first one that applies to any of its chunks.
OUTCOMES = [
    "bad_response",
    INCOMPLETE,
    "bad_window",
    "bad_group",
    "stray_group",
    "duplicate_key",
    ACCEPTED,
]

_CHUNK_COLUMNS = [*CHUNK_KEY, "zone_id", "chunk_until"]


def get_response_verdicts(landed: DataFrame) -> DataFrame:
    """Return each chunk's response verdict, deduplicating chunks that landed more than once."""
    return (
        judge_responses(landed)
        .select(*_CHUNK_COLUMNS, "verdict", "group_count", "messages")
        .distinct()
    )


def flag_truncated_responses(
    verdicts: DataFrame, group_cap: int = GROUP_CAP
) -> DataFrame:
    """Return the valid responses, flagging those that hit the service's group limit and may be missing groups."""
    return verdicts.filter(is_valid_response()).select(
        *_CHUNK_COLUMNS, "group_count", is_truncated(group_cap).alias("truncated")
    )


def is_truncated(group_cap: int = GROUP_CAP) -> Column:
    return col("group_count") == group_cap


def find_key_violations(landed: DataFrame) -> DataFrame:
    """Return the runs that violate the archive's not-null or primary-key constraints, with counts by violation type."""
    # The flags are enough to validate a single-chunk run. In a multi-chunk run, an out-of-window group can duplicate
    # a key from another chunk.
    needs_check = (
        col("has_bad_group") | col("has_repeated_key") | (col("chunk_total") > 1)
    )
    group = col("group")
    null_checks = {"bad_hours": "ts", "bad_counts": "count", "bad_statuses": "status"}
    per_key = (
        explode_groups(parse_chunks(landed, keep_groups=needs_check))
        .groupBy(
            "run_seq",
            "zone_id",
            "group.ts",
            "group.path",
            "group.country",
            "group.status",
        )
        .agg(
            count("*").alias("group_count"),
            count_if(is_valid_group(group)).alias("good"),
            *(
                count_if(group[field].isNull()).alias(name)
                for name, field in null_checks.items()
            ),
        )
    )
    per_run = per_key.groupBy("run_seq", "zone_id").agg(
        *(F.sum(name).alias(name) for name in ("group_count", *null_checks)),
        count_if(col("good") > 1).alias("duplicate_keys"),
        F.sum(greatest(col("good") - 1, lit(0))).alias("surplus_rows"),
    )
    return per_run.filter(greatest(*null_checks, "duplicate_keys") > 0)


def validate_runs(chunks: DataFrame, group_cap: int = GROUP_CAP) -> DataFrame:
    """Return one row per run with its ``outcome``, time window and size. Any failed check rejects the whole run.

    Truncated responses are counted but never cause a run to be rejected.
    """
    return chunks.groupBy("run_seq", "zone_id").agg(
        count("*").cast("int").alias("chunks"),
        _run_outcome(
            F.min(_first_failure_index()), count("*") == F.max("chunk_total")
        ).alias("outcome"),
        F.min("chunk_since").alias("since"),
        F.max("chunk_until").alias("until"),
        zeroifnull(F.sum("group_count")).alias("fetched_rows"),
        count_if(is_truncated(group_cap)).alias("truncated_chunks"),
    )


def get_complete_runs(chunks: DataFrame) -> DataFrame:
    """Return the ``run_seq`` of each run that has all its chunks, whether or not they are valid."""
    runs = chunks.groupBy("run_seq", "chunk_total").count()
    return runs.filter(col("count") == col("chunk_total")).select("run_seq")


def get_accepted_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunks of the runs that ``validate_runs`` accepts, without their groups.

    A run's chunks don't overlap, so its window partition holds one small row per day regardless of traffic volume.
    """
    run_window = Window.partitionBy("run_seq")
    outcome = _run_outcome(
        F.min(_first_failure_index()).over(run_window),
        count("*").over(run_window) == col("chunk_total"),
    )
    return (
        chunks.drop("groups")
        .withColumn("outcome", outcome)
        .filter(is_accepted())
        .drop("outcome")
    )


def is_accepted() -> Column:
    return col("outcome") == ACCEPTED


@cache
def _first_failure_index() -> Column:
    """Return the index in ``OUTCOMES`` of a chunk's first failed check, or of ``ACCEPTED`` if none fails."""
    since = col("chunk_since")
    until = col("chunk_until")
    conditions = {
        "bad_response": ~is_valid_response(),
        "bad_window": (since >= until) | ~is_whole_hour(since) | ~is_whole_hour(until),
        "bad_group": col("has_bad_group"),
        "stray_group": col("has_stray_group"),
        "duplicate_key": col("has_repeated_key"),
        ACCEPTED: lit(True),
    }
    return coalesce(
        *(
            when(condition, OUTCOMES.index(outcome))
            for outcome, condition in conditions.items()
        )
    )


def _run_outcome(failure_index: Column, is_complete: Column) -> Column:
    return get(
        lit(OUTCOMES),
        least(failure_index, when(~is_complete, OUTCOMES.index(INCOMPLETE))),
    )
