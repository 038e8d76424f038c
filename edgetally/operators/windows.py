"""Resolve collector run arguments into time windows and split them into request chunks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    unix_seconds,
    when,
    xxhash64,
)

from edgetally.functions.evaluation import with_pushdown_barrier
from edgetally.functions.times import (
    HOUR_MICROS,
    hour_start,
    hours_between,
    to_timestamp_column,
    is_whole_hour,
    micros_between,
    parse_iso_8601,
    add_hours,
)
from edgetally.limits import CHUNK_HOURS, LOOK_BACK_HOURS, RETENTION_DAYS

_RUN_SEQS_PER_START = 10**9
_RUN_SEQS_PER_ZONE = 24 * RETENTION_DAYS + 1
_NUMBERING_BUCKETS = 1024
_CHUNKS_PER_BATCH = 10_000


def start_runs(
    zones: DataFrame,
    started_at: datetime,
    hours: int | None = None,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Create one collector run per zone with the arguments for ``resolve_windows``. Raise if the window is invalid."""
    run_args = {
        "started_at": to_timestamp_column(started_at),
        "hours_arg": lit(hours).cast("int"),
        "since_arg": lit(since).cast("string"),
        "until_arg": lit(until).cast("string"),
    }
    state = (
        resolve_windows(zones.sparkSession.range(1).withColumns(run_args)).first().state
    )
    if state != "ok":
        raise ValueError(
            f"unusable window ({state}): hours={hours!r}, since={since!r}, until={until!r}"
        )
    return _assign_run_seqs(zones, started_at).withColumns(run_args)


def start_single_runs(
    requests: DataFrame, zones: DataFrame, started_at: datetime
) -> DataFrame:
    """Create a separate run for each request, so that one failure does not block the others.

    A zone's requests must start at distinct hours within the service's retention period.
    """
    run_seq = col("run_seq") + hours_between(
        "chunk_since", to_timestamp_column(started_at)
    )
    runs = requests.join(_assign_run_seqs(zones, started_at), "zone_id")
    return runs.withColumns({"run_seq": run_seq, "chunk_total": lit(1)})


def _assign_run_seqs(zones: DataFrame, started_at: datetime) -> DataFrame:
    """Assign each zone a ``run_seq``: the start time in epoch seconds followed by a per-zone number.

    Later runs therefore take precedence, and rerunning with the same start time and zones gives the same values.
    """
    bucket = pmod(xxhash64("zone_id"), _NUMBERING_BUCKETS)
    rank = (
        row_number().over(Window.partitionBy(bucket).orderBy("zone_id")).cast("bigint")
    )
    base = unix_seconds(to_timestamp_column(started_at)) * _RUN_SEQS_PER_START
    return zones.select(
        (base + (rank * _NUMBERING_BUCKETS + bucket) * _RUN_SEQS_PER_ZONE).alias(
            "run_seq"
        ),
        "zone_id",
    )


def resolve_windows(runs: DataFrame) -> DataFrame:
    """Add each run's window ``[since, until)`` and its ``state``: bad_argument, empty, partial_hour or ok.

    ``until`` defaults to the start of the hour in which the run began, which excludes the incomplete hour.
    ``since`` defaults to ``hours_arg`` hours before ``until``.
    """
    parsed = runs
    for name in ("since", "until"):
        parsed = parsed.withColumn(
            name, with_pushdown_barrier(parse_iso_8601(f"{name}_arg"))
        )

    def is_valid_arg(name: str) -> Column:
        return col(name).isNotNull() | (coalesce(f"{name}_arg", lit("")) == "")

    has_valid_args = is_valid_arg("since") & is_valid_arg("until")
    until = coalesce("until", hour_start("started_at"))
    hours = coalesce(col("hours_arg").cast("bigint"), lit(LOOK_BACK_HOURS))
    since = coalesce("since", add_hours(until, -hours))
    windows = parsed.withColumns(
        {"since": when(has_valid_args, since), "until": when(has_valid_args, until)}
    )
    state = (
        when(col("since").isNull(), "bad_argument")
        .when(col("since") >= col("until"), "empty")
        .when(is_whole_hour("since") & is_whole_hour("until"), "ok")
        .otherwise("partial_hour")
    )
    return windows.withColumn("state", state)


def split_windows(windows: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """Split each ``[since, until)`` into chunks of ``chunk_hours``, truncating the last. Empty windows yield none."""
    chunk_total = ceil(
        micros_between("since", "until") / (chunk_hours * HOUR_MICROS)
    ).cast("int")
    # Generate chunk numbers in batches to keep arrays small, even if a mistyped argument spans centuries.
    batch_starts = when(
        col("chunk_total") > 0, sequence(lit(1), "chunk_total", lit(_CHUNKS_PER_BATCH))
    )
    chunk_numbers = sequence(
        "lot", least(col("lot") + _CHUNKS_PER_BATCH - 1, "chunk_total")
    )
    return (
        windows.withColumn("chunk_total", chunk_total)
        .withColumn("lot", explode(batch_starts))
        .withColumn("chunk_no", explode(chunk_numbers))
        .withColumn(
            "chunk_since", add_hours("since", (col("chunk_no") - 1) * chunk_hours)
        )
        .withColumn(
            "chunk_until", least(add_hours("chunk_since", chunk_hours), "until")
        )
        .drop("since", "until", "lot")
    )


def plan_chunks(runs: DataFrame) -> DataFrame:
    """Return one row for each chunk that the runs need to request."""
    chunks = split_windows(resolve_windows(runs))
    return chunks.select(
        "run_seq", "chunk_no", "zone_id", "chunk_total", "chunk_since", "chunk_until"
    )
