"""Detect bursts of scanner requests against a zone in a streaming request log.

A burst is a session of spam requests from one country with no gap longer than ``GAP_MINUTES``. On a large zone it
may never end and may probe millions of paths, which is too much for a single streaming state entry. Requests are
therefore aggregated into time slots as long as the gap. A slot cannot contain two bursts, so bursts can be built
from one row per slot, and their distinct paths counted with a regular join when they close.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    lit,
    make_interval,
    pmod,
    sequence,
    session_window,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from edgetally.functions.categories import DEFAULT_RULES, is_spam
from edgetally.functions.times import (
    HOUR_MICROS,
    MINUTE_MICROS,
    micros_between,
    add_hours,
    utc_day,
)
from edgetally.limits import LATENESS_HOURS
from edgetally.operators.periods import filter_to_slot_range
from edgetally.operators.reports import classify
from edgetally.operators.rollup import fill_unknowns
from edgetally.operators.rules import Rules
from edgetally.schemas import PARTITION_DAY
from edgetally.sources.archive import DAILY
from edgetally.sources.table import Layout, Table, by_day, by_month
from edgetally.streaming.requests import start_log_job
from edgetally.streaming.runner import MicroBatch

GAP_MINUTES = 5
MIN_HITS = 10

_GAP_MICROS = GAP_MINUTES * MINUTE_MICROS
_CLOSING_DELAY_MICROS = LATENESS_HOURS * HOUR_MICROS + _GAP_MICROS
_ORIGIN_KEY = ["zone_id", "country"]
_SLOT_KEY = [*_ORIGIN_KEY, "ts"]
_SESSION_SCHEMA = (
    "zone_id bigint, country string, first_ts timestamp, last_ts timestamp, hits bigint"
)


def start_burst_detection(
    log: DataFrame,
    location: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
    min_hits: int = MIN_HITS,
    layout: Layout = DAILY,
) -> StreamingQuery:
    """Append each burst with at least ``min_hits`` hits to the table at ``location`` once no request can extend it.

    Only requests received within ``LATENESS_HOURS`` are counted. If an out-of-order file extends or merges bursts
    that were already published, they are replaced by the corrected burst.
    """
    is_on_time = col("received_at") < add_hours("ts", LATENESS_HOURS)

    def select_spam_requests(requests: DataFrame) -> DataFrame:
        return (
            classify(fill_unknowns(requests), rules)
            .filter(is_spam() & is_on_time)
            .select("request_id", *_SLOT_KEY, "path")
        )

    return start_log_job(
        log,
        select_spam_requests,
        _BurstSink(log, location, min_hits),
        location,
        every,
        layout,
    )


class _BurstSink:
    """Sink that tracks the paths in each slot and the time spans of all sessions, including short and open ones."""

    def __init__(self, log: DataFrame, location: str, min_hits: int):
        spark = log.sparkSession
        slot_paths_schema = log.select(*_SLOT_KEY, "path").schema
        self._min_hits = min_hits
        self._paths = Table.open_or_create(
            spark, f"{location}/slot_paths", slot_paths_schema, Layout(by_day("ts"))
        )
        self._spans = Table.open_or_create(
            spark, f"{location}/spans", _SESSION_SCHEMA, Layout(by_day("last_ts"))
        )
        self._bursts = Table.open_or_create(
            spark,
            location,
            f"{_SESSION_SCHEMA}, paths bigint",
            Layout(by_month("first_ts")),
        )

    def __call__(self, batch: MicroBatch) -> None:
        """Process a micro-batch. Sessions are written last, so a replay sees the same state as the first attempt."""
        min_ts, max_ts = batch.rows.agg(
            unix_micros(F.min("ts")), unix_micros(F.max("ts"))
        ).first()
        if max_ts is None or batch.is_in(self._spans):
            return
        prev_watermark = self._spans.properties.get(
            "open_from", min_ts - _CLOSING_DELAY_MICROS
        )
        watermark = max(prev_watermark, max_ts - _CLOSING_DELAY_MICROS)
        lookback_start = min(min_ts - _GAP_MICROS, prev_watermark)

        if not batch.is_in(self._paths):
            slot_paths = batch.rows.select(
                *_ORIGIN_KEY, _floor_to_slot("ts").alias("ts"), "path"
            ).distinct()
            self._paths.write(slot_paths, batch_id=batch.id)

        in_lookback = col(PARTITION_DAY) >= utc_day(
            timestamp_micros(lit(lookback_start))
        )
        affected_partitions = self._spans.partitions_of(
            self._spans.scan().filter(in_lookback)
        )
        existing_sessions = self._spans.read(affected_partitions).withColumn(
            "pending", unix_micros("last_ts") >= prev_watermark
        )
        sessions = batch.scratch.materialize(
            _merge_sessions(existing_sessions, batch.rows)
        )

        if not batch.is_in(self._bursts):
            should_publish = (
                col("pending")
                & (unix_micros("last_ts") < watermark)
                & (col("hits") >= self._min_hits)
            )
            self._publish(
                sessions.filter(should_publish),
                batch,
                may_overlap=lookback_start < prev_watermark,
            )
        self._spans.write(
            sessions,
            replacing=affected_partitions,
            batch_id=batch.id,
            open_from=watermark,
        )

    def _publish(
        self, closed_sessions: DataFrame, batch: MicroBatch, may_overlap: bool
    ) -> None:
        slot_starts = sequence(
            unix_micros(_floor_to_slot("first_ts")),
            unix_micros("last_ts"),
            lit(_GAP_MICROS),
        )
        slots = closed_sessions.withColumn("ts", explode(slot_starts)).withColumn(
            "ts", timestamp_micros("ts")
        )
        bursts = (
            filter_to_slot_range(self._paths.scan(), slots)
            .join(slots, _SLOT_KEY)
            .groupBy(*_ORIGIN_KEY, "first_ts", "last_ts", "hits")
            .agg(count_distinct("path").alias("paths"))
        )
        restated_partitions = (
            self._bursts.partitions_of(slots.withColumn("first_ts", col("ts")))
            if may_overlap
            else set()
        )
        published = self._bursts.read(restated_partitions).withColumn(
            "ts", _floor_to_slot("first_ts")
        )
        unaffected = published.join(slots, _SLOT_KEY, "left_anti").drop("ts")
        self._bursts.write(
            unaffected.unionByName(bursts),
            replacing=restated_partitions,
            batch_id=batch.id,
        )


def _floor_to_slot(ts_col: str) -> Column:
    micros = unix_micros(ts_col)
    return timestamp_micros(micros - pmod(micros, _GAP_MICROS))


def _merge_sessions(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge new requests into existing sessions. A session is ``pending`` if it was still open or has changed."""
    slots = requests.groupBy(*_ORIGIN_KEY, _floor_to_slot("ts")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("hits"),
        lit(True).alias("pending"),
    )
    window_seconds = (micros_between("first_ts", "last_ts") + _GAP_MICROS).cast(
        "decimal(18, 0)"
    ) / 1_000_000
    return (
        sessions.unionByName(slots.select(sessions.columns))
        .groupBy(
            *_ORIGIN_KEY, session_window("first_ts", make_interval(secs=window_seconds))
        )
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("hits").alias("hits"),
            bool_or("pending").alias("pending"),
        )
        .drop("session_window")
    )
