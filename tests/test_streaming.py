"""Tests that streaming jobs match their reference SQL regardless of arrival order, batch boundaries and restarts."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from edgetally.jobs.collect import rejected_runs
from edgetally.jobs.derived import QUARANTINE_DIR
from edgetally.schemas import INPUT_SCHEMAS
from edgetally.sources.archive import replace_window
from edgetally.sources.inputs import read_input, stream_files
from edgetally.sources.parquet import write_parquet
from edgetally.sources.table import Table
from edgetally.streaming import bursts, collector_status, ingest, live_totals, rollup
from tests.comparing import assert_tables_equal, compute_expected
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.rows import (
    NOW,
    make_arrow_table,
    at,
    make_response_body,
    make_chunk,
    fact,
    facts,
    make_sampled_group,
    make_request,
    values,
)

LOG, LANDED = "request_log", "landed_responses"

# Job name -> (input table, start function, paths of all output tables relative to the job's location).
JOBS = {
    "stream_ingest": (
        LANDED,
        ingest.start_ingest,
        ["/run_log", "", "/owners", "/settled", "/waiting"],
    ),
    "stream_collector_status": (
        LANDED,
        collector_status.start_collector_status,
        ["/failures", ""],
    ),
    "stream_rollup_hourly": (
        LOG,
        rollup.start_hourly_rollup,
        ["/seen", "/set_aside", "", "/open_hours"],
    ),
    "stream_scanner_bursts": (
        LOG,
        bursts.start_burst_detection,
        ["/slot_paths", "", "/spans"],
    ),
    "stream_daily_split": (LOG, live_totals.start_daily_split, ["/seen", ""]),
    "stream_top_blog": (LOG, live_totals.start_top_posts, ["/posts", ""]),
    "stream_new_scanner_paths": (LOG, live_totals.start_new_path_alerts, [""]),
}


class StreamHarness:
    """Write files to a source directory and restart a streaming job to process them."""

    def __init__(self, spark, base_dir: Path, job: str, **arguments):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.location = str(base_dir / "job")
        input_table, self.start, _ = JOBS[job]
        self.schema = INPUT_SCHEMAS[input_table]
        self.arguments = arguments
        self.inbox.mkdir()

    def add(self, *rows: tuple, days_old: int = 0) -> None:
        staging_file = self.inbox.with_name("draft")
        pq.write_table(make_arrow_table(self.schema, rows), staging_file)
        os.utime(staging_file, (time.time() - 86_400 * days_old,) * 2)
        staging_file.rename(self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")

    def run(self) -> None:
        stream_df = stream_files(
            self.spark, str(self.inbox), self.schema, batch_files=1
        )
        self.start(
            stream_df, location=self.location, **self.arguments
        ).awaitTermination()

    def deliver(self, *rows: tuple) -> None:
        self.add(*rows)
        self.run()

    def table(self, name: str = ""):
        return Table.open(self.spark, f"{self.location}/{name}").read()


@pytest.mark.parametrize("job", JOBS)
def test_matches_reference_with_out_of_order_backdated_files_and_interrupted_commits(
    spark, tmp_path, stop_before_publishing, job
):
    edge_case_rows = generate_edge_case_rows()
    input_dir = write_tables(tmp_path, edge_case_rows)
    input_table, _, output_paths = JOBS[job]
    job_kwargs = (
        {"facts": read_input(spark, input_dir, "requests_hourly")}
        if job == "stream_new_scanner_paths"
        else {}
    )
    harness = StreamHarness(spark, tmp_path, job, **job_kwargs)

    harness.deliver(*edge_case_rows[input_table][0::3])
    harness.add(*edge_case_rows[input_table][1::3], days_old=366)
    for output_path in output_paths:
        stop_before_publishing(harness.location + output_path)
        with pytest.raises(StreamingQueryException, match="stopped before publishing"):
            harness.run()
    harness.deliver(
        *edge_case_rows[input_table][2::3], *edge_case_rows[input_table][:50]
    )

    expected = compute_expected(input_dir, job)
    readers = {
        "stream_collector_status": lambda: collector_status.read_collector_status(
            spark, harness.location, NOW
        ),
        "stream_new_scanner_paths": lambda: live_totals.read_alerts(
            spark, harness.location
        ),
    }
    assert_tables_equal(
        readers.get(job, harness.table)().select(expected.column_names).toArrow(),
        expected,
    )


def test_deduplicates_across_batches_years_and_replay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("edgetally.sources.table.MAX_APPENDS", 3)
    harness = StreamHarness(spark, tmp_path, "stream_daily_split")
    for i in range(6):
        harness.add(
            make_request(i, at(i)), make_request(100 + i, at(days=400 * (i + 1)))
        )
    harness.deliver(make_request(0, at(0)), make_request(6, at(0), interval=10.0))
    # Delete the commit file so Spark replays the last batch even though it was fully written to the sink.
    for commit_file in Path(harness.location, "checkpoint", "commits").glob("*6*"):
        commit_file.unlink()
    harness.run()
    assert values(harness.table(), "total") == [(1.0,)] * 6 + [(16.0,)]


def test_alert_batch_writes_only_changed_rows_and_looks_up_only_new_paths(
    spark, tmp_path
):
    harness = StreamHarness(
        spark,
        tmp_path,
        "stream_new_scanner_paths",
        facts=facts(fact("/known")),
        buckets=1,
    )
    harness.deliver(
        *(make_request(i, at(i), path) for i, path in enumerate(["/known", "/a", "/b"]))
    )
    original_files = set(harness.table().inputFiles())
    harness.arguments["facts"] = facts(fact("/b"), fact("/c"))
    harness.deliver(make_request(7, at(-1), "/b", zone=5), make_request(8, NOW, "/c"))
    assert original_files < set(harness.table().inputFiles())
    assert values(harness.table().filter("batch_id = 1"), "path") == [("/b",), ("/c",)]
    assert values(live_totals.read_alerts(spark, harness.location)) == [
        ("/a", at(1), 1, 1),
        ("/b", at(-1), 5, 2),
    ]


def test_ingest_buffers_incomplete_runs_and_older_run_cannot_overwrite_newer(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "stream_ingest", as_of=NOW)
    first_chunk = make_chunk(
        5, -30, -6, make_response_body(make_sampled_group(-30, "/blog/a")), total=2
    )
    harness.deliver(
        first_chunk,
        make_chunk(9, -2, 0, make_response_body()),
        make_chunk(10, -4, 0, "<html>"),
    )
    assert harness.table().isEmpty()
    harness.deliver(
        make_chunk(
            5,
            -6,
            0,
            make_response_body(
                make_sampled_group(-3), make_sampled_group(-1, "/overruled")
            ),
            total=2,
        )
    )
    harness.deliver(first_chunk)
    assert values(harness.table(), "ts", "run_seq") == [(at(-30), 5), (at(-3), 5)]
    assert harness.table("waiting").isEmpty()
    assert values(rejected_runs(spark, harness.location), "run_seq", "outcome") == [
        (10, "bad_response")
    ]
    assert values(spark.sql("SELECT path FROM v_top_blog_30d")) == [("/blog/a",)]


def test_running_ingest_preserves_external_writes_and_does_not_rewrite_abandoned_runs(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "stream_ingest")
    harness.add(
        make_chunk(1, -4, 0, make_response_body(make_sampled_group(-4))),
        make_chunk(2, -30, -6, make_response_body(), total=2, landed=-48),
    )
    query = ingest.start_ingest(
        stream_files(spark, str(harness.inbox), harness.schema),
        harness.location,
        every="1 second",
    )
    try:
        query.processAllAvailable()
        abandoned_files = harness.table("waiting").inputFiles()
        replace_window(facts(fact(hour=-9)), harness.location, at(-9), at(-8))
        harness.add(make_chunk(3, -1, 0, make_response_body(make_sampled_group(-1))))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(harness.table(), "ts", "run_seq") == [
        (at(-9), None),
        (at(-4), 1),
        (at(-1), 3),
    ]
    assert abandoned_files and harness.table("waiting").inputFiles() == abandoned_files


def test_rollup_appends_each_hour_once_when_finalized(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_rollup_hourly")
    on_time_request = make_request(1, at(0.5))
    harness.deliver(
        on_time_request,
        make_request(2, at(4, seconds=-1)),
        make_request(3, at(9), status=None),
    )
    assert harness.table().isEmpty()
    harness.deliver(
        make_request(4, at(0), received=at(4, seconds=-1), interval=1.5),
        make_request(5, at(4)),
    )
    assert values(harness.table(), "ts", "count", "est_requests") == [(at(0), 2, 2)]
    published_files = set(harness.table().inputFiles())

    harness.deliver(
        on_time_request, make_request(6, at(0), received=at(4)), make_request(7, at(7))
    )
    assert values(harness.table(), "ts", "count") == [(at(0), 2), (at(3), 1)]
    assert published_files < set(harness.table().inputFiles())
    assert values(harness.table(QUARANTINE_DIR), "request_id", "reason") == [
        (3, "no_status"),
        (6, "too_late"),
    ]


def test_rollup_avoids_collect_and_pushes_down_time_filters(
    spark, tmp_path, monkeypatch
):
    def capture_plan_and_write(df, location, partition_by):
        plans[location.rpartition("/data/")[0].rpartition("/")[2]] = (
            df._jdf.queryExecution().simpleString()
        )
        write_parquet(df, location, partition_by)

    def fail_on_collect(df):
        raise AssertionError(f"a scan only for {df.columns}")

    plans = {}
    harness = StreamHarness(spark.newSession(), tmp_path, "stream_rollup_hourly")
    harness.spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    monkeypatch.setattr("edgetally.sources.table.write_parquet", capture_plan_and_write)
    monkeypatch.setattr(type(spark.range(0)), "collect", fail_on_collect)
    harness.deliver(make_request(1, at(0)), make_request(2, at(9)))
    assert "LessThan(ts," in plans["job"]
    assert "GreaterThanOrEqual(ts," in plans["open_hours"]


def test_only_new_accepted_requests_advance_watermark(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_rollup_hourly")
    request_with_nulls = make_request(
        1, at(1, microseconds=-1), None, country=None, interval=None, size=None
    )
    harness.add()
    harness.add(make_request(2, at(20), status=None))
    harness.add(
        request_with_nulls,
        request_with_nulls,
        make_request(3, at(1), ""),
        make_request(4, at(4)),
    )
    harness.add(request_with_nulls, make_request(4, at(4)))
    harness.add()
    harness.deliver(
        make_request(5, at(20), received=at(30)), make_request(6, None, received=at(20))
    )
    assert values(harness.table().drop("weight")) == [
        (1, at(0), "", "", 200, 1, 1.0, 1, 0)
    ]
    assert values(harness.table("open_hours"), "ts", "count") == [
        (at(1), 1),
        (at(4), 1),
    ]
    assert values(harness.table(QUARANTINE_DIR), "request_id", "reason") == [
        (2, "no_status"),
        (5, "too_late"),
    ]


def test_late_request_merges_two_bursts(spark, tmp_path):
    def make_scanner_request(request_id: int, minute: float, path: str = "/x") -> tuple:
        return make_request(request_id, at(minutes=minute), path)

    def read_published_bursts() -> list[tuple]:
        return values(harness.table(), "first_ts", "last_ts", "hits", "paths")

    harness = StreamHarness(spark, tmp_path, "stream_scanner_bursts", min_hits=2)
    harness.deliver(
        make_scanner_request(1, -10),
        make_scanner_request(2, -5, "/y"),
        make_scanner_request(3, 5),
        make_scanner_request(4, 5),
        make_scanner_request(5, 180),
    )
    assert read_published_bursts() == []
    harness.deliver(make_scanner_request(6, 190.001))
    assert read_published_bursts() == [
        (at(minutes=-10), at(minutes=-5), 2, 2),
        (at(minutes=5), at(minutes=5), 2, 1),
    ]
    harness.deliver(make_scanner_request(7, 0, "/z"))
    assert read_published_bursts() == [(at(minutes=-10), at(minutes=5), 5, 3)]


def test_post_reenters_top_posts_with_cumulative_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("edgetally.sources.table.MAX_APPENDS", 2)
    harness = StreamHarness(spark, tmp_path, "stream_top_blog", limit=1)
    harness.deliver(
        make_request(1, NOW, "/blog/a", interval=2.0),
        make_request(2, NOW, "/blog/b", interval=3.0),
    )
    assert values(harness.table()) == [(1, 1, "/blog/b", 3.0)]
    harness.deliver(
        make_request(3, at(-9000), "/blog/a", interval=1.5),
        make_request(2, NOW, "/blog/b", interval=3.0),
    )
    assert values(harness.table()) == [(1, 1, "/blog/a", 3.5)]
    harness.deliver(make_request(4, NOW, "/blog/b"))
    assert values(harness.table()) == [(1, 1, "/blog/b", 4.0)]
    assert values(harness.table("posts"), "path", "batch_id") == [
        ("/blog/a", 1),
        ("/blog/b", 0),
        ("/blog/b", 2),
    ]
