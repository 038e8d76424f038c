"""Plans that run a streaming job until all available input is processed and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from edgetally.plans.inputs import as_of, load_current_rules, facts, get_feed_layout
from edgetally.schemas import FACT_COLUMNS
from edgetally.sources.inputs import stream_input
from edgetally.sources.scratch import ScratchFolder
from edgetally.sources.table import Table
from edgetally.streaming import bursts, collector_status, ingest, live_totals, rollup


def _stream_request_log(spark: SparkSession, folder: str) -> DataFrame:
    return stream_input(spark, folder, "request_log")


def _request_log_settings(spark: SparkSession, folder: str) -> dict:
    return {
        "rules": load_current_rules(spark, folder),
        "layout": get_feed_layout(spark, folder, "request_log"),
    }


def _stream_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return stream_input(spark, folder, "landed_responses")


def _await_and_read_table(
    spark: SparkSession, job: StreamingQuery, location: str
) -> DataFrame:
    job.awaitTermination()
    return Table.open(spark, location).read()


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest collector runs into a new archive as they land."""
    location = ScratchFolder(spark) / "archive"
    layout = get_feed_layout(spark, folder, "landed_responses")
    rules = load_current_rules(spark, folder)
    query = ingest.start_ingest(
        _stream_landed_responses(spark, folder),
        location,
        layout=layout,
        rules=rules,
        as_of=as_of(spark),
    )
    return _await_and_read_table(spark, query, location)


def stream_collector_status(spark: SparkSession, folder: str) -> DataFrame:
    """Track each zone's last valid response, subsequent failures and collector liveness."""
    location = ScratchFolder(spark) / "status"
    collector_status.start_collector_status(
        _stream_landed_responses(spark, folder), location
    ).awaitTermination()
    return collector_status.read_collector_status(spark, location, as_of(spark))


def stream_rollup_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the request log stream into fact rows for finalized hourly windows."""
    location = ScratchFolder(spark) / "archive"
    layout = get_feed_layout(spark, folder, "request_log")
    query = rollup.start_hourly_rollup(
        _stream_request_log(spark, folder), location, layout=layout
    )
    return _await_and_read_table(spark, query, location).select(FACT_COLUMNS)


def stream_daily_split(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's daily blog, site and spam totals from the request log stream."""
    location = ScratchFolder(spark) / "daily"
    query = live_totals.start_daily_split(
        _stream_request_log(spark, folder),
        location,
        **_request_log_settings(spark, folder)
    )
    return _await_and_read_table(spark, query, location).drop("weights")


def stream_top_blog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's 15 most-read posts in the request log stream."""
    location = ScratchFolder(spark) / "board"
    query = live_totals.start_top_posts(
        _stream_request_log(spark, folder),
        location,
        **_request_log_settings(spark, folder)
    )
    return _await_and_read_table(spark, query, location)


def stream_new_scanner_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spam paths in the request log stream that are not in the archive."""
    location = ScratchFolder(spark) / "alerts"
    settings = _request_log_settings(spark, folder)
    query = live_totals.start_new_path_alerts(
        _stream_request_log(spark, folder), facts(spark, folder), location, **settings
    )
    query.awaitTermination()
    return live_totals.read_alerts(spark, location)


def stream_scanner_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect completed bursts of scanner requests in the request log stream."""
    location = ScratchFolder(spark) / "bursts"
    query = bursts.start_burst_detection(
        _stream_request_log(spark, folder),
        location,
        **_request_log_settings(spark, folder)
    )
    return _await_and_read_table(spark, query, location)
