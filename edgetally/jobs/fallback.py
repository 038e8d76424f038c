"""Store the service's unsampled totals alongside the archive as a fallback for missing hours.

The totals have no paths and therefore no categories, so they live in a separate table that category reports exclude.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from edgetally.jobs.derived import merge_hourly_totals
from edgetally.operators.probes import plan_totals_requests, explode_totals
from edgetally.operators.responses import is_valid_response, parse_response_bodies
from edgetally.operators.totals import hourly_totals
from edgetally.schemas import PROBE_RESPONSES_SCHEMA, TOTALS_DATASET, ZONE_HOUR_KEY
from edgetally.sources.archive import open_archive, read_archive
from edgetally.sources.files import Folder
from edgetally.sources.inputs import read_responses
from edgetally.sources.json_lines import append_json
from edgetally.sources.landing import get_attempt_folder
from edgetally.sources.scratch import ScratchFolder
from edgetally.sources.table import Layout, Table, by_month

TotalsSource = Callable[[DataFrame], DataFrame]
"""Adds the response ``body``, or null, to each planned request, as ``service.send_probes`` does."""

_TOTALS_TABLE = "fallback"
_FAILURES_TABLE = "fallback/failures"
_REQUEST_KEY = ["probe_id", "zone_id", "window_since"]
_FAILURE_SCHEMA = """
    probe_id bigint, zone_id bigint, window_since timestamp, window_until timestamp, verdict string, messages string
"""


def collect_fallback(
    location: str,
    zones: DataFrame,
    source: TotalsSource,
    landing: str,
    started_at: datetime,
    hours: int | None = None,
    since: str | None = None,
    until: str | None = None,
) -> None:
    """Fetch a window of any length for every zone, write the responses to the landing folder and load them.

    Rerunning with the same arguments retries only the requests that got no response.
    """
    spark = zones.sparkSession
    folder = get_attempt_folder(landing, started_at)
    requests = plan_totals_requests(zones, started_at, hours, since, until)
    if Folder(spark, folder).find_last("*.json"):
        responses = read_responses(spark, folder, PROBE_RESPONSES_SCHEMA).filter(
            col("body").isNotNull()
        )
        requests = requests.join(responses, _REQUEST_KEY, "left_anti")
    append_json(source(requests), folder)
    load_fallback(location, read_responses(spark, folder, PROBE_RESPONSES_SCHEMA))


def load_fallback(location: str, responses: DataFrame) -> None:
    """Upsert the totals from landed responses alongside the archive at ``location``, and record failed requests.

    The latest response is kept for each hour, so loads are idempotent, order-independent and safe to retry.
    """
    spark = responses.sparkSession
    totals = responses.filter(col("dataset") == TOTALS_DATASET)
    open_archive(spark, location)
    merge_hourly_totals(totals, f"{location}/{_TOTALS_TABLE}")
    failures_table = Table.open_or_create(
        spark,
        f"{location}/{_FAILURES_TABLE}",
        _FAILURE_SCHEMA,
        Layout(by_month("window_since")),
    )
    with ScratchFolder(spark) as scratch:
        parsed_df = scratch.materialize(
            parse_response_bodies(totals, "struct<>")
            .to(failures_table.schema)
            .distinct()
        )
        failed_df = parsed_df.join(
            parsed_df.filter(is_valid_response()), _REQUEST_KEY, "left_anti"
        )
        failures_table.replace(parsed_df.select(_REQUEST_KEY), failed_df)


def read_failed_requests(spark: SparkSession, location: str) -> DataFrame:
    """Read the totals requests that have no valid response, with their ``verdict`` and the service's ``messages``."""
    return Table.open(spark, f"{location}/{_FAILURES_TABLE}").read()


def read_totals_with_fallback(spark: SparkSession, location: str) -> DataFrame:
    """Return hourly totals tagged with their ``source``: the archive where it has the hour, otherwise the fallback."""
    facts = read_archive(spark, location)
    fallback_df = Table.open(spark, f"{location}/{_TOTALS_TABLE}").read()
    fallback_df = fallback_df.join(
        facts.select(ZONE_HOUR_KEY).distinct(), ZONE_HOUR_KEY, "left_anti"
    )
    fallback_totals = explode_totals(fallback_df).groupBy(
        *ZONE_HOUR_KEY, "breakdown", "item"
    )
    fallback_totals = fallback_totals.agg(
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")
    )
    sampled_totals = hourly_totals(facts).withColumn("source", lit("sampled"))
    combined_totals = sampled_totals.unionByName(
        fallback_totals.withColumn("source", lit("fallback"))
    )
    return combined_totals.select(
        *ZONE_HOUR_KEY, "breakdown", "item", "source", "requests", "bytes"
    )
