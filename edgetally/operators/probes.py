"""Plan probe requests to the analytics service and parse the responses, including unsampled hourly totals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    inline,
    lit,
    max_by,
    nullif,
    posexplode,
    struct,
    transform,
    when,
)

from edgetally.functions.numbers import parse_integer, parse_number, sample_weight
from edgetally.functions.times import hours_between, parse_service_time
from edgetally.operators.periods import validate_choices
from edgetally.operators.responses import parse_response_bodies
from edgetally.operators.windows import plan_chunks, resolve_windows, start_runs
from edgetally.schemas import (
    DATASET_GROUPS,
    PROBE_GROUP,
    SAMPLED_DATASET,
    TOTALS_DATASET,
    ZONE_HOUR_KEY,
)

PREVIEW_GROUPS = 10
PROBE_HOURS = 24


def plan_probes(
    zones: DataFrame, started_at: datetime, dataset: str, hours: int = PROBE_HOURS
) -> DataFrame:
    """Plan one probe request per zone, covering a dataset's last complete ``hours``."""
    validate_choices(dataset, DATASET_GROUPS, "dataset")
    probe_windows = resolve_windows(start_runs(zones, started_at, hours))
    return probe_windows.select(
        "run_seq", "zone_id", lit(dataset), "since", "until"
    ).toDF("probe_id", "zone_id", "dataset", "window_since", "window_until")


def plan_totals_requests(
    zones: DataFrame,
    started_at: datetime,
    hours: int | None = None,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Plan requests for each zone's hourly totals in one-day chunks, since a response holds at most 50 hours."""
    return plan_chunks(start_runs(zones, started_at, hours, since, until)).select(
        (col("run_seq") + col("chunk_no")).alias("probe_id"),
        "zone_id",
        lit(TOTALS_DATASET).alias("dataset"),
        col("chunk_since").alias("window_since"),
        col("chunk_until").alias("window_until"),
    )


def _explode_probe_groups(probes: DataFrame, dataset: str) -> DataFrame:
    parsed = parse_response_bodies(
        probes.filter(col("dataset") == dataset), PROBE_GROUP
    )
    groups = parsed.select(
        "probe_id", "zone_id", posexplode("groups").alias("index", "group")
    )
    return groups.select(
        "probe_id", (col("index") + 1).alias("group_no"), "zone_id", "group.*"
    )


def build_probe_report(probes: DataFrame) -> DataFrame:
    """Report each probe's verdict, group count and number of groups with a non-empty path."""
    groups_with_path = F.filter(
        "groups", lambda group: group["dimensions"]["clientRequestPath"] != ""
    )
    return parse_response_bodies(probes, PROBE_GROUP).select(
        "probe_id",
        "zone_id",
        "dataset",
        hours_between("window_since", "window_until").alias("window_hours"),
        "verdict",
        "group_count",
        array_size(groups_with_path).alias("path_groups"),
        "messages",
    )


def preview_groups(probes: DataFrame, limit: int = PREVIEW_GROUPS) -> DataFrame:
    """Return the first ``limit`` groups of each sampled probe as received. The estimate is truncated, not rounded."""
    count = parse_integer(col("count"))
    interval = sample_weight(parse_number(col("avg.sampleInterval")))
    return (
        _explode_probe_groups(probes, SAMPLED_DATASET)
        .filter(col("group_no") <= limit)
        .select(
            "probe_id",
            "group_no",
            col("dimensions.datetimeHour").alias("hour_text"),
            col("dimensions.clientRequestPath").alias("path"),
            col("dimensions.clientCountryName").alias("country"),
            parse_integer(col("dimensions.edgeResponseStatus"))
            .try_cast("int")
            .alias("status"),
            count.alias("count"),
            interval.alias("sample_interval"),
            (count * interval).try_cast("bigint").alias("est_requests"),
            parse_integer(col("sum.edgeResponseBytes")).alias("bytes"),
        )
    )


def parse_totals_records(probes: DataFrame) -> DataFrame:
    """Parse one record per unsampled group. ``countries`` and ``statuses`` are arrays of (item, requests)."""

    def build_entry(item: Column, requests: Column) -> Column:
        return struct(
            coalesce(item, lit("")).alias("item"),
            parse_integer(requests).alias("requests"),
        )

    def parse_country_entry(raw_entry: Column) -> Column:
        return build_entry(raw_entry["clientCountryName"], raw_entry["requests"])

    def parse_status_entry(raw_entry: Column) -> Column:
        return build_entry(
            parse_integer(raw_entry["edgeResponseStatus"]).cast("string"),
            raw_entry["requests"],
        )

    edge_bytes = nullif(parse_integer(col("sum.edgeResponseBytes")), lit(0))
    return _explode_probe_groups(probes, TOTALS_DATASET).select(
        "probe_id",
        "group_no",
        "zone_id",
        parse_service_time(col("dimensions.datetime")).alias("ts"),
        parse_integer(col("sum.requests")).alias("requests"),
        coalesce(edge_bytes, parse_integer(col("sum.bytes"))).alias("bytes"),
        transform("sum.countryMap", parse_country_entry).alias("countries"),
        transform("sum.responseStatusMap", parse_status_entry).alias("statuses"),
    )


def explode_totals(records: DataFrame) -> DataFrame:
    """Explode each record into a ``total`` row plus a row per ``country`` and ``status`` entry, without aggregating."""

    def build_row(
        breakdown: str, entry_no: Column, item: Column, requests: Column
    ) -> Column:
        return struct(
            lit(breakdown).alias("breakdown"),
            entry_no.alias("entry_no"),
            item.alias("item"),
            requests.alias("requests"),
        )

    def build_rows(breakdown: str, entries_col: str) -> Column:
        rows = transform(
            entries_col,
            lambda entry, i: build_row(
                breakdown, i + 1, entry["item"], entry["requests"]
            ),
        )
        return coalesce(rows, array())

    total = array(build_row("total", lit(0), lit(""), col("requests")))
    all_rows = concat(
        total, build_rows("country", "countries"), build_rows("status", "statuses")
    )
    return records.select(
        "probe_id", "group_no", *ZONE_HOUR_KEY, "bytes", inline(all_rows)
    ).select(
        "probe_id",
        "group_no",
        "breakdown",
        "entry_no",
        *ZONE_HOUR_KEY,
        "item",
        "requests",
        when(col("breakdown") == "total", col("bytes")).alias("bytes"),
    )


def get_latest_totals(records: DataFrame) -> DataFrame:
    """Return the full latest record for each zone and hour, by ``probe_id`` and then ``group_no``."""
    record = struct(
        "probe_id", "group_no", "requests", "bytes", "countries", "statuses"
    )
    latest = max_by(record, struct("probe_id", "group_no")).alias("latest")
    return (
        records.filter(col("ts").isNotNull())
        .groupBy(ZONE_HOUR_KEY)
        .agg(latest)
        .select(*ZONE_HOUR_KEY, "latest.*")
    )
