"""Explicit schemas for all inputs. Avoiding schema inference saves an extra scan and prevents schema drift."""

from collections.abc import Sequence
from typing import NamedTuple

FACTS_SCHEMA = """
    zone_id bigint, ts timestamp, path string, country string, status smallint,
    count bigint, sample_interval double, est_requests bigint, bytes bigint
"""
FACT_KEY = ["zone_id", "ts", "path", "country", "status"]
FACT_MEASURES = ["count", "sample_interval", "est_requests", "bytes"]
FACT_COLUMNS = FACT_KEY + FACT_MEASURES
ZONE_HOUR_KEY = ["zone_id", "ts"]

# Time-partitioned tables use the last UTC day a partition covers as its partition value, so the same filter on
# this column prunes both daily and monthly layouts.
PARTITION_DAY = "last_day"
PARTITION_HOUR = "hour_of_day"
PARTITION_BUCKET = "hash_bucket"
PARTITION_COLUMNS = [PARTITION_DAY, PARTITION_HOUR, PARTITION_BUCKET]

REQUEST_LOG_SCHEMA = """
    request_id bigint, zone_id bigint, ts timestamp, received_at timestamp, path string, country string,
    status smallint, sample_interval double, bytes bigint
"""
COLLECTOR_RUNS_SCHEMA = """
    run_seq bigint, zone_id bigint, started_at timestamp, hours_arg int, since_arg string, until_arg string
"""
LANDED_RESPONSES_SCHEMA = """
    run_seq bigint, zone_id bigint, chunk_since timestamp, chunk_until timestamp, chunk_total int,
    landed_at timestamp, body string
"""
PROBE_RESPONSES_SCHEMA = """
    probe_id bigint, zone_id bigint, dataset string, window_since timestamp, window_until timestamp,
    body string
"""
IMPORTED_FACTS_SCHEMA = f"row_id bigint, {FACTS_SCHEMA}"
ZONES_SCHEMA = "zone_id bigint, origin string"
PATH_LABELS_SCHEMA = (
    "label_id bigint, path string, is_scanner boolean, labeled_at timestamp"
)
PATH_RULES_SCHEMA = """
    rule_id bigint, rule_set string, priority int, match_kind string, pattern string, category string
"""
GEO_REGIONS_SCHEMA = "region_key string, name string"

INPUT_SCHEMAS = {
    "requests_hourly": FACTS_SCHEMA,
    "request_log": REQUEST_LOG_SCHEMA,
    "collector_runs": COLLECTOR_RUNS_SCHEMA,
    "landed_responses": LANDED_RESPONSES_SCHEMA,
    "probe_responses": PROBE_RESPONSES_SCHEMA,
    "imported_hourly": IMPORTED_FACTS_SCHEMA,
    "zones": ZONES_SCHEMA,
    "path_labels": PATH_LABELS_SCHEMA,
    "path_rules": PATH_RULES_SCHEMA,
    "geo_regions": GEO_REGIONS_SCHEMA,
}

# The analytics service's two datasets and their group fields. All values are read as strings because the service
# may quote a number or format an integer as 5.0.
SAMPLED_DATASET = "httpRequestsAdaptiveGroups"
TOTALS_DATASET = "httpRequests1hGroups"

SAMPLED_FIELDS = (
    "count",
    "avg.sampleInterval",
    "sum.edgeResponseBytes",
    "dimensions.datetimeHour",
    "dimensions.clientRequestPath",
    "dimensions.clientCountryName",
    "dimensions.edgeResponseStatus",
)


class Metric(NamedTuple):
    """An additional archive column and its source field in a sampled group, such as ``sum.visits``."""

    column: str
    data_type: str
    field: str


def sampled_group(metrics: Sequence[Metric] = ()) -> str:
    """Return the DDL struct type of a sampled group, including the given metrics' fields."""
    field_tree = {}
    for field in [*SAMPLED_FIELDS, *(metric.field for metric in metrics)]:
        node = field_tree
        for name in field.split("."):
            node = node.setdefault(name, {})

    def to_ddl(node: dict) -> str:
        fields_ddl = ", ".join(
            f"{name}: {to_ddl(child)}" for name, child in node.items()
        )
        return f"struct<{fields_ddl}>" if node else "string"

    return to_ddl(field_tree)


TOTALS_GROUP = """struct<
    sum: struct<
        requests: string, bytes: string,
        countryMap: array<struct<clientCountryName: string, requests: string>>,
        responseStatusMap: array<struct<edgeResponseStatus: string, requests: string>>
    >,
    dimensions: struct<datetime: string>
>"""
DATASET_GROUPS = {SAMPLED_DATASET: sampled_group(), TOTALS_DATASET: TOTALS_GROUP}

# A probe can query either dataset, so its group schema combines the fields of both.
PROBE_GROUP = """struct<
    count: string,
    avg: struct<sampleInterval: string>,
    sum: struct<
        edgeResponseBytes: string, requests: string, bytes: string,
        countryMap: array<struct<clientCountryName: string, requests: string>>,
        responseStatusMap: array<struct<edgeResponseStatus: string, requests: string>>
    >,
    dimensions: struct<
        datetimeHour: string, clientRequestPath: string, clientCountryName: string,
        edgeResponseStatus: string, datetime: string
    >
>"""
