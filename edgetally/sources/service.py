"""Client for the analytics service's GraphQL API, which executors query in parallel with one request per chunk."""

import http.client
import logging
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from edgetally.functions.times import format_service_time
from edgetally.limits import GROUP_CAP
from edgetally.schemas import (
    DATASET_GROUPS,
    SAMPLED_DATASET,
    TOTALS_DATASET,
    Metric,
    sampled_group,
)
from edgetally.sources.landing import Source

Transport = Callable[[str], str]
"""Sends one request payload and returns the response body. Raises ``OSError`` if there is no response."""

TOKEN_VARIABLE = "EDGETALLY_API_TOKEN"
CONNECTIONS = 8
PROBE_GROUPS = 50


def live_source(
    transport: Transport,
    zones: DataFrame,
    connections: int = CONNECTIONS,
    metrics: Sequence[Metric] = (),
) -> Source:
    """Return a source that fetches chunks through ``transport`` with at most ``connections`` concurrent requests.

    Chunks that receive no response are omitted, leaving their run incomplete without blocking other runs. Pass
    ``get_collected_metrics(archive)`` as ``metrics`` to also request those fields.
    """

    def fetch_responses(chunks: DataFrame) -> DataFrame:
        responses = _send_requests(
            with_requests(chunks, zones, metrics), transport, connections
        )
        return responses.filter(col("body").isNotNull()).withColumn(
            "landed_at", current_timestamp()
        )

    return fetch_responses


def send_probes(
    transport: Transport,
    planned: DataFrame,
    zones: DataFrame,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Send each planned probe and add its response ``body``, or null if there is no response.

    Write the result to storage before using it, since recomputing it resends the requests.
    """
    queries = {
        dataset: _build_query(dataset, group, PROBE_GROUPS)
        for dataset, group in DATASET_GROUPS.items()
    }
    query = coalesce(
        *(
            when(col("dataset") == dataset, query_text)
            for dataset, query_text in queries.items()
        )
    )
    return _send_requests(
        _with_request(planned, zones, query, "window_since", "window_until"),
        transport,
        connections,
    )


def with_requests(
    chunks: DataFrame, zones: DataFrame, metrics: Sequence[Metric] = ()
) -> DataFrame:
    """Add the ``request`` payload to each chunk. Chunks of unlisted zones must not be queried and are dropped.

    Requests identify a zone by the ``zone_tag`` column of ``zones``, or by ``zone_id`` if that column is absent.
    """
    query = lit(_build_query(SAMPLED_DATASET, sampled_group(metrics), GROUP_CAP))
    return _with_request(chunks, zones, query, "chunk_since", "chunk_until")


def _with_request(
    df: DataFrame, zones: DataFrame, query: Column, since: str, until: str
) -> DataFrame:
    zone_tag = col("zone_tag" if "zone_tag" in zones.columns else "zone_id").cast(
        "string"
    )
    variables = struct(
        "zone",
        format_service_time(col(since)).alias("since"),
        format_service_time(col(until)).alias("until"),
    )
    request = to_json(struct(query.alias("query"), variables.alias("variables")))
    joined_df = df.join(zones.select("zone_id", zone_tag.alias("zone")), "zone_id")
    return joined_df.select(*df.columns, request.alias("request"))


def _build_query(dataset: str, group_type: str, limit: int) -> str:
    """Build a GraphQL query for exactly the fields in ``group_type``. Hourly totals are ordered newest first."""

    def build_selection_set(data_type: DataType) -> str:
        if isinstance(data_type, ArrayType):
            return build_selection_set(data_type.elementType)
        if isinstance(data_type, StructType):
            return (
                "{"
                + " ".join(
                    field.name + build_selection_set(field.dataType)
                    for field in data_type
                )
                + "}"
            )
        return ""

    order_by = ", orderBy: [datetime_DESC]" if dataset == TOTALS_DATASET else ""
    groups = f"{dataset}(limit: {limit}, filter: {{datetime_geq: $since, datetime_lt: $until}}{order_by})"
    zones = f"zones(filter: {{zoneTag: $zone}}) {{{groups} {build_selection_set(DataType.fromDDL(group_type))}}}"
    return (
        f"query ($zone: String!, $since: Time!, $until: Time!) {{viewer {{{zones}}}}}"
    )


def _send_requests(
    requests: DataFrame, transport: Transport, connections: int
) -> DataFrame:
    """Send each row's ``request`` and replace it with the response ``body``. Tasks buffer one response at a time."""
    column_index = requests.columns.index("request")

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, request in enumerate(batch["request"].to_pylist()):
                try:
                    body = transport(request)
                except OSError as error:
                    logging.getLogger(__name__).warning(
                        "a request got no response: %s", error
                    )
                    body = None
                yield batch.slice(row_index, 1).set_column(
                    column_index, "body", pa.array([body], pa.string())
                )

    output_schema = requests.withColumnRenamed("request", "body").schema.toNullable()
    return requests.repartition(connections, "request").mapInArrow(
        send_batches, output_schema
    )


def http_transport(
    endpoint: str,
    token_env_var: str = TOKEN_VARIABLE,
    timeout_seconds: float = 30,
    retry_pauses: tuple[float, ...] = (2, 10, 60),
) -> Transport:
    """Return a transport that POSTs requests to ``endpoint``.

    The token is read from each executor's environment, so it never appears in query plans or logs.

    Network errors, server errors and rate-limited requests are retried after each delay in ``retry_pauses``, in
    seconds. Any other HTTP error body is returned as a normal response and landed for the audits to evaluate.
    """

    def post_once(payload: str) -> str:
        request = urllib.request.Request(
            endpoint, payload.encode(), {"Content-Type": "application/json"}
        )
        request.add_unredirected_header(
            "Authorization", f"Bearer {os.environ[token_env_var]}"
        )
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
                return response.read().decode(errors="replace")
        except urllib.error.HTTPError as http_error:
            if (
                http_error.code == http.HTTPStatus.TOO_MANY_REQUESTS
                or http_error.code >= 500
            ):
                raise
            return http_error.read().decode(errors="replace")
        except http.client.HTTPException as error:
            raise OSError(f"broken response: {error!r}") from error

    def post_with_retries(payload: str) -> str:
        for delay in retry_pauses:
            try:
                return post_once(payload)
            except OSError:
                time.sleep(delay)
        return post_once(payload)

    return post_with_retries
