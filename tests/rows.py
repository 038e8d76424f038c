"""Helpers for building small test inputs. All sites, paths and responses in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgetally import schemas
from edgetally.operators.chunks import parse_chunks
from edgetally.operators.reports import classify

NOW = datetime(2024, 1, 31, tzinfo=UTC)


def at(hours: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from ``NOW``."""
    return NOW + timedelta(hours=hours, **more)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def fact(
    path="/",
    requests=1,
    hour=-1,
    zone=1,
    country="US",
    status=200,
    count=1,
    interval=1.0,
    size=100,
):
    return (zone, at(hour), path, country, status, count, interval, requests, size)


def facts(*rows: tuple) -> DataFrame:
    return make_df(schemas.FACTS_SCHEMA, rows)


def make_classified_df(*rows: tuple) -> DataFrame:
    return classify(facts(*rows))


def zones(*zone_ids: int) -> DataFrame:
    return make_df(
        schemas.ZONES_SCHEMA,
        [(zone, f"https://site-{zone}.example") for zone in zone_ids],
    )


def make_request(
    request_id,
    ts,
    path="/",
    zone=1,
    country="US",
    status=200,
    interval=1.0,
    size=100,
    received=None,
):
    return (request_id, zone, ts, received or ts, path, country, status, interval, size)


def make_request_log_df(*rows: tuple) -> DataFrame:
    return make_df(schemas.REQUEST_LOG_SCHEMA, rows)


def format_api_timestamp(hour: float) -> str:
    return f"{at(hour):%Y-%m-%dT%H:%M:%SZ}"


def make_sampled_group(
    hour: Any = -1, path: Any = "/", count: Any = 1, interval: Any = 1, **overrides: Any
) -> dict:
    """Build a sampled group in the API response format. ``overrides`` may set country, status and size."""
    return {
        "count": count,
        "avg": {"sampleInterval": interval},
        "sum": {"edgeResponseBytes": overrides.get("size", 100)},
        "dimensions": {
            "datetimeHour": (
                format_api_timestamp(hour) if isinstance(hour, int | float) else hour
            ),
            "clientRequestPath": path,
            "clientCountryName": overrides.get("country", "US"),
            "edgeResponseStatus": overrides.get("status", 200),
        },
    }


def make_totals_group(
    hour: int | None, requests: int | None, countries=(), statuses=(), **sums: Any
) -> dict:
    """Build an unsampled group. ``countries`` and ``statuses`` hold (code, request count) pairs."""
    return {
        "dimensions": {
            "datetime": None if hour is None else format_api_timestamp(hour)
        },
        "sum": {
            "requests": requests,
            "countryMap": [
                {"clientCountryName": code, "requests": count}
                for code, count in countries
            ],
            "responseStatusMap": [
                {"edgeResponseStatus": code, "requests": count}
                for code, count in statuses
            ],
            **sums,
        },
    }


def make_response_body(
    *groups: Any, dataset: str = schemas.SAMPLED_DATASET, errors: Any = None
) -> str:
    return json.dumps(
        {"data": {"viewer": {"zones": [{dataset: groups}]}}, "errors": errors}
    )


def make_chunk(run_id, since, until, body, zone=1, total=1, landed=0):
    return (run_id, zone, at(since), at(until), total, at(landed), body)


def make_landed_df(*rows: tuple) -> DataFrame:
    return make_df(schemas.LANDED_RESPONSES_SCHEMA, rows)


def make_chunks_df(*rows: tuple) -> DataFrame:
    return parse_chunks(make_landed_df(*rows))


def make_totals_probe(probe_id: int, *groups: dict, zone: int = 1) -> tuple:
    return (
        probe_id,
        zone,
        schemas.TOTALS_DATASET,
        at(-24),
        NOW,
        make_response_body(*groups, dataset=schemas.TOTALS_DATASET),
    )


def probes(*rows: tuple) -> DataFrame:
    return make_df(schemas.PROBE_RESPONSES_SCHEMA, rows)
