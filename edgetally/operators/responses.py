"""Parse the analytics service's JSON responses."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)

from edgetally.functions.evaluation import with_pushdown_barrier, let
from edgetally.schemas import DATASET_GROUPS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_response_bodies(responses: DataFrame, group_type: str) -> DataFrame:
    """Replace ``body`` with its parsed ``verdict``, error ``messages``, ``groups`` and ``group_count``.

    The verdict is the first applicable of unreadable, errors, no_zones, no_dataset, no_groups and ok. Only
    the last two have groups, which are read from the response's first zone under the row's ``dataset``.
    """
    fast_parse, response = _parse_body(group_type)
    parsed = responses.withColumn("quick", fast_parse).withColumn(
        "response", with_pushdown_barrier(response)
    )
    return parsed.withColumns(_verdict_columns()).drop("body", "quick", "response")


def is_valid_response() -> Column:
    """Check whether the response is successful, even if it reports no traffic."""
    return col("verdict").isin("ok", "no_groups")


@cache
def _parse_body(group_type: str) -> tuple[Column, Column]:
    """Return expressions for the fast-path parse (the ``quick`` column) and the response derived from it.

    The response is null unless the body is a single well-formed object. Spark's parsers ignore anything after the
    first JSON value, so the body is wrapped in an object with a trailing sentinel field that proves it was fully
    read. A single typed parse is fast and skips unknown fields, but discards an entire array when one element
    does not match the schema. Those bodies fall back to level-by-level parsing.
    """
    dataset_fields = ", ".join(
        f"{name}: array<{group_type}>" for name in DATASET_GROUPS
    )
    response_type = f"""struct<
        data: struct<viewer: struct<zones: array<struct<{dataset_fields}>>>>, errors: array<struct<message: string>>
    >"""
    wrapped = concat(lit('{"bodies":['), "body", lit('],"complete":true}'))
    wrapper_type = (
        f"struct<bodies: array<{response_type}>, complete: boolean, misfit: string>"
    )
    fast_parse = from_json(
        wrapped,
        wrapper_type,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misfit"},
    )
    untyped_parse = from_json(
        wrapped,
        "struct<bodies: array<string>, complete: boolean>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_body(wrapper: Column) -> Column:
        bodies = wrapper["bodies"]
        return when(wrapper["complete"] & (array_size(bodies) == 1), get(bodies, 0))

    typed_body = unwrap_body(col("quick"))
    zones = typed_body["data"]["viewer"]["zones"]
    groups = coalesce(
        *(when(col("dataset") == name, get(zones, 0)[name]) for name in DATASET_GROUPS)
    )
    typed_response = when(
        typed_body.isNotNull(),
        _response_struct(zones, groups, typed_body["errors"]["message"]),
    )
    fallback_response = let(
        let(untyped_parse, unwrap_body),
        lambda text: when(text.isNotNull(), _parse_by_level(text, group_type)),
    )
    matches_schema = col("quick.misfit").isNull() & col("dataset").isin(*DATASET_GROUPS)
    return fast_parse, when(matches_schema, typed_response).when(
        col("body").rlike(r"\A\s*\{"), fallback_response
    )


def _parse_by_level(document: Column, group_type: str) -> Column:
    """Parse a well-formed JSON object level by level, so only values that do not match the schema become null."""

    def get_field(text: Column, name: str) -> Column:
        return from_json(text, f"struct<{name}: string>")[name]

    def get_dataset(zone: Column) -> Column:
        entries = map_entries(from_json(zone, "map<string, string>"))
        return try_element_at(
            F.filter(entries, lambda entry: entry["key"] == col("dataset")), lit(-1)
        )["value"]

    def parse_array(text: Column) -> Column:
        return from_json(text, "array<string>")

    def parse_group(text: Column) -> Column:
        # Variant parsing is more tolerant of type mismatches than from_json, but rejects duplicate keys.
        return coalesce(
            try_variant_get(try_parse_json(text), "$", group_type),
            from_json(text, group_type),
        )

    def build_response(zones: Column) -> Column:
        groups = transform(parse_array(get_dataset(get(zones, 0))), parse_group)
        messages = transform(
            parse_array(get_field(document, "errors")),
            lambda error: get_field(error, "message"),
        )
        return _response_struct(zones, groups, messages)

    return let(
        parse_array(
            get_field(get_field(get_field(document, "data"), "viewer"), "zones")
        ),
        build_response,
    )


def _response_struct(zones: Column, groups: Column, messages: Column) -> Column:
    return struct(
        array_size(zones).alias("zones"),
        groups.alias("groups"),
        messages.alias("messages"),
    )


@cache
def _verdict_columns() -> dict[str, Column]:
    has_errors = coalesce(array_size("response.messages") > 0, lit(False))
    groups = when(~has_errors, col("response.groups"))
    verdict = (
        when(col("response").isNull(), "unreadable")
        .when(has_errors, "errors")
        .when(zeroifnull("response.zones") == 0, "no_zones")
        .when(groups.isNull(), "no_dataset")
        .when(array_size(groups) == 0, "no_groups")
        .otherwise("ok")
    )
    return {
        "verdict": verdict,
        "messages": when(has_errors, array_join("response.messages", "; ")),
        "groups": groups,
        "group_count": array_size(groups),
    }
