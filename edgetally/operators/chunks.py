"""Parse landed responses into typed chunks and flatten their groups into fact rows.

A chunk holds at most one response's worth of groups, so they stay nested. This lets every check that determines a
run's outcome happen where the body is parsed, and the audits then shuffle only a few flags per chunk.
"""

from collections.abc import Sequence
from functools import cache, reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    exists,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    unix_seconds,
    when,
)

from edgetally.functions.numbers import (
    array_sum,
    parse_integer,
    parse_number,
    correct_for_sampling,
    sample_weight,
)
from edgetally.functions.times import is_whole_hour, parse_service_time
from edgetally.operators.responses import parse_response_bodies
from edgetally.schemas import FACT_COLUMNS, SAMPLED_DATASET, Metric, sampled_group
from edgetally.sources.scratch import ScratchFolder

CHUNK_KEY = ["run_seq", "chunk_since"]

_MAX_LISTED_DUPLICATES = 1_000
_VALIDATED_FIELDS = (
    "ts",
    "status",
    "count",
    "sample_interval",
    "est_requests",
    "bytes",
)


def parse_chunks(landed: DataFrame, keep_groups: Column | bool = True) -> DataFrame:
    """Apply ``parse_responses`` and deduplicate by chunk key.

    Chunks that don't satisfy ``keep_groups`` have their groups set to null before the deduplication shuffle.
    """
    parsed = parse_responses(landed)
    return parsed.withColumn(
        "groups", when(lit(keep_groups), col("groups"))
    ).dropDuplicates(CHUNK_KEY)


def store_chunks(
    landed: DataFrame, scratch: ScratchFolder, metrics: Sequence[Metric] = ()
) -> DataFrame:
    """Return the same rows as ``parse_chunks``, materialized for repeated reads.

    Duplicates are identified from the keys alone. A small set is removed with an ``isin`` filter and a larger one
    with an anti join, so groups are shuffled only if there are too many duplicates for Spark to broadcast.
    """
    parsed = scratch.materialize(
        parse_responses(landed, metrics).withColumn(
            "place", monotonically_increasing_id()
        )
    )
    duplicates = parsed.select("place").exceptAll(
        parsed.groupBy(CHUNK_KEY).agg(F.min("place")).drop(*CHUNK_KEY)
    )
    duplicate_rows = duplicates.take(_MAX_LISTED_DUPLICATES + 1)
    if len(duplicate_rows) > _MAX_LISTED_DUPLICATES:
        return parsed.join(scratch.materialize(duplicates), "place", "left_anti").drop(
            "place"
        )
    return parsed.filter(
        ~col("place").isin([row.place for row in duplicate_rows])
    ).drop("place")


def sum_chunks(landed: DataFrame) -> DataFrame:
    """Like ``parse_chunks``, but replace the groups with ``readings``: totals for each hour that has groups."""

    def aggregate_hour(ts: Column) -> Column:
        estimates = F.filter("groups", lambda group: group["ts"] == ts)["est_requests"]
        row_count = array_size(estimates).cast("bigint")
        return struct(
            ts.alias("ts"),
            row_count.alias("rows"),
            array_sum(estimates).alias("requests"),
        )

    hourly_totals = transform(array_distinct("groups.ts"), aggregate_hour)
    return (
        parse_responses(landed)
        .withColumn("readings", hourly_totals)
        .drop("groups")
        .dropDuplicates(CHUNK_KEY)
    )


def parse_responses(landed: DataFrame, metrics: Sequence[Metric] = ()) -> DataFrame:
    """Parse each landed row with ``parse_response_bodies``, then cast its groups and add validation flags.

    In a typed group, missing required values and invalid values are null. Additional ``metrics`` are kept as sent,
    without defaults, and never make a group invalid.
    """
    parsed = _parse_sampled_bodies(landed, sampled_group(metrics))
    return parsed.withColumn("groups", _cast_groups(tuple(metrics))).withColumns(
        _validation_flags()
    )


def judge_responses(landed: DataFrame) -> DataFrame:
    """Add a verdict to each landed row. Groups are counted and dropped, which is much faster than parsing them."""
    return _parse_sampled_bodies(landed, "struct<>").drop("groups")


def _parse_sampled_bodies(landed: DataFrame, group_schema: str) -> DataFrame:
    return parse_response_bodies(
        landed.withColumn("dataset", lit(SAMPLED_DATASET)), group_schema
    ).drop("dataset")


@cache
def _cast_groups(metrics: tuple[Metric, ...]) -> Column:
    return transform(
        transform("groups", lambda group: _cast_group(group, metrics)), _with_estimate
    )


@cache
def _validation_flags() -> dict[str, Column]:
    """Build the per-chunk validation flags.

    A run's chunks don't overlap, so duplicate keys can only span chunks if a group is outside its chunk's window.
    """
    distinct_keys = array_distinct(transform("groups", _serialize_key))
    return {
        "has_bad_group": exists("groups", lambda group: ~is_valid_group(group)),
        "has_stray_group": exists("groups", _is_misaligned_or_out_of_window),
        "has_repeated_key": array_size(distinct_keys) < col("group_count"),
    }


def _cast_group(group: Column, metrics: Sequence[Metric]) -> Column:
    dimensions = group["dimensions"]
    interval = coalesce(group["avg"]["sampleInterval"], lit("1"))
    response_bytes = coalesce(group["sum"]["edgeResponseBytes"], lit("0"))
    return struct(
        parse_service_time(dimensions["datetimeHour"]).alias("ts"),
        coalesce(dimensions["clientRequestPath"], lit("")).alias("path"),
        coalesce(dimensions["clientCountryName"], lit("")).alias("country"),
        parse_integer(dimensions["edgeResponseStatus"])
        .try_cast("smallint")
        .alias("status"),
        parse_integer(group["count"]).alias("count"),
        parse_number(interval).alias("sample_interval"),
        _as_number(response_bytes, "bigint").alias("bytes"),
        *(
            _as_number(reduce(getitem, field.split("."), group), data_type).alias(
                column
            )
            for column, data_type, field in metrics
        ),
    )


def _as_number(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, trying integer parsing first because doubles lose precision on large integers."""
    return coalesce(
        parse_integer(text).try_cast(data_type), parse_number(text).try_cast(data_type)
    )


def _with_estimate(group: Column) -> Column:
    interval = group["sample_interval"]
    return group.withField(
        "sample_interval", when(interval.isNotNull(), sample_weight(interval))
    ).withField(
        "est_requests",
        when(interval.isNotNull(), correct_for_sampling(group["count"], interval)),
    )


def is_valid_group(group: Column) -> Column:
    return least(*(group[name].isNotNull() for name in _VALIDATED_FIELDS))


def _is_misaligned_or_out_of_window(group: Column) -> Column:
    ts = group["ts"]
    return ~is_whole_hour(ts) | (ts < col("chunk_since")) | (ts >= col("chunk_until"))


def _serialize_key(group: Column) -> Column:
    """Serialize the key to an unambiguous string. ``array_distinct`` hashes strings but compares structs pairwise."""
    numbers = (unix_seconds(group["ts"]), group["status"], length(group["country"]))
    return concat_ws(
        " ",
        *(number.cast("string") for number in numbers),
        group["country"],
        group["path"],
    )


def explode_groups(chunks: DataFrame) -> DataFrame:
    """Return one row per group, valid or not, with its chunk key, 1-based ``group_no`` and ``group`` struct."""
    groups = chunks.select(
        *CHUNK_KEY, "zone_id", posexplode("groups").alias("index", "group")
    )
    return groups.select(
        *CHUNK_KEY, (col("index") + 1).alias("group_no"), "zone_id", "group"
    )


def get_valid_groups(chunks: DataFrame) -> DataFrame:
    """Return one fact row per valid group, with its source chunk and position. Duplicate keys are kept."""
    groups = (
        explode_groups(chunks)
        .filter(is_valid_group(col("group")))
        .select("*", "group.*")
    )
    return groups.select(*CHUNK_KEY, "group_no", *FACT_COLUMNS)


def get_invalid_groups(chunks: DataFrame) -> DataFrame:
    """Return the invalid groups with their source chunk, position, path and the columns that failed validation."""
    group = col("group")
    invalid_fields = concat_ws(
        ", ", *(when(group[name].isNull(), name) for name in _VALIDATED_FIELDS)
    )
    groups = explode_groups(chunks).filter(~is_valid_group(group))
    return groups.select(
        *CHUNK_KEY, "group_no", "zone_id", "group.path", invalid_fields.alias("faults")
    )
