"""Merge byte ranges and remove them from document text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    zip_with,
)

from edgetally.functions.evaluation import let
from edgetally.llm.documents import DOCUMENT_KEY
from edgetally.operators.skew import skew_join_aggregate

_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, end: int>>)"


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``[start, end)`` ranges into a ``removed`` array."""
    grouped_df = spans_df.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    sorted_bounds = struct(
        sort_array("spans.start").alias("starts"), sort_array("spans.end").alias("ends")
    )
    return grouped_df.select(
        *DOCUMENT_KEY,
        let(
            sorted_bounds,
            lambda bounds: _merge_intervals(bounds["starts"], bounds["ends"]),
        ).alias("removed")
    )


def remove_spans(
    docs_df: DataFrame, merged_spans_df: DataFrame, content: Column
) -> DataFrame:
    """Add ``removed``, its byte count ``n_removed``, and ``kept`` (the rest of ``content``) to keyed documents."""
    joined_df = skew_join_aggregate(
        docs_df, merged_spans_df, DOCUMENT_KEY, "left"
    ).withColumn("removed", coalesce("removed", expr(_EMPTY_SPANS_SQL)))
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return joined_df.withColumns(
        {
            "n_removed": n_removed,
            "kept": let(
                content, lambda data: _bytes_outside_spans(col("removed"), data)
            ),
        }
    )


def _merge_intervals(starts: Column, ends: Column) -> Column:
    """Merge intervals given separately sorted starts and ends, splitting where a start exceeds the previous end."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _bytes_outside_spans(spans: Column, data: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    # Casts between binary and string preserve the bytes, and only strings can be concatenated in linear time.
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
