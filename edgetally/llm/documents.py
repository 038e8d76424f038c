"""Document keys, and helpers for passing input columns through an operator without name collisions."""

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

DOCUMENT_KEY = ["doc", "variant"]
"""Composite key that identifies a document and defines the document sort order."""

_NULL_ID_SENTINEL = 2**63 - 1
_PREFIX = "given:"
_WHITE_SPACE = re.compile(rb"\s")
_SPLIT_CHUNK_BYTES = 2**16


def prefix_columns(df: DataFrame) -> DataFrame:
    """Prefix all input column names so they cannot collide with intermediate columns."""
    return df.toDF(*(_PREFIX + name for name in df.columns))


def field(name: str) -> Column:
    """Reference a prefixed input column by its original name."""
    return col(f"`{_PREFIX}{name.replace('`', '``')}`")


def get_original_columns(df: DataFrame) -> dict[str, Column]:
    """Return all prefixed input columns, keyed by original name."""
    names = [
        name.removeprefix(_PREFIX) for name in df.columns if name.startswith(_PREFIX)
    ]
    return {name: field(name) for name in names}


def unprefix_columns(
    df: DataFrame, outputs: dict[str, Column] | None = None
) -> DataFrame:
    """Restore the input columns and append ``outputs``. An output replaces any input column of the same name."""
    by_name = {
        name.lower(): (name, column)
        for name, column in (get_original_columns(df) | (outputs or {})).items()
    }
    columns = [
        column.alias(f"column_{i}") for i, (_, column) in enumerate(by_name.values())
    ]
    return df.select(*columns).toDF(*(name for name, _ in by_name.values()))


def to_utf8_bytes(text: Column) -> Column:
    """Convert text to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def with_document_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Prefix the input columns and add ``DOCUMENT_KEY``: the integer id (nulls sort last) and a hash of the text.

    Rows with the same id but different texts are distinct documents, in an arbitrary but deterministic order. Rows
    with the same id and text are duplicates of one document.
    """
    return prefix_columns(docs).select(
        "*",
        coalesce(field(id_column).cast("long"), lit(_NULL_ID_SENTINEL)).alias("doc"),
        xxhash64(to_utf8_bytes(field(text_column))).alias("variant"),
    )


def values(column: pa.Array) -> Iterator:
    """Convert Arrow values to Python lazily, to avoid holding two copies of a batch of long texts in memory."""
    return (value.as_py() for value in column)


def iter_unique_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a task's batches, deduplicated by ``DOCUMENT_KEY``, which must be the leading columns."""
    seen_keys = set()
    for batch in batches:
        for row in zip(*map(values, batch.columns)):
            if row[:2] not in seen_keys:
                seen_keys.add(row[:2])
                yield row


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace and yield words in batches, as a full list would take ten times the text's memory."""
    start = 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _SPLIT_CHUNK_BYTES)
        stop = separator.start() if separator else len(text)
        if words := text[start:stop].split():
            yield words
        start = stop


def batch_by_size(
    items: Iterable, size_fn: Callable, target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, ending each once its total size reaches or exceeds ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
