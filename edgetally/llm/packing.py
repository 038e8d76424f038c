"""Sequence packing: pack token ids into fixed-length rows that a training job can read as matrices.

Packing uses best-fit decreasing with a segment tree, as in Ding et al., "Fewer Truncations Improve Language Modeling"
(2024). Only documents longer than a row are split, and no tokens are dropped. Segments are hash-partitioned into
shards of bounded size, which are packed independently; with thousands of segments per shard, padding is negligible.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from edgetally.llm.documents import (
    field,
    batch_by_size,
    to_utf8_bytes,
    values,
    prefix_columns,
)
from edgetally.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from edgetally.llm.words import (
    WordSplitter,
    build_character_classes,
    pack_binary_array,
    unpack_binary_array,
)
from edgetally.session import fixed_task_count

_SEGMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "offset": pa.int64(), "ids": pa.binary()}
)
_PACKED_ROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "row": pa.int64(),
        "dtype": pa.string(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
    }
)
_SHARDS_PER_TASK = 16
_BATCH_BYTES = 4 * 2**20
_BYTES_PER_OBJECT = 64


class _Segment(NamedTuple):
    shard: int
    doc_id: int | None
    offset: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    row_tokens: int = 2048,
    shard_bytes: int = 8 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``vocabulary.end_of_text``, and pack the ids into rows of ``row_tokens``.

    - ``shard``, ``row``: the shard id and the row index within it. A shard covers about ``shard_bytes`` of text;
    - ``input_ids``: token ids as little-endian unsigned integers of the NumPy type ``dtype``, padded with end-of-text;
    - ``position_ids``: positions in the same encoding, which reset to 0 for each segment and are 0 in padding;
    - ``cu_seqlens``: cumulative segment lengths starting at 0, as expected by variable-length attention;
    - ``doc_ids``, ``doc_offsets``: each segment's document id and its token offset in that document.

    The result does not depend on input order or partitioning. A null or empty text encodes to just the end-of-text
    id, null ids stay null, duplicate rows are all packed, and empty input gives empty output. Other columns are
    ignored.
    """
    if row_tokens < 1 or shard_bytes < 1:
        raise ValueError("row_tokens and shard_bytes must be positive")
    dtype = np.dtype(
        "<u2" if max(vocabulary.end_of_text, row_tokens - 1) < 2**16 else "<u4"
    )
    end_of_text = np.array(vocabulary.end_of_text, dtype).tobytes()
    row_bytes = row_tokens * dtype.itemsize
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, build_character_classes())
    )

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = _Encoder(*broadcast_tables.value, dtype)
        for batch in batches:
            for doc_id, encoded in zip(
                values(batch["doc_id"]), values(encoder.encode(batch["text"]))
            ):
                ids = encoded + end_of_text
                for start in range(0, len(ids), row_bytes):
                    yield doc_id, start // dtype.itemsize, ids[
                        start : start + row_bytes
                    ]

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        input_segments = (
            _Segment(*row)
            for batch in batches
            for row in zip(*map(values, batch.columns))
        )
        for shard, group in groupby(input_segments, lambda segment: segment.shard):
            row_ids = count()
            # Duplicate rows hash to the same shard, so an oversized shard is packed in chunks.
            for chunk in batch_by_size(
                group,
                lambda segment: len(segment.ids) + _BYTES_PER_OBJECT,
                4 * shard_bytes,
            ):
                for indices in best_fit_decreasing(
                    [len(seg.ids) // dtype.itemsize for seg in chunk], row_tokens
                ):
                    yield shard, next(row_ids), *_build_packed_row(
                        [chunk[i] for i in indices], row_tokens, dtype, end_of_text
                    )

    texts = prefix_columns(docs).select(
        field(id_column).cast("long").alias("doc_id"),
        to_utf8_bytes(field(text_column)).alias("text"),
    )
    num_shards = (
        texts.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    ) // shard_bytes + 1
    num_tasks = min(
        num_shards,
        max(fixed_task_count(docs.sparkSession), num_shards // _SHARDS_PER_TASK),
    )
    segments = _map_rows(texts, encode_segments, _SEGMENT_SCHEMA, row_bytes)
    row_hash = xxhash64(*_SEGMENT_SCHEMA.names)
    sharded = segments.select(
        pmod(row_hash, lit(num_shards)).cast("int").alias("shard"), "*"
    ).repartitionById(num_tasks, "shard")
    sorted_segments = (
        sharded.withColumn("draw", row_hash)
        .sortWithinPartitions("shard", "draw")
        .drop("draw")
    )
    return _map_rows(sorted_segments, pack_segments, _PACKED_ROW_SCHEMA, row_bytes)


def write_packed(rows: DataFrame, location: str) -> None:
    """Write packed rows to a new Parquet directory. Each shard is stored in a single file, in row order."""
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.enable.dictionary": "false",
    }
    rows.write.mode("errorifexists").options(**options).parquet(location)


def as_matrix(rows: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` of packed rows (e.g. from one file) into a matrix for training."""
    if not rows.num_rows:
        return np.empty((0, 0), np.uint16)
    return np.frombuffer(
        b"".join(values(rows[column])), rows["dtype"][0].as_py()
    ).reshape(rows.num_rows, -1)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin that fits it, and return the item indices per bin.

    Sizes must be between 1 and ``capacity``. Items of equal size are placed in input order.
    """
    bins, open_bins = [], _BinCapacityTree(capacity)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        free_space, bin_items = open_bins.take(sizes[item]) or (capacity, [])
        if not bin_items:
            bins.append(bin_items)
        bin_items.append(item)
        if free_space > sizes[item]:
            open_bins.put(free_space - sizes[item], bin_items)
    return bins


class _BinCapacityTree:
    """Segment tree of open bins indexed by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[list[int]]] = {}

    def put(self, free_space: int, bin_items: list[int]) -> None:
        self._bins.setdefault(free_space, []).append(bin_items)
        self._update(free_space)

    def take(self, size: int) -> tuple[int, list[int]] | None:
        """Pop the fullest bin that fits ``size`` and return its free space and items, or ``None`` if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        bin_items = self._bins[free_space].pop()
        self._update(free_space)
        return free_space, bin_items

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


class _Encoder:
    """Tokenizes a batch of texts by passing only its distinct words to tiktoken, separated by a special token."""

    # Mixes letters and non-letters, so it cannot occur inside a word.
    _SEPARATOR = "<|next|>"

    def __init__(
        self, ranks: dict[bytes, int], char_classes: np.ndarray, dtype: np.dtype
    ):
        self._splitter = WordSplitter(char_classes)
        self._dtype = dtype
        self._separator_id = len(ranks)
        special = {self._SEPARATOR: self._separator_id}
        self._encoding = tiktoken.Encoding(
            "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Return each text's token ids as bytes."""
        words = self._splitter.split(texts)
        distinct = words.values.dictionary_encode()
        _, joined = unpack_binary_array(
            pc.binary_join_element_wise(
                distinct.dictionary, b"", self._SEPARATOR.encode()
            )
        )
        ids = self._encoding.encode_to_numpy(
            str(joined, "utf-8", "replace"), allowed_special="all"
        )
        ends = np.flatnonzero(ids == self._separator_id)
        offsets = np.append(0, ends - np.arange(len(ends))) * self._dtype.itemsize
        offsets, data = unpack_binary_array(
            pack_binary_array(offsets, np.delete(ids, ends).astype(self._dtype)).take(
                distinct.indices
            )
        )
        return pack_binary_array(offsets[words.offsets.to_numpy()], data)


def _build_packed_row(
    segments: list[_Segment], row_tokens: int, dtype: np.dtype, pad_token: bytes
) -> tuple:
    lengths = [len(segment.ids) // dtype.itemsize for segment in segments]
    cu_seqlens = np.cumsum([0, *lengths]).tolist()
    pad_length = row_tokens - cu_seqlens[-1]
    input_ids = b"".join(
        [*(segment.ids for segment in segments), pad_token * pad_length]
    )
    positions = np.concatenate(
        [
            *(np.arange(length, dtype=dtype) for length in lengths),
            np.zeros(pad_length, dtype),
        ]
    )
    provenance = [segment.doc_id for segment in segments], [
        segment.offset for segment in segments
    ]
    return dtype.str, input_ids, positions.tobytes(), cu_seqlens, *provenance


def _map_rows(
    df: DataFrame, func: Callable, schema: pa.Schema, row_bytes: int
) -> DataFrame:
    """Apply ``func`` to each partition's record batches and emit the rows it yields in batches of bounded size."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_size(
            func(batches), lambda _: row_bytes + _BYTES_PER_OBJECT, _BATCH_BYTES
        ):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))
