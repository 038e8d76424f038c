"""Remove all duplicate substrings of a given length using a distributed sparse suffix array.

This is the exact substring deduplication of Lee et al., "Deduplicating Training Data Makes Language Models Better"
(2022), with a sample sort in place of a single-machine suffix array:

1. Choose splitters from a sample of the suffixes.
2. Range-partition the suffixes by prefix. Splitters can also divide a run of equal prefixes, which avoids skew: a
   passage shared by a third of the corpus is spread over many buckets.
3. Sort each bucket with multikey quicksort to group equal substrings.
4. Compare the substrings at each bucket boundary with those in neighbouring buckets.

Only about one suffix in forty is shuffled, yet no duplicate is missed: see ``suffix_sort``. Substrings are compared
byte for byte, never by hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    rank,
    sequence,
    substring,
    when,
    xxhash64,
)

from edgetally.llm.documents import (
    DOCUMENT_KEY,
    iter_unique_documents,
    field,
    batch_by_size,
    with_document_key,
    unprefix_columns,
    to_utf8_bytes,
    values,
)
from edgetally.llm.spans import remove_spans, merge_spans
from edgetally.llm.suffix_sort import SYMBOL_BYTES, Suffixes
from edgetally.session import fixed_task_count
from edgetally.sources.scratch import ScratchFolder, materialize

MAX_LENGTH = 1024
MAX_BUCKETS = 2**20
"""Caps the broadcast splitters at 32 MB. Above roughly 5 TB of text, buckets grow in size instead of number."""

_MAX_SAMPLE_SIZE = 4 * MAX_BUCKETS
_SAMPLES_PER_BUCKET = 128
_SAMPLE_BLOCK_SIZE = 256
_DICTIONARY_EXAMPLES = 4096
_DICTIONARY_BYTES = 4096
_TEXT_BYTES_PER_BATCH = 2**20
_RECORD_BYTES_PER_BATCH = 24 * 2**20


def remove_repeated_strings(
    docs_df: DataFrame,
    length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    suffixes_per_bucket: int = 2**17,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings may overlap,
    never span documents, and are matched against the original input. Every row is returned, with these columns:

    - ``removed``: the merged removed spans, as half-open byte offsets ``start`` and ``end``;
    - ``n_removed``: their total size in bytes;
    - ``kept``: the remaining bytes, as binary because a span boundary may split a multi-byte character.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered deterministically. Texts are never truncated.
    ``suffixes_per_bucket`` controls task memory (about 500 bytes per suffix) and does not affect the result.
    """
    if not SYMBOL_BYTES <= length <= MAX_LENGTH:
        raise ValueError(f"length must be from {SYMBOL_BYTES} to {MAX_LENGTH}")
    keyed_df = with_document_key(docs_df, id_column, text_column)
    content = to_utf8_bytes(field(text_column))
    suffixes = Suffixes(length)
    if keyed_df.groupBy("doc").count().filter(col("count") > 1).isEmpty():
        # Every suffix record stores its document key, and a constant variant takes no space after compression.
        keyed_df = keyed_df.withColumn("variant", lit(0).cast("long"))
    texts_df = keyed_df.select(*DOCUMENT_KEY, content.alias("text"))
    with ScratchFolder(docs_df.sparkSession) as scratch:
        sample_df = scratch.materialize(
            _sample_records(texts_df, suffixes, suffixes_per_bucket)
        )
        splitters = _choose_splitters(sample_df, suffixes, suffixes_per_bucket)
        compression_dict = _train_compression_dictionary(sample_df)
        blocks_df = _range_partition(texts_df, suffixes, splitters, compression_dict)
        candidates_df = scratch.materialize(
            _sort_buckets(blocks_df, suffixes, compression_dict)
        )
        duplicates_df = candidates_df.filter(
            col("boundary_window").isNull()
        ).unionByName(_find_cross_bucket_duplicates(candidates_df))
        merged_spans_df = materialize(merge_spans(duplicates_df))
    result_columns = {name: col(name) for name in ("removed", "n_removed", "kept")}
    return unprefix_columns(
        remove_spans(keyed_df, merged_spans_df, content), result_columns
    )


def _sampling_interval(suffixes_per_bucket: int) -> int:
    """Return the number of records that each sampled record represents."""
    return max(1, suffixes_per_bucket // _SAMPLES_PER_BUCKET)


def _sample_records(
    texts_df: DataFrame, suffixes: Suffixes, suffixes_per_bucket: int
) -> DataFrame:
    """Return each ``record`` and its sort ``key`` from a block sample in which every window is equally likely."""
    stride = _SAMPLE_BLOCK_SIZE * _sampling_interval(suffixes_per_bucket)
    first_start = (
        pmod(xxhash64(*DOCUMENT_KEY), lit(stride)) - _SAMPLE_BLOCK_SIZE + 1
    ).cast("int")
    max_start = F.length("text") - suffixes.length
    start = greatest("start", lit(0))
    length_adjustment = least("start", lit(0))
    text_blocks_df = texts_df.withColumn(
        "start",
        explode(
            when(
                first_start <= max_start, sequence(first_start, max_start, lit(stride))
            )
        ),
    )
    block_text = substring(
        "text", start + 1, length_adjustment + _SAMPLE_BLOCK_SIZE + suffixes.length - 1
    )

    def extract_keyed_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _iter_record_batches(batches, suffixes):
            yield pa.record_batch(
                {
                    "key": suffixes.sort_keys(records).tolist(),
                    "record": list(map(bytes, records)),
                }
            )

    text_blocks_df = text_blocks_df.select(
        "doc", xxhash64("variant", "start").alias("variant"), block_text.alias("text")
    )
    return text_blocks_df.mapInArrow(extract_keyed_records, "key binary, record binary")


def _choose_splitters(
    sample_df: DataFrame, suffixes: Suffixes, suffixes_per_bucket: int
) -> np.ndarray:
    sample_size = sample_df.count()
    target_buckets = max(
        sample_size * _sampling_interval(suffixes_per_bucket) // suffixes_per_bucket,
        fixed_task_count(sample_df.sparkSession),
    )
    num_buckets = min(target_buckets, sample_size, MAX_BUCKETS)
    keys = (
        sample_df.select("key")
        .sample(min(1.0, _MAX_SAMPLE_SIZE / max(sample_size, 1)), seed=0)
        .toArrow()["key"]
    )
    sorted_keys = np.sort(
        np.array(keys.to_pylist(), f"S{suffixes.leading + SYMBOL_BYTES}")
    )
    return sorted_keys[
        [bucket * len(sorted_keys) // num_buckets for bucket in range(1, num_buckets)]
    ]


def _train_compression_dictionary(sample_df: DataFrame) -> bytes:
    """Train a Zstandard dictionary. With many buckets, a block has too few records to compress well on its own."""
    examples = [
        bytes(row.record)
        for row in sample_df.select("record").take(_DICTIONARY_EXAMPLES)
    ]
    if len(set(examples)) < _DICTIONARY_EXAMPLES // 2:
        return b""
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, examples, k=200, d=6, level=1
    ).as_bytes()


def _range_partition(
    texts_df: DataFrame,
    suffixes: Suffixes,
    splitters: np.ndarray,
    compression_dict: bytes,
) -> DataFrame:
    """Shuffle records into one partition per ``bucket``, as compressed blocks in the ``parcel`` column."""
    broadcast_splitters = texts_df.sparkSession.sparkContext.broadcast(splitters)

    def compress_by_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(
            level=1, dict_data=zstandard.ZstdCompressionDict(compression_dict)
        ).compress
        for records in _iter_record_batches(batches, suffixes):
            bucket_ids = np.searchsorted(
                broadcast_splitters.value, suffixes.sort_keys(records)
            ).astype(np.int32)
            order = np.argsort(bucket_ids, kind="stable")
            unique_buckets, starts = np.unique(bucket_ids[order], return_index=True)
            record_bytes = records.view(np.uint8).reshape(len(records), -1)
            blocks = (
                compress(record_bytes[indices].tobytes())
                for indices in np.split(order, starts[1:])
            )
            yield pa.record_batch(
                {"bucket": unique_buckets, "parcel": pa.array(blocks, pa.binary())}
            )

    return texts_df.mapInArrow(
        compress_by_bucket, "bucket int, parcel binary"
    ).repartitionById(len(splitters) + 1, "bucket")


def _sort_buckets(
    blocks_df: DataFrame, suffixes: Suffixes, compression_dict: bytes
) -> DataFrame:
    """Return the duplicate spans within each bucket, plus cross-bucket candidates with ``boundary_window`` set."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(compression_dict)
        ).decompress
        buffer = bytearray()
        for batch in batches:
            for block in values(batch["parcel"]):
                buffer += decompress(block)
        if not buffer:
            return
        records = np.frombuffer(buffer, suffixes.record)
        for indices, first, last, is_duplicate in suffixes.sort_bucket(records):
            if not len(indices):
                continue
            if is_duplicate:
                windows = pa.nulls(len(indices), pa.binary())
            else:
                window_bytes = records["text"][
                    indices, first[0] : first[0] + suffixes.length
                ]
                windows = pa.array(map(bytes, window_bytes), pa.binary())
            origin = records["origin"][indices]
            start = (origin + first).astype(np.int32)
            end = (origin + last + suffixes.length).astype(np.int32)
            key_columns = {name: records[name][indices] for name in DOCUMENT_KEY}
            yield pa.record_batch(
                {**key_columns, "start": start, "end": end, "boundary_window": windows}
            )

    return blocks_df.mapInArrow(
        sort_partition,
        "doc long, variant long, start int, end int, boundary_window binary",
    )


def _find_cross_bucket_duplicates(candidates_df: DataFrame) -> DataFrame:
    """Return boundary windows with an earlier occurrence in another bucket. A bucket emits each substring only once."""
    window_spec = Window.partitionBy("boundary_window").orderBy(*DOCUMENT_KEY, "start")
    boundary_df = candidates_df.filter(col("boundary_window").isNotNull())
    return (
        boundary_df.withColumn("turn", rank().over(window_spec))
        .filter(col("turn") > 1)
        .drop("turn")
    )


def _iter_record_batches(
    batches: Iterator[pa.RecordBatch], suffixes: Suffixes
) -> Iterator[np.ndarray]:
    """Yield a task's suffix records as non-empty arrays of bounded size."""
    doc_batches = batch_by_size(
        iter_unique_documents(batches),
        lambda row: len(row[2]) + 1,
        _TEXT_BYTES_PER_BATCH,
    )
    record_arrays = (
        records
        for doc_batch in doc_batches
        for records in suffixes.records(doc_batch)
        if len(records)
    )
    for batch in batch_by_size(
        record_arrays, lambda records: records.nbytes, _RECORD_BYTES_PER_BATCH
    ):
        yield np.concatenate([records.view(np.uint8) for records in batch]).view(
            suffixes.record
        )
