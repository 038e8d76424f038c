"""Byte-level BPE encoding and decoding.

All merges are applied by ``bpe_merges``. Merging is expensive and words repeat, so it runs on the corpus's distinct
words, and documents are then encoded with a map-side lookup. Neither texts nor token ids are shuffled.
"""

import base64
import io
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    col,
    flatten,
    floor,
    get,
    length,
    log2,
    lpad,
    shiftright,
    transform,
    unhex,
    zip_with,
)

from edgetally.functions.evaluation import let
from edgetally.llm.bpe_merges import (
    MAX_SHORT_WORD_BYTES,
    apply_merges,
    large_literal,
    build_merge_tables,
)
from edgetally.llm.documents import (
    field,
    unprefix_columns,
    to_utf8_bytes,
    prefix_columns,
)
from edgetally.llm.vocabulary import Vocabulary
from edgetally.llm.words import (
    WordSplitter,
    build_character_classes,
    pack_binary_array,
    unpack_binary_array,
)
from edgetally.sources.scratch import ScratchFolder

MAX_SHARED_WORD_BYTES = 32

_BYTES_PER_ID = 4
_COUNT_LEVELS_PER_DOUBLING = 8
_MIN_WORDS_PER_TASK = 2**13
_IPC_WRITE_OPTIONS = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    max_shared_words: int = 2**20,
) -> DataFrame:
    """Return every row with the BPE encoding of its full text, without special tokens.

    The ids are returned as the array ``token_ids``, and in ``token_bytes`` as little-endian unsigned 32-bit integers.

    Up to ``max_shared_words`` of the most frequent words, each at most ``MAX_SHARED_WORD_BYTES`` long, are encoded
    once and broadcast, at about 40 bytes per word. Other words are encoded at each occurrence, so the limit affects
    performance but never the result.

    Null and empty texts produce no ids, and duplicate rows are preserved. Merges of equal rank apply leftmost first.
    """
    df = prefix_columns(docs)
    text = to_utf8_bytes(field(text_column))
    merge_tables = build_merge_tables(vocabulary)
    sc = docs.sparkSession.sparkContext
    pretokenizer_broadcast = sc.broadcast(
        (build_character_classes(), _mergeable_byte_pairs(vocabulary))
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = pc.value_counts(
                _pretokenize(batch["text"], *pretokenizer_broadcast.value).values
            ).flatten()
            yield pa.record_batch({"word": words, "count": counts})

    counts_df = df.select(text.alias("text")).mapInArrow(
        count_words, "word binary, count long"
    )
    lookup_broadcast = sc.broadcast(
        _encode_frequent_words(counts_df, merge_tables, max_shared_words)
    )

    @arrow_udf("rare array<binary>, known array<array<int>>, known_bytes array<binary>")
    def look_up_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = [
            column.combine_chunks()
            for column in pa.ipc.open_stream(lookup_broadcast.value).read_all().columns
        ]
        for texts in batches:
            yield _look_up_token_ids(
                _pretokenize(texts, *pretokenizer_broadcast.value), *lookup
            )

    def interleave(known_runs: Column, rare_words: Column) -> Column:
        return array_compact(
            flatten(
                zip_with(known_runs, rare_words, lambda run, word: array(run, word))
            )
        )

    rare_ids = let(
        merge_tables,
        lambda tables: transform("parts.rare", lambda word: apply_merges(word, tables)),
    )
    df = df.withColumn("parts", look_up_words.asNondeterministic()(text)).withColumn(
        "folded", rare_ids
    )
    ids = interleave(col("parts.known"), col("folded"))
    chunks = interleave(
        col("parts.known_bytes"), transform("folded", _to_little_endian)
    )
    return unprefix_columns(
        df,
        {
            "token_ids": flatten(ids),
            "token_bytes": _concat_binary(chunks.cast("array<string>")),
        },
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null input returns null; null and out-of-vocabulary ids are skipped."""
    tokens = large_literal(
        [base64.b64encode(token).decode() for token in vocabulary.tokens],
        "array<binary>",
    )
    return _concat_binary(
        let(
            tokens,
            lambda lookup: transform(
                token_ids, lambda i: get(lookup, i).cast("string")
            ),
        )
    )


def _concat_binary(chunks: Column) -> Column:
    """Concatenate chunks into binary. Only strings join in linear time, and string/binary casts preserve the bytes."""
    return array_join(chunks, "").cast("binary")


def _to_little_endian(ids: Column) -> Column:
    def to_hex(token_id: Column) -> Column:
        parts = (
            shiftright(token_id.cast("long"), shift).bitwiseAND(255) * 2 ** (24 - shift)
            for shift in (0, 8, 16)
        )
        return lpad(F.hex(reduce(add, parts)), 2 * _BYTES_PER_ID, "0")

    return unhex(array_join(transform(ids, to_hex), ""))


def _mergeable_byte_pairs(vocabulary: Vocabulary) -> np.ndarray:
    """Return a 256x256 mask of the ordered byte pairs that are adjacent in at least one token."""
    mergeable_pairs = np.zeros((256, 256), bool)
    for pair in {pair for token in vocabulary.tokens for pair in pairwise(token)}:
        mergeable_pairs[pair] = True
    return mergeable_pairs


def _pretokenize(
    texts: pa.BinaryArray, char_classes: np.ndarray, mergeable_pairs: np.ndarray
) -> pa.ListArray:
    """Split each text into words. Long words are slow to encode, so they are also split wherever no merge can cross."""
    words = WordSplitter(char_classes).split(texts)
    offsets, data = unpack_binary_array(words.values)
    long_word_spans = [
        (offsets[i], offsets[i + 1])
        for i in np.flatnonzero(np.diff(offsets) > MAX_SHORT_WORD_BYTES)
    ]
    if not long_word_spans:
        return words
    interior = np.concatenate(
        [np.arange(start + 1, stop) for start, stop in long_word_spans]
    )
    splits = np.sort(
        np.append(
            offsets, interior[~mergeable_pairs[data[interior - 1], data[interior]]]
        ),
        kind="stable",
    )
    text_offsets = np.searchsorted(splits, offsets[words.offsets.to_numpy()]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(text_offsets, pack_binary_array(splits, data))


def _encode_frequent_words(
    counts_df: DataFrame, merge_tables: Column, max_words: int
) -> bytes:
    """Return up to ``max_words`` most frequent repeated words and their packed ids as a compressed Arrow stream."""
    spark = counts_df.sparkSession
    by_word = counts_df.filter(length("word") <= MAX_SHARED_WORD_BYTES).groupBy("word")
    frequency_level = floor(log2(F.sum("count")) * _COUNT_LEVELS_PER_DOUBLING).alias(
        "level"
    )
    with ScratchFolder(spark) as scratch:
        repeated_df = scratch.materialize(
            by_word.agg(frequency_level).filter(col("level") > 0)
        )
        selected_levels, num_words = [], 0
        for level, count in sorted(
            repeated_df.groupBy("level").count().collect(), reverse=True
        ):
            if num_words + count > max_words:
                break
            selected_levels.append(level)
            num_words += count
        num_partitions = min(
            num_words // _MIN_WORDS_PER_TASK + 1,
            2 * spark.sparkContext.defaultParallelism,
        )
        frequent_df = repeated_df.filter(
            col("level").isin(selected_levels)
        ).repartition(num_partitions)
        token_ids = let(merge_tables, lambda tables: apply_merges(col("word"), tables))
        lookup_table = frequent_df.select(
            "word", _to_little_endian(token_ids).alias("ids")
        ).toArrow()
    stream = io.BytesIO()
    with pa.ipc.new_stream(
        stream, lookup_table.schema, options=_IPC_WRITE_OPTIONS
    ) as writer:
        writer.write_table(lookup_table)
    return stream.getvalue()


def _look_up_token_ids(
    words: pa.ListArray, shared_words: pa.BinaryArray, shared_ids: pa.BinaryArray
) -> pa.StructArray:
    """Return each text's lookup misses as ``rare``, and the runs of ids before, between and after them as ``known``."""
    indices = pc.index_in(words.values, value_set=shared_words)
    misses = np.flatnonzero(indices.is_null().to_numpy(zero_copy_only=False))
    text_offsets = words.offsets.to_numpy()
    byte_offsets, data = unpack_binary_array(shared_ids.take(indices))
    run_offsets = byte_offsets[np.sort(np.append(text_offsets, misses))]
    rare_offsets = np.searchsorted(misses, text_offsets).astype(np.int32)
    known_offsets = rare_offsets + np.arange(len(rare_offsets), dtype=np.int32)
    parts = {
        "rare": (rare_offsets, words.values.take(misses)),
        "known": (
            known_offsets,
            pa.ListArray.from_arrays(run_offsets // _BYTES_PER_ID, data.view(np.int32)),
        ),
        "known_bytes": (known_offsets, pack_binary_array(run_offsets, data)),
    }
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(*part) for part in parts.values()], list(parts)
    )
