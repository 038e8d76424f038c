"""Near-duplicate document detection with SimHash (Charikar, 2002), using covering bit masks to find candidates.

Pagh's covering family ("Locality-sensitive Hashing without False Negatives", 2016) labels each bit position with a
non-zero vector of radius + 1 bits. Each such vector defines a mask of the positions whose label has an odd dot product
with it. For any ``radius`` positions, some vector is orthogonal to all of their labels, so its mask excludes those
positions. Fingerprints within the Hamming radius are therefore guaranteed to match under at least one mask.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    to_json,
)

from edgetally.llm.documents import (
    DOCUMENT_KEY,
    field,
    get_original_columns,
    with_document_key,
    unprefix_columns,
    to_utf8_bytes,
    values,
    iter_word_batches,
)
from edgetally.operators.components import connected_components, compute_spanning_stars
from edgetally.operators.skew import skew_join_aggregate
from edgetally.sources.scratch import ScratchFolder, materialize

FINGERPRINT_BITS = 64
MAX_DISTANCE = 7
"""Maximum supported Hamming distance. Each additional bit doubles the number of masks."""

_SHINGLE_SEED = 42
_BUCKET_KEY = ["mask", "masked"]


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_size: int = 1024,
) -> DataFrame:
    """Return each row's id, its ``fingerprint`` as a long, and ``component_id``, the smallest id in its group.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each connected component
    is a group. Null and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are preserved,
    and sharing an id does not by itself link rows. ``component_id`` is null only if every id in the group is null.
    ``bucket_size`` limits how many fingerprints are compared pairwise and does not affect the result.
    """
    keyed_df = with_document_key(docs_df, id_column, text_column)
    members_df = _assign_groups(
        keyed_df, id_column, text_column, shingle_words, max_distance, bucket_size
    )
    return members_df.select(
        col("id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``: the one with the smallest id, nulls last.

    Ties on id are broken deterministically by row values.
    """
    keyed_df = with_document_key(docs_df, id_column, text_column)
    members_df = _assign_groups(
        keyed_df, id_column, text_column, shingle_words, max_distance, bucket_size
    )
    leaders_df = members_df.filter(
        (col("doc") == col("leader.doc")) & (col("variant") == col("leader.variant"))
    )
    retained_df = skew_join_aggregate(
        keyed_df,
        materialize(
            leaders_df.groupBy(*DOCUMENT_KEY).agg(count("*").alias("listings"))
        ),
        DOCUMENT_KEY,
    )
    row_struct = struct(*get_original_columns(keyed_df).values())
    deduped_df = (
        retained_df.filter(col("listings") > 1)
        .groupBy(*DOCUMENT_KEY)
        .agg(min_by(row_struct, to_json(row_struct)).alias("row"))
    )
    return unprefix_columns(retained_df.filter(col("listings") == 1)).union(
        unprefix_columns(deduped_df.select("row.*"))
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in the XXH64 of more than half of its shingles, counting duplicates.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with too few words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(data, shingle_words) for data in values(texts)], pa.int64()
        )

    return fingerprint_udf(to_utf8_bytes(text))


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks that extend ``base_mask``, such that any ``radius`` other positions are all excluded by some mask.

    Masks are signed to match Spark's long type.
    """
    labels = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    unset_positions = [
        position
        for position in range(FINGERPRINT_BITS)
        if not base_mask >> position & 1
    ]
    masks = []
    for vector in labels:
        mask_positions = [
            position
            for i, position in enumerate(unset_positions)
            if (labels[i % len(labels)] & vector).bit_count() % 2
        ]
        masks.append(
            base_mask
            | sum(
                1 << position if position < FINGERPRINT_BITS - 1 else -(1 << position)
                for position in mask_positions
            )
        )
    return masks


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    bucket_size: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return edges (``item``, ``other``) between distinct ``fingerprint`` values.

    The edges give the same connected components as linking every pair within ``max_distance``.

    Fingerprints in a bucket match under its mask, so they differ only in the excluded positions. An oversized bucket
    is therefore split by a covering family of those positions, which halves their number without false negatives.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    entries_df = fingerprints_df.select(
        "fingerprint", explode(_long_array(covering_masks(max_distance))).alias("mask")
    )
    small_bucket_dfs = []
    while True:
        entries_df = entries_df.withColumn(
            "masked", col("fingerprint").bitwiseAND(col("mask"))
        )
        bucket_sizes_df = entries_df.groupBy(*_BUCKET_KEY).count()
        oversized_df = scratch.materialize(
            bucket_sizes_df.filter(col("count") > max(bucket_size, 2**max_distance))
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if not masks:
            break
        small_bucket_dfs.append(entries_df.join(oversized_df, _BUCKET_KEY, "left_anti"))
        refined_masks = pa.table(
            {
                "mask": masks,
                "finer": [covering_masks(max_distance, mask) for mask in masks],
            }
        )
        to_split_df = entries_df.join(oversized_df, _BUCKET_KEY, "left_semi").join(
            broadcast(fingerprints_df.sparkSession.createDataFrame(refined_masks)),
            "mask",
        )
        entries_df = scratch.materialize(
            to_split_df.select("fingerprint", explode("finer").alias("mask")).distinct()
        )

    buckets_df = reduce(DataFrame.unionByName, small_bucket_dfs, entries_df).select(
        "mask", "fingerprint"
    )
    masked = col("fingerprint").bitwiseAND(col("mask"))
    buckets_df = buckets_df.repartition(masked, "mask").sortWithinPartitions(
        masked, "mask", "fingerprint"
    )
    return buckets_df.mapInArrow(
        lambda batches: _link_buckets(batches, max_distance), "item long, other long"
    )


def _assign_groups(
    keyed_df: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
    bucket_size: int,
) -> DataFrame:
    """Return each row's key, ``id``, ``fingerprint`` and group ``leader``. Only distinct fingerprints are searched."""
    fingerprint_col = fingerprint(field(text_column), shingle_words).alias(
        "fingerprint"
    )
    members_df = materialize(
        keyed_df.select(
            *DOCUMENT_KEY, field(id_column).cast("long").alias("id"), fingerprint_col
        )
    )
    with ScratchFolder(keyed_df.sparkSession) as scratch:
        distinct_df = scratch.materialize(
            members_df.groupBy("fingerprint").agg(
                F.min(struct(*DOCUMENT_KEY, "id")).alias("first")
            )
        )
        components_df = connected_components(
            link_fingerprints(distinct_df, max_distance, bucket_size, scratch)
        )
        linked_df = distinct_df.join(
            components_df.withColumnRenamed("item", "fingerprint"), "fingerprint"
        )
        leaders_df = linked_df.groupBy("component").agg(F.min("first").alias("leader"))
        assignments_df = skew_join_aggregate(linked_df, leaders_df, "component").select(
            "fingerprint", "leader"
        )
        leader_col = coalesce("leader", "first").alias("leader")
        assignments_df = materialize(
            distinct_df.join(assignments_df, "fingerprint", "left").select(
                "fingerprint", leader_col
            )
        )
    return skew_join_aggregate(members_df, assignments_df, "fingerprint")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for shingles in _iter_shingle_batches(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SHINGLE_SEED)
            ),
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hashes
        )
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little").tobytes(), "little", signed=True
    )


def _iter_shingle_batches(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    words, word_count = [], 0
    for batch in iter_word_batches(text):
        words, word_count = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + batch, word_count + len(batch)
        yield zip(*(words[offset:] for offset in range(shingle_words)))
    if 0 < word_count < shingle_words:
        yield [words]


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within buckets and yield fewer edges than fingerprints. Input must be sorted by bucket."""
    masks = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        masks = np.concatenate([masks, batch["mask"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        masked = fingerprints & masks
        starts = np.flatnonzero(
            np.concatenate(
                [[True], (masked[1:] != masked[:-1]) | (masks[1:] != masks[:-1])]
            )
        )
        stops = np.append(starts[1:], len(fingerprints))
        stop_by_row = np.repeat(stops, stops - starts)
        left_idx = np.arange(len(fingerprints))
        offset = 1
        edges = []
        while len(left_idx := left_idx[left_idx + offset < stop_by_row[left_idx]]):
            match_idx = left_idx[
                np.bitwise_count(
                    (fingerprints[left_idx] ^ fingerprints[left_idx + offset]).view(
                        np.uint64
                    )
                )
                <= max_distance
            ]
            edges.append([fingerprints[match_idx], fingerprints[match_idx + offset]])
            offset += 1
        if edges:
            src, dst = compute_spanning_stars(
                *map(pa.array, np.concatenate(edges, axis=1))
            )
            yield pa.record_batch({"item": src, "other": dst})
        # Carry over the last bucket, since it may continue in the next batch.
        masks = masks[starts[-1] :]
        fingerprints = fingerprints[starts[-1] :]


def _long_array(numbers: list[int]) -> Column:
    return array(*(lit(number).cast("long") for number in numbers))
